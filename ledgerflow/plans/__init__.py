"""Jobs and queries: table writers, end-to-end jobs, and one function per query."""
