"""ledgerflow: ledger analytics for an account-based blockchain on Apache Spark.

Raw fetches (block bodies, directory pages, price snapshots, endpoint probes)
are read as DataFrames and turned into typed fact tables, a settled transfer
ledger, daily in/out flows per application contract, a merged application
catalog, token prices and endpoint rankings. Every job is a function from
DataFrames to DataFrames, so the same code runs in batch and inside
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
