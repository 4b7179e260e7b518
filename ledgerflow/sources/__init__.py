"""Readers for stored tables and raw feeds (blocks, directories, prices, nodes)."""
