"""Structured Streaming jobs: the ledger, settlement, daily flows and prices.

The handlers run the batch DataFrame functions inside ``foreachBatch`` and
keep their state in per-batch tables (``store.BatchStore``), so a stream
that stops and restarts from its checkpoint ends with the same tables as
one batch run over all input.
"""
