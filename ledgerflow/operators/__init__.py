"""DataFrame operators of the ledger, catalog, price and endpoint jobs."""
