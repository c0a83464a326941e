"""DataFrame operators: ledger, part balances, catalog and finished goods."""
