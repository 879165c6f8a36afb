"""The control tables: the run ledger, the dependency list and the daily row counts."""
