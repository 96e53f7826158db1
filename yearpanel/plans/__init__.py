"""Jobs with side effects (the fact store, ranked tables, the run ledger,
refresh runs) and the named queries built on the operators."""
