"""Table operators: rules and staging, marts, relational helpers, quality, ledger, entries."""
