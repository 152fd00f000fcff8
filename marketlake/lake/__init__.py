"""Storage layer: partitioned Parquet tables, the ledger of load outcomes, and the quarantine."""
