"""Batch ingestion: fetch, validate and store pending units, then record each unit's outcome in the ledger."""
