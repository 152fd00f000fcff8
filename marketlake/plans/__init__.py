"""Ingestion planning: the instrument catalog, load requests and pending work units."""
