"""Data quality checks and repairs for stored data."""
