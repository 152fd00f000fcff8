"""Models fitted to stored market data."""
