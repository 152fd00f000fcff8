"""Research tables computed from stored trades, bars and funding rates."""
