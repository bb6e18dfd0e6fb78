"""Tables maintained incrementally from streaming data."""
