"""Tables updated incrementally from streaming data."""
