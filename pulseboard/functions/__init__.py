"""Column functions: payload text, JSON parsing, event time, JSON encoding."""
