"""Operators that prepare training text: archives, de-duplication, scoring, tokens and packing."""
