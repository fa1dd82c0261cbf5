"""Column expressions: loose JSON objects, device clock text, space tokens."""
