"""Column expressions for safe parsing, decimal arithmetic, labels, UTC dates and row hashes."""
