"""Column expressions for numbers, timezone-naive timestamps and delimited text."""
