"""Column expressions for parsing amounts, timestamps and IDs."""
