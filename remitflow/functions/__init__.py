"""Column expressions for parsing, validating and normalizing individual values."""
