"""Column expressions for the token text format and deterministic random values."""
