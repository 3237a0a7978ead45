"""Column expressions for JSON values, payload fields, timestamps and monetary amounts."""
