"""Column expressions for timestamps, numbers, text and JSON."""
