"""Column expressions for timestamps, text, vectors, URLs and HTML."""
