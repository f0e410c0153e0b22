"""Column expressions for text, dates, URLs, markup and JSON."""
