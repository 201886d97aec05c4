"""Column expressions: dates and periods, numbers, text and JSON."""
