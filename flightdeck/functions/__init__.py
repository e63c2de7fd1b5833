"""Column expressions: dates, casts, status labels and measures."""
