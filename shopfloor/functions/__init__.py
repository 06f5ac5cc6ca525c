"""Column expressions: fiscal-period parsing, money parsing, rounding and ratios."""
