"""Column expressions: coercions, time handling and ratios."""
