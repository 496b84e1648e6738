"""Column expressions: name tokens, number parsing, exact money sums, rounding, dates."""
