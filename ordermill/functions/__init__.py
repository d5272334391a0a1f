"""Column expressions: text cleaning, strict parsing, exact rounding, constraints and measures."""
