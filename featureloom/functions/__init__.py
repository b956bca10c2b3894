"""Column expressions for timestamps, exact rounding and strict JSON handling."""
