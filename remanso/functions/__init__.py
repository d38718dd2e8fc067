"""Column expressions for type conversions, date arithmetic and measures."""
