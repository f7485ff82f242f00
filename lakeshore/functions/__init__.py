"""Column expressions: time, dates, text, geography and safe casts."""
