"""Column expressions: string parsing, date arithmetic and business measures."""
