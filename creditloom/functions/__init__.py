"""Column expressions for amounts, dates, holidays, payment histories and names."""
