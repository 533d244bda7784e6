"""Column expressions for dates, money, formatting, deterministic sampling and business rules."""
