"""Column expressions and SQL-callable business functions."""
