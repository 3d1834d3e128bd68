"""Column expressions for names, money, seasons and ratios."""
