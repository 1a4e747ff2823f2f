"""Column expressions shared by all queries: text matching, local time and ratios."""
