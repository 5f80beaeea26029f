"""Column expressions for KPIs, quality rules, timestamps and lists, using Spark's built-in functions."""
