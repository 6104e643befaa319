"""Column expressions and DataFrame transforms built from Spark's built-in functions."""
