"""Column expressions and join helpers built from Spark built-ins."""
