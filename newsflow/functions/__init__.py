"""Column expressions that use only Spark built-in functions and never start a Python worker."""
