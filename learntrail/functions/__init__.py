"""Column expressions using Spark built-in functions, plus NumPy equivalents of the few needed inside tasks."""
