"""Column expressions for flows, IP addresses, numbers and timestamps, using only Spark built-in functions."""
