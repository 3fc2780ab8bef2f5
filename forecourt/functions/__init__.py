"""Column expressions using only Spark built-ins, independent of the session time zone."""
