"""Column expressions. All use built-in Spark functions and ignore the session time zone."""
