"""Column expressions that use only built-in Spark functions. Columns are passed by name."""
