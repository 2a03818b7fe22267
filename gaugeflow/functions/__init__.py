"""Column expressions used inside the jobs. All are built-in Spark expressions (no Python UDFs)."""
