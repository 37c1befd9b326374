"""Column-level helpers: dates, numbers and names as native Spark expressions."""
