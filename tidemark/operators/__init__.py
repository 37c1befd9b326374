"""Table-level operators on the long observation table."""
