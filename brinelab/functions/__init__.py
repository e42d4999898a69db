"""Column expressions and aggregates built from Spark SQL functions."""
