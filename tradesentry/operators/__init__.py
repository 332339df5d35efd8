"""DataFrame operators: each maps DataFrames to a DataFrame and runs in Spark's JVM where it can."""
