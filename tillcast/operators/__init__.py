"""DataFrame operators: each takes DataFrames and returns a DataFrame, independent of storage paths."""
