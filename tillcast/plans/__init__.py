"""Predefined queries. Each takes a SparkSession and the raw export directory, and returns a DataFrame."""
