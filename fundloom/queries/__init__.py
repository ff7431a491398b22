"""Predefined reports and dry runs. Each takes a SparkSession and a directory of input tables."""
