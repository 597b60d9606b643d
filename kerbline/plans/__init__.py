"""Predefined jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Where a job can be expressed in plain SQL, a ``*_SQL`` constant next to it holds the equivalent DuckDB
query, and the tests compare their results.
"""
