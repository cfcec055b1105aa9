"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Each ``*_SQL`` constant is a
DuckDB reference implementation of the query above it; the tests compare their results.
"""
