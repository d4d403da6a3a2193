"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Queries that write files use a new folder under `spark.checkpoint.dir`. Each `*_sql` module provides DuckDB SQL
reference implementations for testing its sibling module, written independently of the Spark code.
"""
