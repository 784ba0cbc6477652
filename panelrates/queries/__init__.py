"""Predefined queries. Each takes a SparkSession and the directory containing the Parquet input tables.

A companion ``<module>_sql`` module defines the equivalent queries in DuckDB SQL, and the tests compare their results.
"""
