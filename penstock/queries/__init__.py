"""Predefined queries, each taking a SparkSession and a directory of raw Parquet tables.

Each ``_sql`` module holds DuckDB SQL equivalents of the queries in the matching module. The jobs
never run that SQL; the tests use it as an independent reference implementation.
"""
