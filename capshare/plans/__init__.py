"""Batch jobs.

Job entry points take `(spark, data_dir)`, read their tables from the data directory and return the
result. The DataFrame transformations in the same module hold the logic and can be applied to any
input. Each `*_sql` module provides equivalent DuckDB queries that the tests use as a reference.
"""
