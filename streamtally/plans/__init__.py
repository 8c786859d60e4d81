"""Predefined jobs that run on a directory of stored tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write any output to the shared
directory unless given a path such as ``table``. The ``*_sql`` modules provide equivalent DuckDB
queries for independent validation.
"""
