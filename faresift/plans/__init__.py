"""Batch jobs.

Each module defines functions over DataFrames and folders, followed by predefined queries that take
``(spark, data_dir)`` and run them on a folder of input tables. A companion ``*_sql`` module
provides the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
