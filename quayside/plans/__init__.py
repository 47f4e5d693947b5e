"""Batch jobs.

Each job takes a Spark session and a data directory and returns a DataFrame. Jobs that write
tables accept a ``root`` output directory, which defaults to a new scratch directory.
Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, used in tests.
"""
