"""Batch jobs, one package per domain.

In each package, ``jobs`` contains the entry points, which take a session and a data directory and
handle I/O. ``sql`` contains equivalent DuckDB queries that the tests use as a reference.
The other modules contain the DataFrame transformation logic.
"""
