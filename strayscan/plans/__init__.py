"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries that write output accept an `output_dir`, defaulting to a scratch directory that lasts for
the lifetime of the application. Where a query can be expressed in plain SQL, a DuckDB reference
query is defined next to it, and the tests check that their results match.
"""
