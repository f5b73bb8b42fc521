"""Predefined queries, grouped by subject. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in ``placelake.sources.tables``. Queries that publish tables write to a
temporary lake in the shared scratch directory and read the result back. To persist the tables, call the
underlying job with your own lake.

A ``<name>.sql`` file next to a query is its reference implementation in plain DuckDB SQL, not optimised for
scale. The tests compare the two results.
"""
