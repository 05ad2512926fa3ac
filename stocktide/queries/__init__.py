"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new warehouse in scratch space, so they never modify existing tables.
Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant provides a simple reference
implementation in DuckDB's dialect. The tests compare the two results.
"""
