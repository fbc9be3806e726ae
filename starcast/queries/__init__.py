"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Where a query can be expressed in
SQL, the matching ``*_sql`` module holds a DuckDB reference implementation, written for clarity
rather than scale. The tests compare the two results.
"""
