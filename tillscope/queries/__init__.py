"""Predefined queries over a folder of the shop's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is never modified:
all writes go to a new folder under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a DuckDB reference implementation in the adjacent
``<NAME>_SQL`` constant, written for clarity rather than scale. The tests compare the two results.
"""
