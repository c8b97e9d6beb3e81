"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables.

The directory contains ``raw_taxi_trips`` and, for the queries that need them, ``new_month_trips`` (the next
monthly file), ``old_month_trips`` (an earlier file), ``reissued_trips`` (a corrected file) and
``taxi_zones``. Queries that write tables use a scratch warehouse under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a matching ``<NAME>_SQL`` constant: a DuckDB reference
implementation written for clarity rather than scale. The tests compare each query with its reference SQL.
"""
