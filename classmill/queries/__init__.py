"""Jobs for the bundled project, ready to run on a directory of its tables.

Every query takes a SparkSession and a data directory and returns a DataFrame. Queries treat that
directory as read-only and write any output to a new path under ``spark.checkpoint.dir``. Each
module has a companion ``_sql`` module with equivalent DuckDB queries, where expressible in SQL,
that the tests use as a reference.
"""
