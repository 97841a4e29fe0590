"""Predefined queries over a directory of racing tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files
take an optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the matching Spark module. They are
implemented independently of the Spark code, and the tests compare the results of the two.
"""
