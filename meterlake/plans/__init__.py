"""Runnable jobs. Each takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame.

``data_dir`` contains the input tables. Jobs that write output accept ``lake_root``, which defaults to a
new folder under ``spark.checkpoint.dir``. A job module's companion ``<module>_sql`` defines equivalent
DuckDB queries that the tests use as a reference.
"""
