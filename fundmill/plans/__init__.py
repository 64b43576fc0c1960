"""Runnable jobs. Each takes ``(spark, data_dir)`` and returns its main result.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the matching job module.
"""
