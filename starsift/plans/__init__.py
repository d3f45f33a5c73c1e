"""Predefined queries that each take ``(spark, data_dir)`` and return a DataFrame.

Queries that run a job write its outputs to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules provide independent reference implementations in DuckDB SQL for the tests.
"""
