"""Predefined queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. The ``*_SQL``
constant next to each query is its DuckDB equivalent; the tests compare their results.
"""
