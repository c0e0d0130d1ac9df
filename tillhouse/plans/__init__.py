"""Predefined queries over a warehouse export, each taking ``(spark, data_dir)``.

An export is a read-only directory of Parquet tables (see ``tillhouse.sources.export``). Queries
that need to persist data write to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``*_sql`` module of DuckDB reference queries for testing exact results.
"""
