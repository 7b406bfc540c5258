"""Predefined queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

A data directory contains the tables in ``corpuslab.sources.schemas.TABLE_SCHEMAS``. Queries that write models or
clean datasets use a new directory under ``spark.checkpoint.dir``; jobs in ``corpuslab.plans`` take an output path.
Each module has a companion ``NAME_sql`` module with DuckDB reference SQL that the tests compare results against.
"""
