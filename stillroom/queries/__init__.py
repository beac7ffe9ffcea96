"""Predefined jobs over the service's tables. Each takes ``(spark, sf_dir)``, where ``sf_dir`` contains the tables.

Jobs that write output use a new folder under ``spark.checkpoint.dir`` and return the written data. Each module has
a companion ``*_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
