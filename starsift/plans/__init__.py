"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns its result as a DataFrame. Jobs that
write files also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with reference queries in plain DuckDB SQL. The tests compare the two.
"""
