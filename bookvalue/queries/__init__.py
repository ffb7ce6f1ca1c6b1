"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and a directory containing ``<table>.parquet`` for the tables in
:mod:`bookvalue.sources.schemas`, and returns a DataFrame. Queries that run a job write to a new
directory under ``spark.checkpoint.dir``; call the job directly to set the output path.
"""
