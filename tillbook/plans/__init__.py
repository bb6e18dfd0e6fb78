"""Runnable batch jobs that apply the operators to the source tables with the project's defaults.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that also write
tables take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

``sql/`` has a DuckDB reference query for each exactly specified job. The tests compare the results.
"""
