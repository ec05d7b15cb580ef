"""Batch jobs.

Every job is called as ``job(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write also take
``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each ``x_sql`` module holds DuckDB reference queries for the jobs in ``x``, which the tests use to verify job output.
"""
