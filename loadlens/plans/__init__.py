"""Batch jobs, one sub-package per domain.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write
also take ``out_dir``; without it they write to a new folder under ``spark.checkpoint.dir``.
If a job can be expressed in SQL, the ``.sql`` file of the same name has the DuckDB equivalent.
"""
