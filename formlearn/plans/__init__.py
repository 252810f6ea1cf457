"""Predefined batch jobs.

A job takes `(spark, data_dir)` and returns its result as a DataFrame. Jobs that write tables or
models also take `output`, a new folder; by default they write under `spark.checkpoint.dir`.
Where results can be expressed in SQL, a sibling `*_sql` module holds reference queries for tests.
"""
