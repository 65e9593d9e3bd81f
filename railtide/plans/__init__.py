"""Batch jobs, with one subpackage per domain.

Every job is a function ``job(spark, tables, ...)`` that returns a DataFrame. Jobs that persist results also take
an ``output`` directory; by default they write under ``spark.checkpoint.dir``. A ``.sql`` file next to a job holds
the DuckDB reference query that the tests compare its result against.
"""
