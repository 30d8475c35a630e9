"""Ready-to-run queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job use a transient lake under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, the corresponding ``*_sql`` module provides a DuckDB reference implementation,
and the tests compare the two results.
"""
