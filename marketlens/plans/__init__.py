"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder holding the market tables
(``<folder>/<table>.parquet``) plus its parameters, and returns a lazy
DataFrame.  Next to a job whose answer can be stated in SQL sits that SQL
as a constant (``*_SQL``): a DuckDB statement over the same tables,
registered as views under their own names, used to test the job.
"""
