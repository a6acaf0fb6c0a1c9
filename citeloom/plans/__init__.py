"""Batch jobs.

Every job is a function that takes a SparkSession and the source table directory, with keyword
arguments for everything else, and returns a DataFrame. Jobs that write files accept `output_dir`,
which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a matching `<module>_sql.py` with DuckDB reference queries for the default
arguments. The tests compare the Spark and DuckDB results.
"""
