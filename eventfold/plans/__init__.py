"""Predefined jobs. Each is a function that takes a SparkSession and a data directory and returns its result.

The data directory holds the tables in `eventfold.sources.schemas.TABLE_SCHEMAS`, each as `<name>.parquet`.
Jobs that write output use a new directory under `spark.checkpoint.dir` on every call. To persist state
across runs, call the underlying functions and classes with your own directory.

Each module has a companion `_sql` module with DuckDB reference queries that define the expected results of
its jobs and of the streaming jobs on the same tables. The tests compare the jobs against these queries.
"""
