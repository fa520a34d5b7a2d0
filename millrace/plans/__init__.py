"""Built-in jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs write their tables and checkpoints to new directories under `spark.checkpoint.dir`. Each job module
has a matching `_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""
