"""Entry points for all jobs and reports. Each `query(spark, data_dir)` returns a DataFrame.

`data_dir` contains the input tables as `<name>.parquet`. Queries that write data use a new
temporary warehouse, so they leave no persistent state and are isolated from each other.
"""
