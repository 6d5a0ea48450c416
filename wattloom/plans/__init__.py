"""Batch jobs. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Jobs that write output take an `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each `*_sql` module holds DuckDB reference queries for its sibling module, and the tests compare their results.
"""
