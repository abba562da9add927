"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`. To persist tables across
runs, call the underlying job with your own output directory.
"""
