"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write
files also take an ``output`` directory, which defaults to a path under ``spark.checkpoint.dir``.
"""
