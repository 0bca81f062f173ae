"""Batch jobs. Each takes a SparkSession and the location of the feeds, and returns a DataFrame.

Jobs that write tables also take a `target` directory. If it is omitted, they do a dry run in a scratch directory.
"""
