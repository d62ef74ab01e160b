"""Runnable jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that write data also take an output directory. If it is omitted, they do a trial run that writes to a new
directory under ``spark.checkpoint.dir``.
"""
