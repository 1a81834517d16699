"""Predefined jobs. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Jobs never modify their input. Jobs that persist tables, models or messages write them to the ``home``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
