"""Batch jobs. Each takes a SparkSession and a source, and returns its result as a DataFrame.

``source`` is a directory of raw tables or any ``MarketSource``. Jobs that write output take a
``target`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
