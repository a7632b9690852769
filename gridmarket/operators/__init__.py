"""Reusable DataFrame transformations that do not read sources or write results.

Time-series operators take ``keys``, the columns that identify a series, so the same plan works for
a single hub or every node in the market. List the highest-cardinality key first: Spark's fast
prefix comparison only applies to the first sort key.
"""
