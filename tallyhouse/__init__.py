"""Warehouse models on Spark: cumulative tables, SCD Type 2 dimensions, facts, activity and graphs.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` the raw inputs and published tables, ``plans`` the batch jobs and ``streaming`` the
jobs that update tables incrementally.
"""

__version__ = "0.1.0"
