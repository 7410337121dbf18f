"""Batch jobs, organized into one package per subject area.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that publish tables also take
``output_dir``, which defaults to a new directory in the shared scratch space. Reports that take
``warehouse_dir`` read the tables published there; if it is omitted, they derive the same rows from
the raw tables.
"""
