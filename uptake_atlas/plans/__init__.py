"""Spark jobs, grouped by domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under the shared checkpoint directory. Functions
that take DataFrames apply the same transformations to data from other sources.
"""
