"""Distributed training and inference of one recurrent price model per series.

Spark partitions the series into size-limited shards, runs the epochs, and handles best-weight selection and early
stopping in SQL. Python only runs the numerical computation, one shard at a time.
"""
