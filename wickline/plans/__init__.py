"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations and ``job(spark, data_dir, ...)`` entry points that apply them to the
input tables. Jobs that write output accept ``out_dir``, which defaults to a new directory in shared storage.

A ``.sql`` file next to a job is an independent reference implementation in DuckDB SQL. The tests compare their results.
"""
