"""Helpers for projections that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Apply ``withColumns`` and block predicate pushdown, for parsed values that are filtered downstream.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would re-parse every
    row for each predicate. It cannot push a filter below the generator that produces its columns.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
