"""Semi-join reduction: prune a large stored table to the rows that a small input can match, before any shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, to_column
from wickline.functions.numbers import integer_divide
from wickline.operators.lookup import Lookup

Range = tuple[int, int]

_NUM_RANGE_BUCKETS = 32


def compute_covering_ranges(
    df: DataFrame, value: ColumnOrName, worth_skipping: int = 1
) -> list[Range]:
    """Return at most a few dozen ascending, inclusive ranges that cover all non-null values of an integer column.

    With a single min-to-max range, one outlier would force a scan of everything in between. The span is instead split
    into equal-width buckets, each narrowed to its own min and max. Gaps smaller than ``worth_skipping`` are merged.
    """
    min_max = [F.min(value), F.max(value)]
    low, high = df.agg(*min_max).first()
    if low is None or high - low <= worth_skipping:
        return [] if low is None else [(low, high)]
    bucket = integer_divide(value, (high - low) // _NUM_RANGE_BUCKETS + 1)
    bucket_bounds = (
        df.filter(to_column(value).isNotNull()).groupBy(bucket).agg(*min_max).collect()
    )
    ranges: list[Range] = []
    for _, start, end in sorted(bucket_bounds):
        if ranges and start - ranges[-1][1] <= worth_skipping:
            start = ranges.pop()[0]
        ranges.append((start, end))
    return ranges


def within(
    value: ColumnOrName, ranges: Sequence[Range], bound: Callable[[int], Column] = F.lit
) -> Column:
    """Build a predicate that matches values in any of the ranges and lets Parquet skip row groups and pages."""
    return reduce(
        or_,
        [to_column(value).between(bound(start), bound(end)) for start, end in ranges],
        F.lit(False),
    )


def anti_join_stored(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose integer ``key`` is not in ``stored_df``.

    The key ranges of ``df`` are pushed down to the scan of ``stored_df``. The result is then semi-joined to the keys,
    by broadcast if they are few, so only true matches reach the anti-join. ``df`` is read several times, so it should
    be cheap to recompute.
    """
    pruned_df = stored_df.filter(
        within(key, compute_covering_ranges(df, key, worth_skipping=1 << 16))
    ).select(key)
    return df.join(
        Lookup(df.select(key), [key]).join(pruned_df, how="left_semi"), key, "left_anti"
    )
