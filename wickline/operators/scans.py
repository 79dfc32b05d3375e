"""Window functions for keys that are too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. These operators produce the same results by
splitting each key into ordered slices that are processed in parallel. Use :func:`with_window_aggregates` for frames
that start at the key's first row, and :func:`with_sliding_windows` for bounded frames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, to_column
from wickline.functions.numbers import integer_divide
from wickline.session import checkpoint

Aggregate = Callable[[ColumnOrName], Column]


class WindowAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value, from a key's first row to the frame boundary ``end``."""

    aggregate: Aggregate
    value: ColumnOrName
    end: int


def running(agg_fn: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Define an aggregate over the key's rows up to and including the current row."""
    return WindowAggregate(agg_fn, value, Window.currentRow)


def preceding(agg_fn: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Define an aggregate over the key's rows before the current row."""
    return WindowAggregate(agg_fn, value, -1)


def overall(agg_fn: Aggregate, value: ColumnOrName) -> WindowAggregate:
    """Define an aggregate over all of the key's rows."""
    return WindowAggregate(agg_fn, value, Window.unboundedFollowing)


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: ColumnOrName,
    slices_per_group: int | None = None,
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate, partitioned by ``keys`` and ordered by ``order``.

    ``slice_by`` splits a key into slices and must be non-decreasing along ``order``. Each slice is first aggregated to
    one row. A window over these partial aggregates gives each slice a seed row that accounts for the other slices. The
    seed is sorted first in a regular window over the slice. No task sees more than one slice of a key, or one row per
    slice.

    If integer slices are so fine that even one row per slice is too much for a task, set ``slices_per_group`` to
    process the partial aggregates recursively in groups of that size.
    """
    sliced_df = rows.withColumns(
        {
            "_slice": to_column(slice_by),
            **{name: to_column(agg.value) for name, agg in aggs.items()},
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(F.desc("_seed"), *order)

    seed_aggs, output_cols = {}, {}
    for name, (agg_fn, _, end) in aggs.items():
        if end == Window.unboundedFollowing:
            seed_aggs[name] = overall(agg_fn, name)
            output_cols[name] = F.first(name).over(
                _frame_up_to(slice_window, Window.currentRow)
            )
        else:
            seed_aggs[name] = preceding(agg_fn, name)
            output_cols[name] = agg_fn(name).over(_frame_up_to(slice_window, end))

    totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *[agg.aggregate(name).alias(name) for name, agg in aggs.items()]
    )
    if slices_per_group:
        numbered_df = totals_df.withColumnRenamed("_slice", "_number")
        group = integer_divide("_number", slices_per_group)
        seeds_df = with_window_aggregates(
            numbered_df, keys, ["_number"], group, **seed_aggs
        ).withColumnRenamed("_number", "_slice")
    else:
        seed_cols = {
            name: agg.aggregate(name).over(_frame_up_to(key_window, agg.end))
            for name, agg in seed_aggs.items()
        }
        seeds_df = totals_df.withColumns(seed_cols)
    seeded_df = sliced_df.unionByName(
        seeds_df.withColumn("_seed", F.lit(True)), allowMissingColumns=True
    )
    return (
        seeded_df.withColumns(output_cols)
        .filter(F.col("_seed").isNull())
        .drop("_slice", "_seed")
    )


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def with_sorted_slices(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows globally and add each row's partition ID as ``slice``.

    This provides a ``slice_by`` for orderings without a natural one, such as a column with unbounded ties. Spark
    resamples the range boundaries on every evaluation, so the result is checkpointed to shared storage.
    """
    return checkpoint(rows.orderBy(*order).withColumn("slice", F.spark_partition_id()))


def with_sliding_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
    block: int = 4_096,
) -> DataFrame:
    """Add window columns whose frames extend at most ``before`` back and ``after`` ahead along an integer column.

    Each key is partitioned into blocks of ``block`` units of ``order_col``. Rows near a block boundary are replicated
    to the neighbouring blocks whose frames need them, and the copies are dropped afterwards.
    """
    position = F.col(order_col)
    target_blocks = F.sequence(
        integer_divide(position - after, block),
        integer_divide(position + before, block),
    )
    replicated_df = rows.withColumn("_block", F.explode(target_blocks))
    windowed_df = replicated_df.withColumns(
        dict(build_columns(Window.partitionBy(*keys, "_block").orderBy(order_col)))
    )
    return windowed_df.filter(F.col("_block") == integer_divide(position, block)).drop(
        "_block"
    )
