"""As-of join: match each row to the latest record at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.domain import DAY
from wickline.functions import ColumnOrName, to_column
from wickline.functions.numbers import integer_divide
from wickline.operators.scans import running, with_window_aggregates

# Candles arrive at most hourly, so a slice must span weeks to aggregate many of them. The default width suits quotes.
CANDLE_SLICE_SECONDS = 14 * DAY


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: str,
    name: str,
    tiebreak: str | None = None,
    slice_width: int = 300,
) -> DataFrame:
    """Add the struct ``name``: the latest right row with equal keys and ``right_time <= left_time``, or null.

    ``left_time`` and ``right_time`` must both be timestamps or both integers. Ties on ``right_time`` are resolved by
    the greatest ``tiebreak``; omit it only if there are no such ties. Null keys never match.

    To avoid a range join, both sides are aggregated into one timeline of distinct timestamps. The latest right row is
    forward-filled along it, and each left row is equi-joined on its own timestamp. The timeline is partitioned into
    slices of ``slice_width`` seconds (or integer units), so even a single key is distributed across the cluster.
    """
    join_keys = [*keys, "_time"]
    value_cols = [
        field for field in right_df.columns if field not in (*keys, right_time)
    ]
    timed_left_df = left_df.withColumn("_time", to_column(left_time))
    left_events_df = timed_left_df.select(*join_keys, F.lit(True).alias("_asked"))
    right_events_df = right_df.withColumn("_time", F.col(right_time)).filter(
        F.col(right_time).isNotNull()
    )

    latest_values = [
        F.max_by(field, tiebreak or right_time).alias(field) for field in value_cols
    ]
    # Reusing this count to detect right rows gives both scan passes identical aggregates, so they share one shuffle.
    left_count = F.count("_asked")
    right_record = F.when(
        left_count < F.count("*"),
        F.struct(F.col("_time").alias(right_time), *latest_values),
    )
    events_df = left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    timeline_df = events_df.groupBy(*join_keys).agg(
        right_record.alias(name), (left_count > 0).alias("_asked")
    )
    slice_by = integer_divide(F.col("_time").cast("long"), slice_width)
    filled_df = with_window_aggregates(
        timeline_df, keys, ["_time"], slice_by, **{name: running(F.max, name)}
    )
    return timed_left_df.join(filled_df.filter("_asked"), join_keys, "left").select(
        *left_df.columns, name
    )
