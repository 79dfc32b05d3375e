"""Price series operators: number the closes and collect the latest ones into a forecast context."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.domain import CONTEXT_SIZE, LOOKBACK
from wickline.functions import ColumnOrName, signals
from wickline.functions.numbers import integer_divide
from wickline.operators.ranking import top_n
from wickline.operators.scans import overall, running, with_window_aggregates

# About 48 days. A series has at most one close per second, so slice size is bounded regardless of series length.
_SLICE_SECONDS = 1 << 22


def number_closes(
    closes_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("ts",),
    slice_by: ColumnOrName | None = None,
) -> DataFrame:
    """Add each close's 1-based ``position``, and its series' count (``n_closes``), min (``lo``) and max (``hi``)."""
    # Counting the close column makes both scan passes read the same columns, so they share one shuffle.
    close_indicator = F.when(F.col("close").isNotNull(), 1).cast("long")
    return with_window_aggregates(
        closes_df,
        keys,
        order,
        integer_divide("ts", _SLICE_SECONDS) if slice_by is None else slice_by,
        position=running(F.sum, close_indicator),
        n_closes=overall(F.sum, close_indicator),
        lo=overall(F.min, "close"),
        hi=overall(F.max, "close"),
    )


def collect_latest_closes(
    closes_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("ts",),
    size: int = CONTEXT_SIZE,
) -> DataFrame:
    """Collect each series' latest ``size`` rows, oldest first, into ``points`` (structs) and ``closes`` (prices)."""
    latest_df = top_n(closes_df, keys, [F.desc(name) for name in order], size)
    points = F.sort_array(F.collect_list(F.struct(*order, "close")))
    return (
        latest_df.groupBy(*keys)
        .agg(points.alias("points"))
        .withColumn("closes", F.col("points.close"))
    )


def array_tail(items: ColumnOrName, count: Column | int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), F.lit(count))


def build_outlook_columns(closes_col: str) -> dict[str, Column]:
    """Build model-free forecast columns from an array of closes. All are null if it is shorter than ``LOOKBACK``."""
    recent_closes = F.when(
        F.size(closes_col) >= LOOKBACK, array_tail(closes_col, LOOKBACK)
    )
    latest = F.when(F.size(closes_col) >= LOOKBACK, F.element_at(closes_col, -1))

    def mean_of(transform: Callable[[Column], Column]) -> Column:
        return (
            F.aggregate(
                recent_closes, F.lit(0.0), lambda acc, close: acc + transform(close)
            )
            / LOOKBACK
        )

    # Centering on the latest close avoids catastrophic cancellation and gives exactly 0 for a constant series.
    variance = (
        mean_of(lambda close: (close - latest) ** 2)
        - mean_of(lambda close: close - latest) ** 2
    )
    stddev = F.sqrt(F.greatest(variance, F.lit(0.0)))
    volatility = F.when(
        latest.isNotNull(), signals.volatility(stddev, mean_of(lambda close: close))
    )
    return {
        "current_price": latest,
        "momentum_price": signals.momentum_forecast(
            latest, F.element_at(recent_closes, -1 - signals.MOMENTUM_STEPS)
        ),
        "deviation": F.when(latest.isNotNull(), stddev),
        "volatility": volatility,
        "confidence": F.when(latest.isNotNull(), signals.confidence(volatility)),
    }


def with_outlook(contexts_df: DataFrame) -> DataFrame:
    """Filter to contexts with at least ``LOOKBACK`` closes and add the columns from :func:`build_outlook_columns`."""
    return contexts_df.filter(F.size("closes") >= LOOKBACK).withColumns(
        build_outlook_columns("closes")
    )
