"""Column expressions for forecasting: momentum, volatility, confidence, trend, scaling and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.domain import LOOKBACK
from wickline.functions import ColumnOrName, to_column

MOMENTUM_STEPS = 9

# Absolute percentage change above which a price move counts as a trend.
TREND_THRESHOLD = 2


def momentum_forecast(last_close: ColumnOrName, lagged_close: ColumnOrName) -> Column:
    """Return the last close plus the mean change per step since ``lagged_close``, ``MOMENTUM_STEPS`` rows earlier."""
    return (
        to_column(last_close)
        + (to_column(last_close) - to_column(lagged_close)) / MOMENTUM_STEPS
    )


def seeded_normal(seed: int, *keys: ColumnOrName) -> Column:
    """Return a standard normal sample determined only by the seed and keys; ``randn`` would vary with partitioning."""
    u1, u2 = (
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(n), *keys), 11) + 1)
        / 2.0**53
        for n in (0, 1)
    )
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * F.pi() * u2)


def volatility(stddev: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the standard deviation as a percentage of the mean, or 10 if the mean is not positive."""
    return F.when(
        to_column(mean) > 0, 100 * to_column(stddev) / to_column(mean)
    ).otherwise(10.0)


def confidence(volatility_pct: ColumnOrName) -> Column:
    """Return a confidence score from 50 to 95 that drops three points per percentage point of volatility."""
    return F.rint(95 - F.least(3 * to_column(volatility_pct), F.lit(45.0))).cast("int")


def change_pct(current: ColumnOrName, future: ColumnOrName) -> Column:
    """Return the percentage change from ``current`` to ``future``; null if ``current`` is 0."""
    return (
        F.try_divide(to_column(future) - to_column(current), to_column(current)) * 100
    )


def trend(pct_change: ColumnOrName) -> Column:
    """Classify a percentage change as ``bullish``, ``bearish`` or ``neutral``; null if the change is null."""
    pct_change = to_column(pct_change)
    return (
        F.when(pct_change > TREND_THRESHOLD, "bullish")
        .when(pct_change < -TREND_THRESHOLD, "bearish")
        .when(pct_change.isNotNull(), "neutral")
    )


def context_status(n_closes: ColumnOrName, ready_status: Column | str = "ok") -> Column:
    """Return ``ready_status`` for at least ``LOOKBACK`` closes, ``insufficient`` for fewer, or ``no_data`` for none."""
    n_closes = to_column(n_closes)
    return (
        F.when(n_closes >= LOOKBACK, ready_status)
        .when(n_closes > 0, "insufficient")
        .otherwise("no_data")
    )


def scale_range(lo: ColumnOrName = "lo", hi: ColumnOrName = "hi") -> Column:
    """Return the min-max scaling denominator ``hi - lo``, or 1 for a constant series."""
    return F.when(
        to_column(hi) > to_column(lo), to_column(hi) - to_column(lo)
    ).otherwise(1.0)


def scale(
    price: ColumnOrName, lo: ColumnOrName = "lo", hi: ColumnOrName = "hi"
) -> Column:
    """Min-max scale prices from ``[lo, hi]`` to ``[0, 1]``."""
    return (to_column(price) - to_column(lo)) / scale_range(lo, hi)


def unscale(
    scaled: ColumnOrName, lo: ColumnOrName = "lo", hi: ColumnOrName = "hi"
) -> Column:
    """Convert scaled values back to prices, inverting :func:`scale`."""
    return to_column(scaled) * scale_range(lo, hi) + to_column(lo)


def error_metrics(
    actual: ColumnOrName, predicted: ColumnOrName, prefix: str = ""
) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``mape`` aggregate expressions over rows where both values are non-null."""
    abs_error = F.abs(to_column(actual) - to_column(predicted))
    return [
        F.sqrt(F.avg(abs_error * abs_error)).alias(f"{prefix}rmse"),
        F.avg(abs_error).alias(f"{prefix}mae"),
        (100 * F.avg(abs_error / F.greatest(F.abs(actual), F.lit(1e-8)))).alias(
            f"{prefix}mape"
        ),
    ]
