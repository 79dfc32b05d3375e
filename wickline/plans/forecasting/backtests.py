"""Backtests of the momentum baseline and its confidence score over the full price history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wickline.domain import LOOKBACK, SERIES_KEY
from wickline.functions import signals
from wickline.operators.scans import with_sliding_windows
from wickline.operators.series import number_closes
from wickline.plans.candles.cleaning import clean_candles
from wickline.sources.inputs import load_archive_closes


def compute_confidence_history(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the rolling mean, volatility and confidence over each close and the 59 preceding it."""

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - LOOKBACK, 0)
        return {
            "mean_close": F.avg("close").over(frame),
            "deviation": F.stddev_pop("close").over(frame),
        }

    windowed = with_sliding_windows(
        number_closes(closes, keys),
        keys,
        "position",
        rolling_stats,
        before=LOOKBACK - 1,
    )
    volatility = signals.volatility("deviation", "mean_close")
    return windowed.filter(F.col("position") >= LOOKBACK).select(
        *keys,
        "ts",
        "mean_close",
        volatility.alias("volatility"),
        signals.confidence(volatility).alias("confidence"),
    )


def rolling_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility and confidence the service would have reported at each point of every archived series."""
    return compute_confidence_history(load_archive_closes(spark, data_dir), SERIES_KEY)


def compute_momentum_history(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the momentum forecast at each close with a full lookback window, paired with the actual next close."""

    def backtest_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "predicted_price": signals.momentum_forecast(
                "close", F.lag("close", signals.MOMENTUM_STEPS).over(window)
            ),
            "next_ts": F.lead("ts").over(window),
            "next_close": F.lead("close").over(window),
        }

    windowed = with_sliding_windows(
        number_closes(closes, keys),
        keys,
        "position",
        backtest_columns,
        before=signals.MOMENTUM_STEPS,
        after=1,
    )
    return windowed.filter(F.col("position") >= LOOKBACK).select(
        *keys, "ts", "close", "predicted_price", "next_ts", "next_close"
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the momentum forecast on the cleaned history of every raw file."""
    return compute_momentum_history(
        clean_candles(spark, data_dir).select("path", "ts", "close"), ["path"]
    )
