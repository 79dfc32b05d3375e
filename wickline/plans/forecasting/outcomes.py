"""Evaluate the forecasts served to users against the actual closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import SERVED_SERIES_KEY
from wickline.functions import signals
from wickline.functions.numbers import finite, floor_to_multiple
from wickline.functions.times import candle_seconds
from wickline.plans.ledgers import open_ledger_table
from wickline.session import resolve_output_folder
from wickline.sources.inputs import load


def with_actual_price(predictions: DataFrame, candles: DataFrame) -> DataFrame:
    """Add the start time (``target_ts``) and close (``actual_price``) of the candle after the one a forecast was made in."""
    interval = candle_seconds("timeframe")
    closes = candles.groupBy(*SERVED_SERIES_KEY, "ts").agg(
        finite(F.max_by("close", "id")).alias("actual_price")
    )
    next_closes = closes.select(
        *SERVED_SERIES_KEY,
        F.try_subtract("ts", interval).alias("made_in"),
        "actual_price",
    )
    aligned = predictions.withColumn(
        "made_in", floor_to_multiple(F.unix_seconds("created_at"), interval)
    )
    return aligned.join(
        next_closes, [*SERVED_SERIES_KEY, "made_in"], "left"
    ).withColumn("target_ts", F.col("made_in") + interval)


def ledger_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series error metrics for the recorded forecasts against the actual closes."""
    with_actuals = with_actual_price(
        load(spark, data_dir, "predictions"), load(spark, data_dir, "ohlcv")
    )
    predicted = finite("predicted_price")
    return with_actuals.groupBy(*SERVED_SERIES_KEY).agg(
        F.count("*").alias("n_predictions"),
        F.count(F.col("actual_price") - predicted).alias("n_scored"),
        *signals.error_metrics("actual_price", predicted),
    )


def with_grades(predictions: DataFrame, candles: DataFrame) -> DataFrame:
    """Add the predicted and actual trends, and ``grade``: 1 if they match, 0 if not, null if either is unknown."""
    current_price = finite("current_price")
    change = signals.change_pct(current_price, finite("predicted_price"))
    trend_cols = {
        "change_pct": change,
        "trend": signals.trend(change),
        "actual_trend": signals.trend(
            signals.change_pct(current_price, "actual_price")
        ),
    }
    with_actuals = with_actual_price(predictions, candles).withColumns(trend_cols)
    return with_actuals.withColumn(
        "grade", (F.col("trend") == F.col("actual_trend")).cast("int")
    )


def grade_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each recorded forecast's trend with the actual trend, and upsert ``is_correct`` into the ledger."""
    ledger = open_ledger_table(
        spark, data_dir, resolve_output_folder(spark, out_dir), "predictions"
    )
    graded = with_grades(ledger.read(), load(spark, data_dir, "ohlcv"))
    is_correct = F.coalesce("grade", "is_correct")
    changed = graded.filter(~is_correct.eqNullSafe(F.col("is_correct")))
    ledger.upsert(
        changed.withColumn("is_correct", is_correct).select(*ledger.schema.names)
    )
    return graded.select(
        "id",
        "change_pct",
        "trend",
        "target_ts",
        "actual_price",
        "actual_trend",
        is_correct.alias("is_correct"),
    )
