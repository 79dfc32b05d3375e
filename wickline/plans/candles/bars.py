"""Aggregate ticks into OHLCV candles, and resample candles to longer timeframes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DAY, HOUR, PRICES
from wickline.functions import ColumnOrName
from wickline.functions.numbers import finite, floor_to_multiple, is_finite
from wickline.functions.times import candle_seconds, explode_timeframes, is_valid_epoch
from wickline.operators.ranking import keep_last
from wickline.plans.market.quotes import filter_market_quotes
from wickline.sources.inputs import load, load_layer

BAR_VALUES = (*PRICES, "volume", "ticks")


def merge_bars(bars: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Merge bars into one per group. ``opened`` and ``closed`` order the bars, so any grouping or row order works."""
    return bars.groupBy(*group_cols).agg(
        F.min_by("open", "opened").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "closed").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("ticks").alias("ticks"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def ticks_as_bars(ticks: DataFrame) -> DataFrame:
    """Convert each valid, deduplicated quote to a single-tick bar, with the start of its UTC hour as ``ts``."""
    sort_key = F.struct(F.col("quoted_at").alias("time"), F.col("quote_id").alias("id"))
    return ticks.select(
        "pair",
        floor_to_multiple(F.unix_seconds("quoted_at"), HOUR).alias("ts"),
        *[F.col("price").alias(name) for name in PRICES],
        finite("volume").alias("volume"),
        F.lit(1).alias("ticks"),
        sort_key.alias("opened"),
        sort_key.alias("closed"),
    )


def ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly and daily candles from the quotes. Days are rolled up from hours, so ticks are grouped once."""
    ticks = (
        filter_market_quotes(load(spark, data_dir, "quotes"))
        .drop("provider")
        .distinct()
    )
    hourly_bars = merge_bars(ticks_as_bars(ticks), "pair", "ts").select(
        "*", explode_timeframes()
    )
    bar_start = floor_to_multiple("ts", candle_seconds("timeframe")).alias("ts")
    return merge_bars(hourly_bars, "pair", "timeframe", bar_start).select(
        "pair", "timeframe", "ts", *BAR_VALUES
    )


def aggregate_daily_bars(hourly_candles: DataFrame) -> DataFrame:
    """Aggregate the latest valid version of each hourly candle into one candle per ``symbol`` and UTC day."""
    hourly_bars = keep_last(
        hourly_candles.filter(is_valid_epoch("ts") & is_finite(*PRICES)),
        ["symbol", "ts"],
        "seq",
    ).withColumns(
        {
            "volume": finite("volume"),
            "ticks": F.lit(1),
            "opened": F.col("ts"),
            "closed": F.col("ts"),
        }
    )
    daily_bars = merge_bars(
        hourly_bars, "symbol", floor_to_multiple("ts", DAY).alias("ts")
    )
    return daily_bars.select("symbol", "ts", *BAR_VALUES).withColumnRenamed(
        "ticks", "hours"
    )


def hourly_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the archive's hourly candles up into daily candles."""
    return aggregate_daily_bars(
        load_layer(spark, data_dir, "archive").filter(F.col("timeframe") == "hourly")
    )
