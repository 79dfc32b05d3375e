"""Inventory reports on stored files, folders and series: row counts, sizes and ranges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import SERVED_SERIES_KEY, TIMEFRAMES
from wickline.functions import paths
from wickline.functions.numbers import finite, parse_number, sum_or_zero
from wickline.functions.times import is_valid_epoch, parse_epoch, parse_iso, span_days
from wickline.operators.projection import with_columns_no_pushdown
from wickline.operators.ranking import top_n
from wickline.session import checkpoint, resolve_output_folder, run_concurrently
from wickline.sources.csv_files import write_report
from wickline.sources.inputs import load

ARTIFACT_KINDS = ("models", "scalers", "predictions", "metrics")

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def profile_files(raw: DataFrame, stored: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute the row count, time range, close price range and size of each file.

    The time range falls back to the date column only if a file has no valid epoch timestamps.
    """
    epoch = parse_epoch("timestamp_text")
    raw_candles = raw.select(
        F.lit("raw").alias("source"),
        "path",
        epoch.alias("ts"),
        F.when(epoch.isNull(), parse_iso("date_text")).alias("date_utc"),
        parse_number("close").alias("close"),
    )
    candles = raw_candles.union(
        stored.select(
            F.lit("stored"),
            "path",
            F.when(is_valid_epoch("ts"), F.col("ts")),
            "date_utc",
            finite("close"),
        )
    )
    start, end = (
        F.coalesce(F.timestamp_seconds(agg_fn("ts")), agg_fn("date_utc"))
        for agg_fn in (F.min, F.max)
    )
    profiles = candles.groupBy("source", "path").agg(
        F.count("*").alias("row_count"),
        *_time_range_columns(start, end),
        F.min("close").alias("close_min"),
        F.max("close").alias("close_max"),
    )
    profiles_with_size = profiles.join(listing, "path", "left")
    return profiles_with_size.select(
        *profiles.columns, paths.megabytes("size_bytes").alias("size_mb")
    )


def _time_range_columns(start: Column, end: Column) -> list[Column]:
    return [
        start.alias("min_time"),
        end.alias("max_time"),
        span_days(start, end).alias("span_days"),
    ]


def _total_bytes() -> Column:
    return sum_or_zero(F.col("size_bytes").cast("double"))


def aggregate_by_folder(row_counts: DataFrame, listing: DataFrame) -> DataFrame:
    """Aggregate file count, row count and size in MB per folder. Multiple ``row_count`` values per ``path`` are summed."""
    files = (
        row_counts.groupBy("path")
        .agg(F.sum("row_count").alias("row_count"))
        .join(listing, "path", "left")
    )
    return files.groupBy(paths.folder_name("path").alias("folder")).agg(
        F.count("*").alias("files"),
        F.sum("row_count").alias("row_count"),
        (_total_bytes() / paths.MEGABYTE).alias("size_mb"),
    )


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, row count and size in MB of each candle folder."""
    raw, stored = (
        load(spark, data_dir, name).select("path")
        for name in ("raw_candles", "stored_candles")
    )
    return aggregate_by_folder(
        raw.union(stored).withColumn("row_count", F.lit(1)),
        load(spark, data_dir, "stored_files"),
    )


def artifact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and size in MB of each training artifact folder, excluding subfolders."""
    folder_pattern = "|".join(
        f"{kind}/{timeframe}" for kind in ARTIFACT_KINDS for timeframe in TIMEFRAMES
    )
    artifact_files = load(spark, data_dir, "stored_files").filter(
        F.col("path").rlike(rf"\A({folder_pattern})/")
    )
    folder = F.substring_index("path", "/", 2)
    top_level_sizes = artifact_files.withColumn(
        "size_bytes", F.when(paths.folder_name("path") == folder, F.col("size_bytes"))
    )
    return top_level_sizes.groupBy(folder.alias("folder")).agg(
        F.count("size_bytes").alias("files"),
        paths.megabytes(_total_bytes()).alias("size_mb"),
    )


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and span in days of each series in the serving table."""
    timestamp = F.when(is_valid_epoch("ts"), F.timestamp_seconds("ts"))
    series = load(spark, data_dir, "ohlcv").groupBy(*SERVED_SERIES_KEY)
    return series.agg(
        F.count("*").alias("row_count"),
        *_time_range_columns(F.min(timestamp), F.max(timestamp)),
    )


def dataset_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every candle file, and write that report together with the folder, artifact and series totals."""
    out_dir = resolve_output_folder(spark, out_dir)
    raw, stored, listing = (
        load(spark, data_dir, name)
        for name in ("raw_candles", "stored_candles", "stored_files")
    )
    profiles = checkpoint(profile_files(raw, stored, listing))
    reports = {
        "files": profiles,
        "layers": aggregate_by_folder(profiles, listing),
        "artifacts": artifact_inventory(spark, data_dir),
        "series": series_inventory(spark, data_dir),
    }
    run_concurrently(
        spark,
        *[
            partial(write_report, df, f"{out_dir}/inventory/{name}")
            for name, df in reports.items()
        ],
    )
    return profiles


def file_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's first two and last two timestamps alongside its min and max, to detect unsorted files."""
    candles = load(spark, data_dir, "raw_candles").select(
        "path", "seq", "timestamp_text"
    )

    def pivot_top_timestamps(order_by: Column, *column_names: str) -> DataFrame:
        timestamp_columns = [
            F.max(F.when(F.col("position") == position, F.col("timestamp_text"))).alias(
                name
            )
            for position, name in enumerate(column_names, start=1)
        ]
        return (
            top_n(candles, ["path"], [order_by], len(column_names))
            .groupBy("path")
            .agg(*timestamp_columns)
        )

    timestamp = parse_number("timestamp_text")
    ranges = candles.groupBy("path").agg(
        F.count("*").alias("row_count"),
        F.min(timestamp).alias("min_ts"),
        F.max(timestamp).alias("max_ts"),
    )
    heads = pivot_top_timestamps(F.asc("seq"), "first_text", "second_text")
    tails = pivot_top_timestamps(F.desc("seq"), "last_text", "next_to_last_text")
    return (
        ranges.join(heads, "path")
        .join(tails, "path")
        .select(
            "path",
            "row_count",
            "first_text",
            "second_text",
            "next_to_last_text",
            "last_text",
            "min_ts",
            "max_ts",
        )
    )


def price_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate close price quantiles per raw file, with a relative rank error of ``rank_error``."""
    closes = with_columns_no_pushdown(
        load(spark, data_dir, "raw_candles"), close=parse_number("close")
    ).dropna(subset="close")
    quantiles = F.percentile_approx(
        "close", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return closes.groupBy("path").agg(
        F.count("*").alias("n_closes"),
        F.min("close").alias("close_min"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max("close").alias("close_max"),
    )


def distinct_candles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct candle count per raw folder, since refetches and copies inflate row counts.

    The HyperLogLog sketch has 2^15 registers, for a standard error of about 0.5%.
    """
    candles = with_columns_no_pushdown(
        load(spark, data_dir, "raw_candles"), ts=parse_epoch("timestamp_text")
    )
    has_key = F.col("instrument").isNotNull() & F.col("ts").isNotNull()
    sketch = F.hll_sketch_agg(
        F.when(has_key, F.xxhash64(F.upper("instrument"), "ts")), 15
    )
    return candles.groupBy(paths.folder_name("path").alias("folder")).agg(
        F.count("*").alias("row_count"),
        F.count_if(has_key).alias("keyed_rows"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )
