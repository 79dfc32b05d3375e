"""Merge per-coin files into one labelled, chronologically sorted dataset per timeframe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import PRICE_FLOOR, PRICES
from wickline.functions import ColumnOrName, paths
from wickline.functions.numbers import is_finite_at_least, parse_number
from wickline.functions.text import add_suffix
from wickline.functions.times import parse_day_first, format_utc
from wickline.operators.lookup import Lookup
from wickline.operators.projection import with_columns_no_pushdown
from wickline.operators.scans import running, with_window_aggregates, with_sorted_slices
from wickline.plans.registry import with_symbol
from wickline.session import checkpoint, resolve_output_folder
from wickline.sources import layouts
from wickline.sources.csv_files import write_series
from wickline.sources.inputs import load, load_for_parsing


def resolve_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the coin symbol, label and model name of every listed CSV file from its name."""
    coins = load(spark, data_dir, "coins")
    csv_files = load(spark, data_dir, "stored_files").filter(
        F.col("path").endswith(".csv")
    )
    resolved = with_symbol(
        csv_files.select("path", paths.file_stem("path").alias("stem")), coins
    )
    return resolved.join(coins.select("symbol", "alias"), "symbol", "left").select(
        "path",
        "stem",
        "symbol",
        F.col("alias").isNotNull().alias("registered"),
        paths.file_label("path").alias("label"),
        paths.file_model_name("path").alias("model_name"),
    )


def _write_merged(
    merged: DataFrame,
    merged_dir: str,
    sort_cols: Sequence[ColumnOrName],
    columns: Sequence[Column],
) -> None:
    write_series(
        merged,
        merged_dir,
        ["timeframe"],
        sort_cols,
        columns,
        keep_others=False,
        presorted=True,
    )


def merge_by_timestamp(raw: DataFrame, coins: DataFrame, out_dir: str) -> DataFrame:
    """Label the uncleaned rows with their coin, write them in timestamp order, and return them with their ``position``.

    Rows without a numeric timestamp sort last. Output files from earlier merges are excluded.
    """
    is_input = paths.file_timeframe("path").isNotNull() & ~paths.file_name(
        "path"
    ).contains("merged")
    stems = (
        raw.select("path")
        .distinct()
        .filter(is_input)
        .withColumn("stem", paths.file_stem("path"))
    )
    files = with_symbol(stems, coins).select(
        "path", "symbol", paths.file_timeframe("path").alias("timeframe")
    )
    candles = (
        Lookup(checkpoint(files), ["path"])
        .join(raw, "seq")
        .drop("path", "unit", "instrument")
    )

    sort_cols = [F.asc_nulls_last("time"), "symbol", "seq"]
    merged = with_sorted_slices(
        candles.withColumn("time", parse_number("timestamp_text")),
        ["timeframe", *sort_cols],
    )
    metadata_cols = {"instrument": add_suffix("symbol", "-INR"), "unit": layouts.unit()}
    columns = layouts.headed(
        layouts.RAW, TIMESTAMP="timestamp_text", **{layouts.COIN_HEADING: "symbol"}
    )
    _write_merged(
        merged.withColumns(metadata_cols), f"{out_dir}/raw_merged", sort_cols, columns
    )

    numbered = with_window_aggregates(
        merged, ["timeframe"], sort_cols, "slice", position=running(F.sum, F.lit(1))
    ).withColumns(metadata_cols)
    return numbered.select(
        "seq",
        "timeframe",
        "position",
        "symbol",
        *metadata_cols,
        "timestamp_text",
        *PRICES,
        "date_text",
    )


def merge_coin_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the raw files of each timeframe into one dataset, sorted by timestamp and coin."""
    raw = load_for_parsing(spark, data_dir, "raw_candles")
    coins = load(spark, data_dir, "coins")
    return merge_by_timestamp(raw, coins, resolve_output_folder(spark, out_dir))


def merge_by_date(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows that have a valid date and prices of at least 1 INR, sorted by date and then by file label."""
    parsed = with_columns_no_pushdown(
        raw.filter(paths.file_timeframe("path").isNotNull()),
        candle_time=parse_day_first("date_text"),
        **{name: parse_number(name) for name in PRICES},
    )
    valid_rows = parsed.filter(
        F.col("candle_time").isNotNull() & is_finite_at_least(PRICE_FLOOR, *PRICES)
    ).select(
        "seq",
        paths.file_timeframe("path").alias("timeframe"),
        paths.file_label("path").alias("label"),
        "candle_time",
        *PRICES,
    )
    sort_cols = ["candle_time", "label", "seq"]
    merged = with_sorted_slices(valid_rows, ["timeframe", *sort_cols]).drop("slice")
    columns = [
        format_utc(F.unix_seconds("candle_time")).alias("DATE"),
        *[F.col(name).alias(name.upper()) for name in PRICES],
        F.col("label").alias(layouts.COIN_HEADING),
    ]
    _write_merged(merged, f"{out_dir}/merged_by_date", sort_cols, columns)
    return merged


def merge_by_calendar_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the raw files of each timeframe by their date strings, which may be in day-first format."""
    return merge_by_date(
        load_for_parsing(spark, data_dir, "raw_candles"),
        resolve_output_folder(spark, out_dir),
    )
