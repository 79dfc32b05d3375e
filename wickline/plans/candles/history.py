"""Build raw and clean history files from INR-denominated candle pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import PRICE_FLOOR, PRICES
from wickline.functions.text import before_suffix, null_if_empty
from wickline.operators.ranking import keep_first
from wickline.plans.registry import parse_selection
from wickline.session import checkpoint, resolve_output_folder, run_concurrently
from wickline.sources import layouts
from wickline.sources.csv_files import (
    read_series,
    restore_partition_key,
    write_filtered_series,
    write_series,
)
from wickline.sources.inputs import load_responses
from wickline.sources.payloads import candle_records, valid_candles
from wickline.sources.tables import list_committed_writes, writing

log = logging.getLogger(__name__)


def candle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all history and sync pages into one typed row per record."""
    pages = load_responses(spark, data_dir, "history", "sync")
    return candle_records(pages).select(
        "response_id", "position", "subject", "timeframe", "ts", *PRICES, "volume"
    )


def filter_inr_pages(pages: DataFrame, timeframe: str) -> DataFrame:
    """Return the INR-denominated history pages for the given timeframe."""
    return pages.filter(
        (F.col("timeframe") == timeframe) & F.col("subject").endswith("-INR")
    )


def deduplicate_candles(pages: DataFrame) -> DataFrame:
    """Deduplicate each instrument's valid candles across overlapping pages, keeping the first fetched version."""
    columns = (
        "timeframe",
        "ts",
        "response_id",
        "position",
        "unit",
        "feed_type",
        "market",
        *PRICES,
        "volume",
    )
    candles = valid_candles(pages).select(
        F.col("subject").alias("instrument"), *columns
    )
    return keep_first(
        candles, ["instrument", "timeframe", "ts"], "response_id", "position"
    )


def rebuild_hourly_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, coins: str = "all"
) -> DataFrame:
    """Rebuild the raw and clean hourly files for a comma-separated list of coins, preserving the original volumes.

    The clean files exclude candles that closed below 1 INR. A coin whose pages are all unreadable keeps its
    existing files, and requested coins with no pages are logged.
    """
    rebuilt_dir = f"{resolve_output_folder(spark, out_dir)}/rebuilt"
    pages = filter_inr_pages(load_responses(spark, data_dir, "history"), "hourly")
    if selected_symbols := parse_selection(coins):
        symbol = F.upper(before_suffix("subject", "-INR"))
        pages = pages.filter(symbol.isin(selected_symbols))
        if unknown_symbols := set(selected_symbols) - set(
            pages.agg(F.collect_set(symbol)).first()[0]
        ):
            log.warning(
                "Unknown coins, without any hourly page: %s",
                ", ".join(sorted(unknown_symbols)),
            )

    raw = checkpoint(deduplicate_candles(pages)).withColumns(
        {
            "symbol": before_suffix("instrument", "-INR"),
            "unit": F.coalesce("unit", layouts.unit()),
            "date_text": layouts.raw_date(),
            **layouts.clean_dates(),
        }
    )
    is_clean = F.col("close") >= PRICE_FLOOR
    clean_cols = layouts.headed(layouts.CLEAN["hourly"])
    partition_cols = ["timeframe", "symbol"]
    run_concurrently(
        spark,
        lambda: write_series(
            raw,
            f"{rebuilt_dir}/raw",
            partition_cols,
            ["ts"],
            layouts.headed(layouts.RAW),
        ),
        lambda: write_filtered_series(
            raw, is_clean, f"{rebuilt_dir}/clean", partition_cols, ["ts"], clean_cols
        ),
    )
    return raw.filter(is_clean).select(
        "instrument", "ts", *PRICES, "volume", "date_utc", "date_ist"
    )


def append_pages(pages: DataFrame, root: str) -> None:
    """Append the valid candles from unprocessed pages to ``root``, as raw CSV partitioned by subject.

    The rows and their page ids are committed atomically, so an interrupted run cannot lose or duplicate a page.
    """
    spark = pages.sparkSession
    committed_dirs = [
        f"{write.folder}/pages" for write in list_committed_writes(spark, root)
    ]
    processed_ids = spark.read.schema("response_id bigint").parquet(*committed_dirs)
    new_pages = pages.join(processed_ids, "response_id", "left_anti")
    metadata_cols = {
        name: null_if_empty(name)
        for name in ("unit", "feed_type", "market", "instrument")
    }
    csv_rows = checkpoint(
        valid_candles(
            new_pages.select(
                "response_id", "subject", "timeframe", "http_status", "body"
            )
        )
    )
    csv_rows = csv_rows.withColumns({**metadata_cols, "date_text": layouts.raw_date()})
    with writing(spark, root) as write_dir:
        write_series(
            csv_rows,
            f"{write_dir}/rows",
            ["subject"],
            ["response_id", "position"],
            layouts.headed(layouts.RAW),
        )
        new_pages.select("response_id").write.parquet(f"{write_dir}/pages")


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """Read all rows that :func:`append_pages` has committed under ``root``."""
    committed_dirs = [
        f"{write.folder}/rows" for write in list_committed_writes(spark, root)
    ]
    return read_series(
        spark, committed_dirs, ["subject"], layouts.schema_of(layouts.RAW)
    )


def append_daily_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly fetched daily pages to each coin's raw data, and return the full history."""
    root = f"{resolve_output_folder(spark, out_dir)}/raw_daily"
    pages = filter_inr_pages(load_responses(spark, data_dir, "history"), "daily")
    append_pages(pages, root)
    return restore_partition_key(read_appended(spark, root), "subject", pages, "ts")
