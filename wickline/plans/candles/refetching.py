"""Re-ingest the training archive from a rate-limited provider that can fail intermittently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import HISTORY_USD_INR, SERIES_KEY
from wickline.functions.numbers import finite
from wickline.functions.text import add_suffix
from wickline.operators.lookup import Lookup
from wickline.operators.scans import running, with_window_aggregates
from wickline.plans.candles.archive import open_archive_table
from wickline.plans.candles.backfill import convert_to_inr
from wickline.session import checkpoint, resolve_output_folder, get_shuffle_partitions
from wickline.sources import fetching
from wickline.sources.csv_files import write_report
from wickline.sources.history_pages import RecordedPages
from wickline.sources.inputs import load
from wickline.sources.maintained import month_index
from wickline.sources.provider import RateLimitConfig, Provider
from wickline.sources.tables import Table


def refetch(
    archive: Table,
    provider: Provider,
    ranges: DataFrame,
    rate_limit: RateLimitConfig = RateLimitConfig(),
    usd_inr: float = HISTORY_USD_INR,
) -> DataFrame:
    """Fetch USD candles for the given ranges and replace each series that was fully paginated and has clean candles.

    A series whose pagination failed is left unchanged, since the partial result lacks the older history. All series are
    replaced in a single write. Returns the report from :func:`~wickline.sources.fetching.build_pagination_report` with
    ``fetched`` (the clean candle count, including duplicates) and ``replaced`` (whether the series was replaced).
    """
    keys = list(SERIES_KEY)
    pages = fetching.fetch_pages(provider, ranges, rate_limit)
    candles = checkpoint(
        convert_to_inr(fetching.extract_fetched_candles(pages), usd_inr).filter(
            "in_clean"
        )
    )
    counts = candles.groupBy(*keys).agg(F.count("*").alias("fetched"))
    pagination = (
        fetching.build_pagination_report(pages)
        .join(counts, keys, "left")
        .fillna({"fetched": 0})
    )
    report = checkpoint(
        pagination.withColumn(
            "replaced", (F.col("status") == "complete") & (F.col("fetched") > 0)
        )
    )
    archive.upsert(
        _to_archive_lines(
            Lookup(report.filter("replaced"), keys).join(candles, "ts", "left_semi")
        )
    )
    return report


def _to_archive_lines(candles: DataFrame) -> DataFrame:
    """Convert candles to archive rows, numbered by timestamp per series. On ties, the later page gets the higher ``seq``."""
    numbered = with_window_aggregates(
        candles,
        SERIES_KEY,
        ["ts", "page", "position"],
        month_index("ts"),
        seq=running(F.sum, F.lit(1)),
    )
    return numbered.withColumns(
        {
            "layer": F.lit("archive"),
            "instrument": add_suffix("symbol", "-INR"),
            "date_utc": F.timestamp_seconds("ts"),
        }
    )


def refetch_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pause_seconds: float = 0.0,
    calls_per_page: int = 3,
    usd_inr: float = HISTORY_USD_INR,
) -> DataFrame:
    """Refetch the archive by replaying recorded API responses, and return summary statistics for each stored series.

    Recorded responses need no throttling. For a live provider, use :func:`refetch`, which waits half a second between calls.
    Pagination failures are written to ``broken_walks``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    archive = open_archive_table(spark, data_dir, out_dir)
    recorded_pages = RecordedPages(load(spark, data_dir, "api_responses"))
    rate_limit = RateLimitConfig(
        pause_seconds,
        calls_per_page,
        RateLimitConfig.connections if pause_seconds else get_shuffle_partitions(spark),
    )
    ranges = fetching.with_bucket(
        fetching.build_full_ranges(recorded_pages.first_cursors())
    )
    with fetching.replaying(recorded_pages.answers()) as provider:
        report = refetch(archive, provider, ranges, rate_limit, usd_inr)
    write_report(
        report.filter(F.col("status") == "broken").select(*SERIES_KEY, "failed_to_ts"),
        f"{out_dir}/broken_walks",
    )

    archive_stats = (
        archive.read()
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(finite("close")).alias("close_sum"),
        )
    )
    return report.join(archive_stats, list(SERIES_KEY), "left").fillna(
        {"stored_rows": 0}
    )
