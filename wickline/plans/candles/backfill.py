"""Backfill full histories by paginating backwards through a provider's USD candles."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import HISTORY_USD_INR, PRICE_FLOOR, PRICES, SERIES_KEY
from wickline.functions.text import add_suffix
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint, resolve_output_folder, run_concurrently
from wickline.sources import fetching, layouts
from wickline.sources.csv_files import (
    publish_report,
    write_filtered_series,
    write_report,
    write_series,
)
from wickline.sources.history_pages import PageSource, RecordedPages
from wickline.sources.inputs import load
from wickline.sources.payloads import failed_pages, valid_candles
from wickline.sources.provider import DEFAULT_PAGE_LIMIT, RateLimitConfig, Provider

# Raw layout defaults for records with no feed metadata.
_DEFAULT_FEED = {"feed_type": "267", "market": "cadli"}

_PAGE_KEYS = [*SERIES_KEY, "to_ts"]


class PaginationResult(NamedTuple):
    """The valid candles and the visited pages, both with their ``page`` number, and the visited pages that failed."""

    candles: DataFrame
    visits: DataFrame
    failures: DataFrame


def paginate_series(
    source: PageSource, lower_bounds: DataFrame | None = None
) -> PaginationResult:
    """Paginate backwards through every series.

    A full page links to the page that ends just before its oldest candle. Pagination stops at a page that is empty,
    partial or missing, or that does not move the cursor back. If ``lower_bounds`` is given, only its series are
    paginated, and only until a page reaches the ``floor`` timestamp. Pages are parsed in parallel, one read-ahead
    batch at a time; only their cursors are followed sequentially.
    """
    cursors = source.first_cursors().withColumn("walked", F.lit(0))
    batches = []
    cursors = (
        cursors.withColumn("floor", F.lit(-1))
        if lower_bounds is None
        else cursors.join(lower_bounds, list(SERIES_KEY))
    )
    while True:
        pages = checkpoint(source.pages(cursors))
        candles = checkpoint(valid_candles(pages.drop("cursor", "walked")))
        progress = checkpoint(_follow_page_cursors(pages, candles))
        visited_pages = progress.select(
            *SERIES_KEY, "walked", F.posexplode("walk.visited").alias("step", "to_ts")
        )
        visited_pages = visited_pages.select(
            *_PAGE_KEYS, (F.col("walked") + F.col("step") + 1).alias("page")
        )
        failures = failed_pages(
            pages.join(visited_pages.join(candles, _PAGE_KEYS, "left_anti"), _PAGE_KEYS)
        ).select(*_PAGE_KEYS)
        batches.append(
            PaginationResult(
                candles.join(visited_pages, _PAGE_KEYS), visited_pages, failures
            )
        )

        n_visited = F.size("walk.visited")
        has_more_pages = (
            F.col("walk.wanted").isNotNull()
            & (n_visited > 0)
            & (F.col("n_pages") >= source.read_ahead)
        )
        cursors = progress.filter(has_more_pages).select(
            *SERIES_KEY,
            "floor",
            F.col("walk.wanted").alias("cursor"),
            (F.col("walked") + n_visited).alias("walked"),
        )
        if cursors.isEmpty():
            return PaginationResult(
                *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*batches))
            )


def _follow_page_cursors(pages: DataFrame, candles: DataFrame) -> DataFrame:
    """Return a ``walk`` struct per series: this batch's ``visited`` pages in order, and the next cursor, ``wanted``."""
    is_full = F.col("n_records") >= F.coalesce("page_limit", F.lit(DEFAULT_PAGE_LIMIT))
    next_cursors = (
        candles.filter(is_full)
        .groupBy(*_PAGE_KEYS, "floor")
        .agg((F.min("ts") - 1).alias("leads_to"))
    )
    links = pages.join(
        next_cursors.filter("leads_to >= floor AND leads_to < to_ts").drop("floor"),
        _PAGE_KEYS,
        "left",
    )
    sorted_links = F.sort_array(
        F.collect_list(F.struct("to_ts", "leads_to")), asc=False
    )

    def advance_cursor(acc: Column, link: Column) -> Column:
        visited = F.concat(acc.visited, F.array(link.to_ts)).alias("visited")
        return F.when(
            link.to_ts == acc.wanted, F.struct(link.leads_to.alias("wanted"), visited)
        ).otherwise(acc)

    initial_state = F.struct(
        F.col("cursor").alias("wanted"),
        F.array().cast("array<bigint>").alias("visited"),
    )
    return links.groupBy(*SERIES_KEY, "floor", "cursor", "walked").agg(
        F.aggregate(sorted_links, initial_state, advance_cursor).alias("walk"),
        F.count("*").alias("n_pages"),
    )


def convert_to_inr(candles: DataFrame, usd_inr: float) -> DataFrame:
    """Convert prices from USD to INR, and set ``in_clean`` where the converted close meets the price floor."""
    converted = candles.withColumns({name: F.col(name) * usd_inr for name in PRICES})
    return converted.withColumn("in_clean", F.col("close") >= PRICE_FLOOR)


def backfill(
    source: PageSource, out_dir: str, usd_inr: float = HISTORY_USD_INR
) -> DataFrame:
    """Paginate every series in ``source``, convert to INR, and overwrite the raw and clean files of non-empty series.

    Stored pages cannot be retried. A series that stops at a failed page is reported under ``broken_walks``.
    """
    result = paginate_series(source)
    write_report(
        result.failures.withColumnRenamed("to_ts", "failed_to_ts"),
        f"{out_dir}/broken_walks",
    )
    return _write_history(result.candles, out_dir, usd_inr)


def backfill_from(
    provider: Provider,
    ranges: DataFrame,
    out_dir: str,
    rate_limit: RateLimitConfig = RateLimitConfig(),
    usd_inr: float = HISTORY_USD_INR,
) -> DataFrame:
    """Like :func:`backfill`, but fetch pages on the executors with rate limiting and retries.

    A series with a page that exhausts its retries is reported under ``broken_walks``, and its files are left unchanged.
    """
    pages = fetching.fetch_pages(provider, ranges, rate_limit)
    failed_series = (
        fetching.build_pagination_report(pages)
        .filter(F.col("status") == "broken")
        .select(*SERIES_KEY, "failed_to_ts")
    )
    complete_series_pages = Lookup(
        publish_report(failed_series, f"{out_dir}/broken_walks"), SERIES_KEY
    ).join(pages, "to_ts", "left_anti")
    return _write_history(
        fetching.extract_fetched_candles(complete_series_pages), out_dir, usd_inr
    )


def _write_history(candles: DataFrame, out_dir: str, usd_inr: float) -> DataFrame:
    converted = convert_to_inr(candles.fillna(_DEFAULT_FEED), usd_inr)
    history = checkpoint(
        converted.select(*SERIES_KEY, "page", "ts", *_DEFAULT_FEED, *PRICES, "in_clean")
    )
    csv_rows = history.withColumns(
        {
            "unit": layouts.unit(),
            "instrument": add_suffix("symbol", "-INR"),
            "date_text": layouts.raw_date(),
        }
    )
    write_args = (["timeframe", "symbol"], ["ts", "page"], layouts.headed(layouts.RAW))
    run_concurrently(
        history.sparkSession,
        lambda: write_series(csv_rows, f"{out_dir}/backfill/raw", *write_args),
        lambda: write_filtered_series(
            csv_rows, F.col("in_clean"), f"{out_dir}/backfill/clean", *write_args
        ),
    )
    return history


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    usd_inr: float = HISTORY_USD_INR,
) -> DataFrame:
    """Backfill every coin's candle history in INR from the recorded USD pages."""
    return backfill(
        RecordedPages(load(spark, data_dir, "api_responses")),
        resolve_output_folder(spark, out_dir),
        usd_inr,
    )
