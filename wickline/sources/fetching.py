"""Fetch history through the paginated data source: split it into ranges and report pagination status."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.domain import SERIES_KEY
from wickline.functions.times import candle_seconds
from wickline.session import checkpoint, scratch_folder, get_shuffle_partitions
from wickline.sources import files
from wickline.sources.payloads import valid_candles
from wickline.sources.provider import (
    ProviderResponse,
    RateLimitConfig,
    Provider,
    RecordedProvider,
    create_paged_source,
)

_NO_FLOOR = -1

# A page can be a few hundred kilobytes. Keep row groups small so that one lookup does not decode many other pages.
_PAGE_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
}


def build_full_ranges(cursors: DataFrame) -> DataFrame:
    """Build one page range per series, from its ``cursor`` back to the start of its history."""
    return cursors.select(
        *SERIES_KEY,
        F.col("cursor").cast("long"),
        F.lit(_NO_FLOOR).cast("long").alias("floor"),
    )


def split_ranges(
    series: DataFrame, since: int, as_of: int, candles_per_range: int = 20_000
) -> DataFrame:
    """Split each series' history up to ``as_of`` into page ranges that connections can fetch in parallel.

    ``since`` is the approximate start of history. The oldest range has no lower bound, so a bad estimate loses no data.
    """
    range_seconds = candle_seconds("timeframe").cast("long") * candles_per_range
    cursor = F.col("cursor")
    cursors = F.explode(
        F.sequence(
            F.lit(as_of).cast("long"),
            F.lit(min(since, as_of)).cast("long"),
            -range_seconds,
        )
    )
    lower_bound = F.when(
        cursor - range_seconds >= since, cursor - range_seconds
    ).otherwise(_NO_FLOOR)
    return series.select(*SERIES_KEY, cursors.alias("cursor")).withColumn(
        "floor", lower_bound
    )


def fetch_pages(
    provider: Provider,
    ranges: DataFrame,
    rate_limit: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Fetch ``ranges``, returning one row per requested page with its ``calls``, ``failed`` flag and last response.

    The result is checkpointed, so downstream reads do not call the provider again. Losing an executor repeats only
    its own connections' calls. If ranges have a ``bucket``, each bucket is fetched by one connection, series by series.
    """
    spark = ranges.sparkSession
    source_name = f"provider_pages_{uuid.uuid4().hex}"
    spark.dataSource.register(create_paged_source(source_name, provider, rate_limit))
    if "bucket" in ranges.columns:
        partitioned = ranges.repartitionById(
            rate_limit.connections, F.col("bucket")
        ).sortWithinPartitions("bucket", *SERIES_KEY)
    else:
        partitioned = ranges.repartition(rate_limit.connections)
    with scratch_folder(spark) as scratch:
        partitioned.drop("bucket").write.parquet(f"{scratch}/ranges")
        return checkpoint(
            spark.read.format(source_name).load(
                files.get_qualified_uri(spark, f"{scratch}/ranges")
            )
        )


def extract_fetched_candles(pages: DataFrame) -> DataFrame:
    """Extract valid candles from fetched pages, dropping those at or below ``floor``, which the next range covers."""
    return (
        valid_candles(pages.drop("calls", "failed"))
        .filter(F.col("ts") > F.col("floor"))
        .drop("floor")
    )


def build_pagination_report(pages: DataFrame) -> DataFrame:
    """Summarize each series: ``complete`` or ``broken`` status, latest failed page, total calls and successful pages."""
    status = F.when(F.bool_or("failed"), "broken").otherwise("complete")
    return pages.groupBy(*SERIES_KEY).agg(
        status.alias("status"),
        F.max(F.when(F.col("failed"), F.col("to_ts"))).alias("failed_to_ts"),
        F.sum("calls").cast("int").alias("calls"),
        F.count_if(~F.col("failed")).cast("int").alias("pages"),
    )


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the hash ``bucket`` in which :func:`replaying` stores the responses for each row's ``symbol``."""
    return df.withColumn(
        "bucket",
        (F.crc32("symbol") % get_shuffle_partitions(df.sparkSession)).cast("int"),
    )


@contextmanager
def replaying(answers: DataFrame) -> Iterator[Provider]:
    """Yield a provider that replays recorded responses, indexed once on entry. ``answers`` must have a ``symbol``."""
    spark = answers.sparkSession
    num_buckets = get_shuffle_partitions(answers.sparkSession)
    order_by = ["bucket", *SERIES_KEY, F.desc("to_ts"), "response_id"]
    bucketed = with_bucket(
        answers.select(*SERIES_KEY, "to_ts", "response_id", *ProviderResponse._fields)
    )
    with scratch_folder(spark) as scratch:
        writer = (
            bucketed.repartition(num_buckets, "bucket")
            .sortWithinPartitions(*order_by)
            .write.partitionBy("bucket")
        )
        writer.options(**_PAGE_ROW_GROUP_OPTIONS).parquet(f"{scratch}/answers")
        yield RecordedProvider(
            files.get_qualified_uri(spark, f"{scratch}/answers"), num_buckets
        )
