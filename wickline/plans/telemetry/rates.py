"""Request rates and latencies, computed from counter increases between scrapes.

A decrease is treated as a counter reset, so the entire new value counts as the increase. Windows are
start-exclusive and end-inclusive, and are not extrapolated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.numbers import (
    floor_to_multiple,
    parse_number,
    integer_divide,
    sum_or_zero,
)
from wickline.functions.times import MICROS
from wickline.operators.projection import with_columns_no_pushdown
from wickline.operators.ranking import keep_last
from wickline.operators.scans import (
    preceding,
    with_window_aggregates,
    with_sliding_windows,
)
from wickline.sources import scrapes
from wickline.sources.inputs import load_for_parsing

COUNTER_KEYS = ["instance", "name", "labels"]
RATE_WINDOW_SECONDS = 300

_MINUTE_MICROS = 60 * MICROS
_SLICE_MICROS = 20 * _MINUTE_MICROS


def get_counter_readings(raw_scrapes: DataFrame, *metric_names: str) -> DataFrame:
    """Parse the named counters and deduplicate by counter and ``scraped_at``, keeping the last line's ``value``."""
    return keep_last(
        scrapes.parse_samples(raw_scrapes, *metric_names),
        [*COUNTER_KEYS, "scraped_at"],
        "line_no",
    ).drop("line_no")


def with_increase(readings: DataFrame) -> DataFrame:
    """Add each reading's ``increase`` since the counter's ``previous`` reading, regardless of age (0 for the first)."""
    previous = preceding(F.max, F.struct("scraped_at", "value"))
    with_previous = with_window_aggregates(
        readings,
        COUNTER_KEYS,
        ["scraped_at"],
        integer_divide(F.unix_micros("scraped_at"), _SLICE_MICROS),
        previous=previous,
    )
    value = F.col("value")
    previous_value = F.col("previous.value")
    increase = (
        F.when(value >= previous_value, value - previous_value)
        .when(value < previous_value, value)
        .otherwise(0.0)
    )
    return with_previous.withColumn("increase", increase)


def _minute_end() -> Column:
    return -floor_to_multiple(-F.unix_micros("scraped_at"), _MINUTE_MICROS)


def sum_increase_per_window(increases: DataFrame, *keys: str) -> DataFrame:
    """Sum ``increase`` per key over five-minute sliding windows, with a ``window_end`` at each whole minute.

    Readings are pre-aggregated by minute, so only those sums are exploded into their five overlapping windows.
    """
    minute_totals = increases.groupBy(*keys, _minute_end().alias("minute")).agg(
        F.sum("increase").alias("increase")
    )
    last_window_end = F.col("minute") + (RATE_WINDOW_SECONDS * MICROS - _MINUTE_MICROS)
    exploded = minute_totals.withColumn(
        "end", F.explode(F.sequence("minute", last_window_end, F.lit(_MINUTE_MICROS)))
    )
    return exploded.groupBy(*keys, F.timestamp_micros("end").alias("window_end")).agg(
        F.sum("increase").alias("increase")
    )


def _load_increases(
    spark: SparkSession, data_dir: str, *metric_names: str
) -> DataFrame:
    return with_increase(
        get_counter_readings(
            load_for_parsing(spark, data_dir, "metric_scrapes"), *metric_names
        )
    ).drop("previous")


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request counter's per-second rate over the trailing one and five minutes, at every scrape."""

    def build_rate_columns(window: WindowSpec) -> dict[str, Column]:
        def rate(seconds: int) -> Column:
            return (
                F.sum("increase").over(window.rangeBetween(1 - seconds * MICROS, 0))
                / seconds
            )

        return {"rate_1m": rate(60), "rate_5m": rate(RATE_WINDOW_SECONDS)}

    increases = _load_increases(spark, data_dir, scrapes.REQUESTS).withColumn(
        "micros", F.unix_micros("scraped_at")
    )
    rates = with_sliding_windows(
        increases,
        COUNTER_KEYS,
        "micros",
        build_rate_columns,
        before=RATE_WINDOW_SECONDS * MICROS,
        block=_SLICE_MICROS,
    )
    return rates.select("instance", "labels", "scraped_at", "rate_1m", "rate_5m")


def with_request_rate(windows: DataFrame) -> DataFrame:
    """Return the ``requests`` and per-second ``rate`` of each five-minute window."""
    return windows.select(
        "window_end",
        "requests",
        (F.col("requests") / RATE_WINDOW_SECONDS).alias("rate"),
    )


def service_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service-wide five-minute request rate for every minute."""
    windows = sum_increase_per_window(
        _load_increases(spark, data_dir, scrapes.REQUESTS)
    )
    return with_request_rate(windows.withColumnRenamed("increase", "requests"))


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each handler's mean latency per minute: the duration increase divided by the request count increase."""

    def sum_increase(metric_name: str) -> Column:
        return sum_or_zero(F.when(F.col("name") == metric_name, F.col("increase")))

    increases = _load_increases(
        spark, data_dir, scrapes.DURATION_SUM, scrapes.DURATION_COUNT
    )
    minute_totals = increases.groupBy(
        "instance", "labels", F.timestamp_micros(_minute_end()).alias("window_end")
    ).agg(
        sum_increase(scrapes.DURATION_SUM).alias("seconds"),
        sum_increase(scrapes.DURATION_COUNT).alias("requests"),
    )
    return minute_totals.withColumn("mean_seconds", F.try_divide("seconds", "requests"))


def histogram_quantile(buckets: DataFrame, quantile: float) -> DataFrame:
    """Compute each window's total ``requests`` and its latency quantile in ``seconds``.

    ``increase`` holds the cumulative count for each upper ``bound``. The quantile is linearly interpolated within
    its bucket and capped at the highest finite bound.
    """
    bound, count = F.col("bound"), F.col("increase")
    window = Window.partitionBy("window_end")
    bucket_ranges = buckets.withColumns(
        {
            "requests": F.max(F.when(bound == math.inf, count)).over(window),
            "lower": F.lag(bound).over(window.orderBy(bound)),
            "below": F.lag(count, default=0.0).over(window.orderBy(bound)),
        }
    )
    rank = quantile * F.col("requests")
    lower_bound = F.coalesce("lower", F.lit(0.0))
    interpolated = lower_bound + F.try_divide(
        (bound - lower_bound) * (rank - F.col("below")), count - F.col("below")
    )
    seconds = F.when(bound < math.inf, interpolated).otherwise(F.col("lower"))
    candidate_buckets = bucket_ranges.filter((F.col("requests") > 0) & (count >= rank))
    return candidate_buckets.groupBy("window_end", "requests").agg(
        F.min_by(seconds, bound).alias("seconds")
    )


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's 95th percentile latency each minute from five minutes of histogram buckets."""
    windows = sum_increase_per_window(
        _load_increases(spark, data_dir, scrapes.DURATION_BUCKET), "labels"
    )
    bound = F.when(F.col("le") == "+Inf", math.inf).otherwise(parse_number("le"))
    with_bounds = with_columns_no_pushdown(
        windows.withColumn("le", scrapes.label("labels", "le")), bound=bound
    ).dropna(subset="bound")
    buckets = with_bounds.groupBy("window_end", "bound").agg(
        F.sum("increase").alias("increase")
    )
    return histogram_quantile(buckets, 0.95).withColumnRenamed("seconds", "p95_seconds")
