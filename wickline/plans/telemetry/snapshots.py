"""Point-in-time metrics computed from individual scrapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numbers import ratio_or_zero, sum_or_zero
from wickline.operators.ranking import top_n
from wickline.sources import scrapes
from wickline.sources.inputs import load

_SCRAPE_KEYS = ["instance", "scraped_at"]


def _load_distinct_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the scrapes.

    This is the only shuffle in these jobs: downstream aggregations by scrape reuse its partitioning.
    """
    return load(spark, data_dir, "metric_scrapes").dropDuplicates(_SCRAPE_KEYS)


def _sum_metric(metric_name: str) -> Column:
    return sum_or_zero(F.when(F.col("name") == metric_name, F.col("value")))


def metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every scrape into samples with a name, a map of labels and a value."""
    samples = scrapes.parse_samples(_load_distinct_scrapes(spark, data_dir))
    return samples.select(
        *_SCRAPE_KEYS,
        "line_no",
        "name",
        scrapes.parse_labels("labels").alias("labels"),
        "value",
    )


def service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scrape: sample count, total requests, response bytes and mean latency."""
    total_requests = _sum_metric(scrapes.REQUESTS)
    lines = scrapes.parse_scrape_lines(_load_distinct_scrapes(spark, data_dir))
    return lines.groupBy(*_SCRAPE_KEYS).agg(
        F.count("value").alias("sample_count"),
        total_requests.alias("total_requests"),
        _sum_metric(scrapes.RESPONSE_BYTES).alias("response_bytes"),
        ratio_or_zero(1000 * _sum_metric(scrapes.DURATION_SUM), total_requests).alias(
            "avg_latency_ms"
        ),
    )


def top_handlers(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Return the top ``count`` handlers by request count for each scrape, with their mean latency."""
    metric_names = (scrapes.REQUESTS, scrapes.DURATION_SUM, scrapes.DURATION_COUNT)
    samples = scrapes.parse_samples(
        _load_distinct_scrapes(spark, data_dir), *metric_names
    )
    handler = F.coalesce(scrapes.label("labels", "handler"), F.lit("all")).alias(
        "handler"
    )
    handler_stats = samples.groupBy(*_SCRAPE_KEYS, handler).agg(
        _sum_metric(scrapes.REQUESTS).alias("requests"),
        ratio_or_zero(
            1000 * _sum_metric(scrapes.DURATION_SUM),
            _sum_metric(scrapes.DURATION_COUNT),
        ).alias("avg_latency_ms"),
    )
    ranked = top_n(handler_stats, _SCRAPE_KEYS, [F.desc("requests"), "handler"], count)
    return ranked.select(
        *_SCRAPE_KEYS, "position", "handler", "requests", "avg_latency_ms"
    )
