"""Parse counter samples from scraped metrics text, with lines of the form ``name{key="value",...} number``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName
from wickline.functions.numbers import parse_number
from wickline.operators.projection import with_columns_no_pushdown

# The counters that the service exposes.
REQUESTS = "http_requests_total"
RESPONSE_BYTES = "http_response_size_bytes_sum"
DURATION_SUM = "http_request_duration_seconds_sum"
DURATION_COUNT = "http_request_duration_seconds_count"
DURATION_BUCKET = "http_request_duration_seconds_bucket"

# Patterns for a sample line and for a single label inside its braces.
_SAMPLE_PATTERN = r"\A\s*+([a-zA-Z_:][a-zA-Z0-9_:]*+)(?:\{([^}]*+)\})?\s++(\S++)\s*+\z"
_LABEL_PATTERN = r'([a-zA-Z_][a-zA-Z0-9_]*+)="([^"]*+)"'


def parse_scrape_lines(
    scrapes: DataFrame, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line with ``line_no``, ``name``, raw ``labels`` and ``value`` (null for non-sample lines).

    A scrape without a body produces one row with a null value. If ``metric_names`` is given, lines containing none
    of them are filtered out before parsing.
    """
    lines = scrapes.select(
        "instance",
        "scraped_at",
        F.posexplode_outer(F.split("body", "\n")).alias("index", "line"),
    )
    if metric_names:
        lines = lines.filter(
            reduce(or_, [F.col("line").contains(name) for name in metric_names])
        )
    # Lines contain no newlines, so a newline is a safe delimiter for extracting all three groups in one regex match.
    matched = lines.withColumn(
        "parts", F.split(F.regexp_replace("line", _SAMPLE_PATTERN, "$1\n$2\n$3"), "\n")
    )
    return with_columns_no_pushdown(
        matched,
        line_no=F.col("index") + 1,
        name=F.get("parts", 0),
        labels=F.get("parts", 1),
        value=parse_number(F.get("parts", 2)),
    ).drop("index", "line", "parts")


def parse_samples(scrapes: DataFrame, *metric_names: str) -> DataFrame:
    """Return the parsed sample lines, optionally filtered to the given metric names."""
    samples = parse_scrape_lines(scrapes, metric_names).filter(
        F.col("value").isNotNull()
    )
    return (
        samples.filter(F.col("name").isin(*metric_names)) if metric_names else samples
    )


def parse_labels(labels: ColumnOrName) -> Column:
    """Parse label text into a map, keeping the last value for duplicate keys."""
    keys, values = (
        F.regexp_extract_all(labels, F.lit(_LABEL_PATTERN), group) for group in (1, 2)
    )

    def upsert_label(acc: Column, pair: Column) -> Column:
        other_labels = F.map_filter(acc, lambda key, _: key != pair.key)
        return F.map_concat(other_labels, F.create_map(pair.key, pair.value))

    pairs = F.arrays_zip(keys.alias("key"), values.alias("value"))
    deduplicated = F.aggregate(
        pairs, F.create_map().cast("map<string, string>"), upsert_label
    )
    return F.when(
        F.array_distinct(keys) == keys, F.map_from_arrays(keys, values)
    ).otherwise(deduplicated)


def label(labels: ColumnOrName, key: str) -> Column:
    """Return the value of the label ``key``, or null if it is missing."""
    pairs = F.regexp_extract_all(labels, F.lit(_LABEL_PATTERN), 0)
    last_match = F.try_element_at(
        F.filter(pairs, lambda pair: pair.startswith(f"{key}=")), F.lit(-1)
    )
    return F.split_part(last_match, F.lit('"'), F.lit(2))
