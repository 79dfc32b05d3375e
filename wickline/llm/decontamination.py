"""Benchmark decontamination: find benchmark passages in a training corpus to prevent test data leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import indices, bind_once, prefix_scan, total
from wickline.llm.phrase_index import PositionalIndex, index_words
from wickline.llm.rows import KEY, normalise_text, drop_rejected
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint, scratch_folder

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def benchmark_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each distinct n-gram of ``width`` words: its ``phrase`` id, ``terms`` and the ``item_ids`` containing it.

    An item with fewer than ``width`` words produces a single n-gram. An item with no words produces none.
    """

    def build_ngrams(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(width))
        starts = indices(F.when(length > 0, F.size(words) - length + 1))
        return F.transform(
            starts,
            lambda start: F.transform(
                indices(length), lambda offset: words[start + offset]
            ),
        )

    ngrams = items.select(
        "item_id",
        F.explode(bind_once(index_words(normalise_text()), build_ngrams)).alias(
            "terms"
        ),
    )
    distinct_ngrams = ngrams.groupBy("terms").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids")
    )
    return checkpoint(
        distinct_ngrams.withColumn("phrase", F.monotonically_increasing_id())
    )


def measure_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Index the documents, search them for all benchmark n-grams, and aggregate the matches per row.

    ``n_hit`` counts how many of a text's ``n_words`` are covered by an exact n-gram match. ``hits`` holds the matched
    ranges and ``item_ids`` the matched items, sorted as strings. A text is ``contaminated`` if ``n_hit`` is nonzero and
    at least ``percent`` of its words. ``near_item_ids`` also includes items whose words are displaced by up to ``slop``
    positions. A full ``index`` of the documents can be reused across benchmarks. If none is given, a temporary index is
    built for the benchmark's words only.

    Null text has no words and is not contaminated. Each input row produces one output row based on its own text, even
    if its id is null or duplicated. Item ids are deduplicated, and null ones are omitted. Other columns are ignored.
    An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    ngrams = benchmark_windows(items, width)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        terms = ngrams.select(F.explode("terms").alias("term"))
        index = index or PositionalIndex.build(docs, f"{scratch_dir}/postings", terms)
        doc_matches = _aggregate_per_document(
            index.search(ngrams.select("phrase", "terms"), slop), ngrams
        )
        report = checkpoint(index.lengths().join(doc_matches, KEY, "left"))
    array_columns = {
        name: F.coalesce(name, F.array())
        for name in ("hits", "item_ids", "near_item_ids")
    }
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    return (
        report.withColumns(array_columns)
        .withColumn("n_hit", _count_covered_positions(F.col("hits")))
        .withColumn("contaminated", is_contaminated)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination` and return the rest unchanged."""
    return drop_rejected(
        docs, measure_contamination(docs, items, width, percent).filter("contaminated")
    )


def _aggregate_per_document(matches: DataFrame, ngrams: DataFrame) -> DataFrame:
    def collect_distinct_ids(id_arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(id_arrays))))

    item_matches = Lookup(ngrams.select("phrase", "item_ids"), ["phrase"]).join(
        matches, "_id"
    )
    match_range = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return item_matches.groupBy(*KEY).agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), match_range))).alias("hits"),
        collect_distinct_ids(F.when(F.col("exact"), F.col("item_ids"))).alias(
            "item_ids"
        ),
        collect_distinct_ids(F.col("item_ids")).alias("near_item_ids"),
    )


def _count_covered_positions(ranges: Column) -> Column:
    """Count the positions covered by at least one of the sorted ranges."""

    def incremental_coverage(max_ends: Column) -> Column:
        return F.transform(
            ranges,
            lambda interval, i: max_ends[i + 1]
            - F.greatest(interval.start, max_ends[i]),
        )

    return total(bind_once(prefix_scan(ranges.end, F.greatest), incremental_coverage))
