"""Prune an unbounded quote log to the quotes needed for as-of lookups at given timestamps.

A quote stays current until its feed has a newer one, with no expiry. An as-of join can therefore skip quotes after its
last timestamp, but has no lower bound on its scan. An index of each feed's last quote per day provides that bound:
quotes from before the day of the lookup are carried forward from the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DAY, HOUR
from wickline.functions.numbers import floor_to_multiple
from wickline.functions.times import MICROS
from wickline.operators.reduction import Range, compute_covering_ranges, within
from wickline.plans.market.quotes import is_valid_quote
from wickline.session import checkpoint
from wickline.sources.inputs import load
from wickline.sources.maintained import month_index
from wickline.sources.tables import Table

_FEED_KEYS = ["pair", "provider"]
_FEED_DAY_KEYS = [*_FEED_KEYS, "day_start"]
_QUOTE_COLUMNS = ["quoted_at", "quote_id", "price"]

_INDEX_SCHEMA = """pair string, provider string, day_start bigint, lookups bigint, highest_id bigint,
    last struct<quoted_at: timestamp, quote_id: bigint, price: double>"""


def open_quote_index(spark: SparkSession, state_dir: str) -> Table:
    """Open the index of the ``last`` valid quote (if any), row count (``lookups``) and max id per feed and UTC day."""
    return Table(
        spark,
        f"{state_dir}/quote_index",
        _INDEX_SCHEMA,
        _FEED_DAY_KEYS,
        {"month": month_index("day_start")},
    )


def update_index(index: Table, quotes: DataFrame) -> None:
    """Incrementally index the quotes logged since the last update. Late-arriving quotes update their own day.

    Ids increase as quotes are logged, so Parquet can skip row groups that are already indexed. To verify this, the
    index is reconciled against the row count from the file footers and fully rebuilt on a mismatch.
    """
    indexed_count, highest_id = (
        index.read().agg(F.sum("lookups"), F.max("highest_id")).first()
    )
    if indexed_count is not None:
        unindexed_count = quotes.count() - indexed_count
        if not unindexed_count:
            return
        updates = checkpoint(
            _summarize_feed_days(quotes.filter(F.col("quote_id") > highest_id))
        )
        if updates.agg(F.sum("lookups")).first()[0] == unindexed_count:
            existing = index.read_near(updates).join(
                updates, _FEED_DAY_KEYS, "left_semi"
            )
            index.upsert(_merge_feed_days(existing.unionByName(updates)))
            return
    index.replace(_summarize_feed_days(quotes))


def _summarize_feed_days(quotes: DataFrame) -> DataFrame:
    index_columns = {
        "day_start": floor_to_multiple(F.unix_seconds("quoted_at"), DAY),
        "lookups": F.lit(1),
        "highest_id": F.col("quote_id"),
        "last": F.when(is_valid_quote(), F.struct(*_QUOTE_COLUMNS)),
    }
    return _merge_feed_days(quotes.withColumns(index_columns))


def _merge_feed_days(feed_days: DataFrame) -> DataFrame:
    max_aggs = [F.max(name).alias(name) for name in ("highest_id", "last")]
    return feed_days.groupBy(*_FEED_DAY_KEYS).agg(
        F.sum("lookups").alias("lookups"), *max_aggs
    )


def compute_time_ranges(df: DataFrame, time_col: str) -> list[Range]:
    """Return a small set of ranges, in epoch microseconds, that cover every value of ``time_col``."""
    return compute_covering_ranges(
        df, F.unix_micros(time_col), worth_skipping=HOUR * MICROS
    )


class QuoteBook:
    """An append-only quote log with an optional ``index`` that is updated on construction."""

    def __init__(self, quotes: DataFrame, index: Table | None = None) -> None:
        self._quotes = quotes
        self._index = index
        if index:
            update_index(index, quotes)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, state_dir: str | None = None
    ) -> QuoteBook:
        """Open the quotes in ``data_dir``. An index only benefits later runs, so it requires a ``state_dir``."""
        return cls(
            load(spark, data_dir, "quotes"),
            open_quote_index(spark, state_dir) if state_dir else None,
        )

    def current_for(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the valid quotes that may be current at any timestamp in ``time_col``."""
        return self.current_in(compute_time_ranges(df, time_col))

    def current_in(self, time_ranges: list[Range]) -> DataFrame:
        """Return the valid quotes that may be current during ``time_ranges`` (see :func:`compute_time_ranges`).

        Keeps all quotes within the ranges, plus each feed's last quote before each range. Earlier quotes are reduced
        map-side; with an index, they are scanned only for the day on which a range starts.
        """
        valid_quotes = self._quotes.filter(is_valid_quote()).select(
            *_FEED_KEYS, *_QUOTE_COLUMNS
        )
        in_range = _quoted_within(time_ranges)
        if not time_ranges:
            return valid_quotes.filter(in_range)

        starts = [start for start, _ in time_ranges]
        if self._index:
            is_earlier_same_day = _quoted_within(
                [(start - start % (DAY * MICROS), start - 1) for start in starts]
            )
            feed_days = self._index.read().filter(
                F.col("day_start") < starts[-1] // MICROS
            )
            prior_quotes = valid_quotes.filter(is_earlier_same_day).unionByName(
                feed_days.select(*_FEED_KEYS, "last.*")
            )
        else:
            prior_quotes = valid_quotes
        prior_quotes = prior_quotes.filter(
            ~in_range & (F.col("quoted_at") < _micros_to_timestamp(starts[-1]))
        )
        gap_id = sum(
            (F.col("quoted_at") >= _micros_to_timestamp(start)).cast("int")
            for start in starts
        ).alias("gap")
        last_per_gap = prior_quotes.groupBy(*_FEED_KEYS, gap_id).agg(
            F.max(F.struct(*_QUOTE_COLUMNS)).alias("last")
        )
        return valid_quotes.filter(in_range).unionByName(
            last_per_gap.select(*_FEED_KEYS, "last.*")
        )


def _micros_to_timestamp(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _quoted_within(time_ranges: list[Range]) -> Column:
    return within("quoted_at", time_ranges, _micros_to_timestamp)
