"""Streams that maintain candles: the serving table from polled pages, and hourly bars from quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import CANDLE_KEY, DAY, DEFAULT_AS_OF, PRICES, SERVED_SERIES_KEY
from wickline.functions.numbers import integer_divide
from wickline.operators.lookup import Lookup
from wickline.operators.ranking import keep_last, top_n
from wickline.operators.scans import preceding, with_window_aggregates
from wickline.plans.candles import serving
from wickline.plans.candles.bars import BAR_VALUES, merge_bars, ticks_as_bars
from wickline.plans.market.quotes import filter_market_quotes
from wickline.plans.registry import get_registered_series
from wickline.session import checkpoint
from wickline.sources.maintained import id_partition, period_index
from wickline.sources.tables import Table
from wickline.streaming.base import ForeachBatchStream

_IDS_PER_SLICE = 1 << 20


def _get_seen_ids_table(spark: SparkSession, root: str, id_column: str) -> Table:
    """Return the table of processed ids. Ids increase over time, so a batch rewrites only the last partition or two."""
    return Table(
        spark,
        root,
        f"{id_column} bigint",
        [id_column],
        {"block": id_partition(id_column)},
    )


class CandleSync(ForeachBatchStream):
    """Upserts polled candles as if polls were applied sequentially, regardless of micro-batch boundaries.

    Each series has its own cursor, because a global watermark would drop the rows of a lagging series.
    A poll that arrives after a newer poll of its series was stored only inserts missing candles and updates none.
    Applied poll ids are persisted so that a redelivered poll is not mistaken for a late one.
    """

    source = "api_responses"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        as_of: int = DEFAULT_AS_OF,
    ):
        super().__init__(spark, data_dir, out_dir)
        self.as_of = as_of
        self.table = serving.serving_table(spark, data_dir, self.out_dir)
        self.polls = _get_seen_ids_table(
            spark, f"{self.out_dir}/applied_polls", "response_id"
        )

    def arrival_order(self) -> Column:
        return F.col("response_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return serving.polled_candles(stream_df)

    def apply(self, batch: DataFrame, label: str) -> None:
        keys = list(SERVED_SERIES_KEY)
        stats = serving.summarize(self.table.read()).withColumnRenamed(
            "response_id", "applied"
        )
        series = (
            get_registered_series(self.load("coins"))
            .withColumnRenamed("symbol", "coin")
            .join(stats, keys, "left")
        )
        enriched = checkpoint(
            Lookup(checkpoint(series.fillna({"stored_rows": 0})), keys).join(
                batch, "response_id"
            )
        )
        if enriched.isEmpty():
            return
        polled = enriched.join(
            self.polls.read_near(enriched), "response_id", "left_anti"
        )
        is_short = F.col("stored_rows") <= serving.SHORT_SERIES_ROWS
        is_late = F.coalesce(F.col("response_id") <= F.col("applied"), F.lit(False))

        on_time = polled.filter(~is_late)
        cursors = self._cursors(on_time, self.table.read_near(on_time.filter(is_short)))
        accepted = (
            on_time.join(cursors, "response_id")
            .filter(F.col("ts") > F.col("cursor"))
            .drop("cursor")
        )
        latest = keep_last(
            accepted.unionByName(polled.filter(is_late)),
            CANDLE_KEY,
            "response_id",
            "position",
        )
        serving.upsert(
            self.table,
            latest.select(*CANDLE_KEY, *PRICES, "response_id", "applied"),
            label,
            ~is_late,
        )
        # Commit candles before poll ids: if the stream stops in between, the label prevents a duplicate write on retry.
        self.polls.upsert(polled.select("response_id").distinct(), label)

    def _cursors(self, polled: DataFrame, stored: DataFrame) -> DataFrame:
        """Compute the ``cursor`` for each poll.

        A short series uses the refetch cursor up to and including the poll that takes it past ``SHORT_SERIES_ROWS``.
        After that, and always for a long series, the cursor is the latest timestamp previously stored or polled.
        """
        keys = list(SERVED_SERIES_KEY)
        refetch_ts = serving.refetch_cursor(self.as_of)
        missing_rows = serving.SHORT_SERIES_ROWS + 1 - F.col("stored_rows")

        unseen = polled.filter((missing_rows > 0) & (F.col("ts") > refetch_ts)).join(
            stored, [*keys, "ts"], "left_anti"
        )
        first_seen = unseen.groupBy(*keys, "stored_rows", "ts").agg(
            F.min("response_id").alias("filled_by")
        )
        threshold_polls = top_n(
            first_seen, keys, ["filled_by"], serving.SHORT_SERIES_ROWS + 1
        )
        threshold_polls = threshold_polls.filter(
            F.col("position") == missing_rows
        ).select(*keys, "filled_by")

        polls = polled.groupBy(*keys, "stored_rows", "newest_ts", "response_id").agg(
            F.max("ts").alias("reach")
        )
        slice_index = integer_divide("response_id", _IDS_PER_SLICE)
        polls = with_window_aggregates(
            polls,
            keys,
            ["response_id"],
            slice_index,
            polled_ts=preceding(F.max, "reach"),
        )
        is_long = (missing_rows <= 0) | (F.col("response_id") > F.col("filled_by"))
        cursor = F.when(is_long, F.greatest("newest_ts", "polled_ts")).otherwise(
            refetch_ts
        )
        return polls.join(threshold_polls, keys, "left").select(
            "response_id", cursor.alias("cursor")
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*CANDLE_KEY, *PRICES, "response_id")


def stream_candle_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    interval_seconds: int = 900,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally update the serving table from a stream of polled pages."""
    return CandleSync(spark, data_dir, out_dir, as_of).run(inbox, interval_seconds)


class HourlyBars(ForeachBatchStream):
    """Aggregates deduplicated quotes into hourly candles, updating a candle no matter how late a quote arrives.

    Without a watermark, Spark's state store would retain every id indefinitely. Processed ids are stored in a Parquet
    table instead, and each micro-batch reads only the partitions it affects.
    """

    source = "quotes"

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        super().__init__(spark, data_dir, out_dir)
        schema = """pair string, ts bigint, open double, high double, low double, close double, volume double,
            ticks bigint, opened struct<time: timestamp, id: bigint>, closed struct<time: timestamp, id: bigint>"""
        self.bars = Table(
            spark,
            f"{self.out_dir}/hourly_bars",
            schema,
            ["pair", "ts"],
            {"day": period_index("ts", DAY)},
        )
        self.counted = _get_seen_ids_table(
            spark, f"{self.out_dir}/counted_quotes", "quote_id"
        )

    def arrival_order(self) -> Column:
        return F.col("quote_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_market_quotes(stream_df).drop("provider")

    def apply(self, batch: DataFrame, label: str) -> None:
        ticks = checkpoint(batch.distinct())
        if ticks.isEmpty():
            return
        new_ticks = checkpoint(
            ticks.join(self.counted.read_near(ticks), "quote_id", "left_anti")
        )

        batch_bars = checkpoint(merge_bars(ticks_as_bars(new_ticks), "pair", "ts"))
        existing_bars = self.bars.read_near(batch_bars).join(
            batch_bars, ["pair", "ts"], "left_semi"
        )
        # Commit candles before quote ids: if the stream stops in between, the label prevents double counting on retry.
        self.bars.upsert(
            merge_bars(existing_bars.unionByName(batch_bars), "pair", "ts"), label
        )
        self.counted.upsert(new_ticks.select("quote_id"), label)

    def result(self) -> DataFrame:
        return self.bars.read().select(
            "pair", F.timestamp_seconds("ts").alias("hour_start"), *BAR_VALUES
        )


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    interval_seconds: int = 60,
) -> DataFrame:
    """Maintain hourly candles from the quote stream, updating them when late quotes arrive."""
    return HourlyBars(spark, data_dir, out_dir).run(inbox, interval_seconds)
