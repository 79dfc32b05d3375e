"""Streaming order limit checks, with each budget tracked in Spark's state store.

Two queries run in lockstep, because a stream cannot bound an as-of join by its own micro-batch:

1. *Intake* drops malformed and duplicate orders, prices the rest, and writes them to a queue directory in
   sub-batches (waves).
2. *Budgets* reads the queue, tracks spend per user, mode and day, and appends the decisions to a Parquet sink.

Intake blocks until each wave is processed. The sink therefore always contains all earlier orders, and a batch replayed
after a restart processes only those without a decision. A redelivered order keeps its original timestamp, so a batch
only needs to read the decisions for the days it covers.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from wickline.domain import DAY
from wickline.functions.numbers import integer_divide
from wickline.operators.lookup import Lookup
from wickline.operators.reduction import (
    Range,
    compute_covering_ranges,
    anti_join_stored,
    within,
)
from wickline.operators.scans import running, with_window_aggregates
from wickline.plans.market.quote_book import (
    QuoteBook,
    open_quote_index,
    compute_time_ranges,
)
from wickline.plans.trading import limits
from wickline.plans.trading.orders import with_notional
from wickline.session import checkpoint
from wickline.sources import files
from wickline.streaming import keyed_state
from wickline.streaming.base import ForeachBatchStream, start_stateful_query

_BUDGET_KEY = ["user_id", "mode", "day"]
_QUEUED_SCHEMA = "request_id bigint, user_id string, mode string, day int, notional double, opening double, clock timestamp"
_DECIDED_SCHEMA = """request_id bigint, user_id string, mode string, notional double, decision string, spent_after double,
    trade_date date"""
_IDS_PER_SLICE = 1 << 20

# Cap the event-time clock at this epoch day (in 2243), since pandas cannot represent much later timestamps.
_MAX_CLOCK_DAY = 100_000


class OrderLimits(ForeachBatchStream):
    """Checks orders against their limits. Each decision is appended exactly once and never retracted.

    A wave holds at most ``wave_orders`` orders per budget, which bounds task size even when skewed toward one user.

    A budget is evicted from the state store once its day is ``open_days`` behind the latest order's. The watermark
    tracks that latest day rather than each order's timestamp, so no order is ever dropped as late. An order for an
    evicted budget carries the spend recorded in earlier decisions, which restores the budget's state.
    """

    source = "app_requests"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        order_limit: float = limits.ORDER_LIMIT,
        daily_limit: float = limits.DAILY_LIMIT,
        open_days: int = 2,
        wave_orders: int = 200_000,
    ):
        if open_days < 1 or wave_orders < 1:
            raise ValueError("open_days and wave_orders must be at least 1.")
        super().__init__(spark, data_dir, out_dir)
        self.open_days = open_days
        self.wave_orders = wave_orders
        self.budgets: StreamingQuery | None = None
        self._decide = partial(
            keyed_state.decide_orders, order_limit=order_limit, daily_limit=daily_limit
        )
        self._quote_index = open_quote_index(spark, self.out_dir)
        self._queue, self._sink = (
            f"{self.folder}/queue",
            f"{self.out_dir}/order_decisions",
        )
        self._today = open_days + 1
        for directory in (self._queue, self._sink):
            files.make_directory(spark, directory)

    def arrival_order(self) -> Column:
        return F.col("request_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("endpoint") == "order").drop(
            "report", "email", "name", "avatar"
        )

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the budgets query, drain any orders left queued by a previous run, then start the intake query."""
        queued_orders = (
            self.spark.readStream.schema(_QUEUED_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._queue)
        )
        orders_by_budget = queued_orders.withWatermark(
            "clock", f"{self.open_days} days"
        ).groupBy(*_BUDGET_KEY)
        decisions = orders_by_budget.applyInPandasWithState(
            self._decide,
            keyed_state.DECISION_SCHEMA,
            keyed_state.BUDGET_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        dated_decisions = decisions.withColumn(
            "trade_date", F.date_from_unix_date("day")
        ).drop("day")
        sink_writer = (
            dated_decisions.writeStream.format("parquet")
            .partitionBy("trade_date")
            .trigger(processingTime="100 milliseconds")
        )
        sink_writer = sink_writer.options(
            path=self._sink, checkpointLocation=f"{self.folder}/budgets"
        )
        self.budgets = start_stateful_query(self.spark, sink_writer)
        self.budgets.processAllAvailable()
        self._advance_clock(self._last_decided_day())
        return writer.start()

    def close(self) -> None:
        if self.budgets:
            self.budgets.stop()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        valid_orders = checkpoint(limits.get_valid_orders(batch_df))
        time_ranges = compute_time_ranges(valid_orders, "received_at")
        if not time_ranges:
            return
        stored_decisions = self.decisions().where(
            within("day", limits.to_day_ranges(time_ranges))
        )
        quotes = QuoteBook(self.load("quotes"), self._quote_index).current_in(
            time_ranges
        )
        priced_orders = with_notional(
            anti_join_stored(valid_orders, stored_decisions, "request_id"), quotes
        ).dropna(subset="notional")
        orders = checkpoint(
            _add_day_column(priced_orders).select(
                "request_id", *_BUDGET_KEY, "notional"
            )
        )
        day_ranges = compute_covering_ranges(orders, "day")
        if not day_ranges:
            return
        self._advance_clock(day_ranges[-1][1])

        with_opening_spend = Lookup(
            checkpoint(self._openings(day_ranges, stored_decisions)), _BUDGET_KEY
        ).join(orders, "request_id", "left")
        slice_id = integer_divide("request_id", _IDS_PER_SLICE)
        numbered_orders = with_window_aggregates(
            with_opening_spend.fillna({"opening": 0.0}),
            _BUDGET_KEY,
            ["request_id"],
            slice_id,
            turn=running(F.sum, F.lit(1)),
        )
        wave_index = integer_divide(F.col("turn") - 1, self.wave_orders)
        event_time = F.timestamp_seconds(F.lit(self._today * DAY))
        self._hand_over(
            numbered_orders.withColumns({"wave": wave_index, "clock": event_time}).drop(
                "turn"
            )
        )

    def _advance_clock(self, day: int) -> None:
        self._today = max(self._today, min(day, _MAX_CLOCK_DAY))

    def _last_decided_day(self) -> int:
        """Return the latest epoch day with decisions, or 0, from the sink's partition names without reading files."""
        partition_dates = [
            name.removeprefix("trade_date=")
            for name in files.list_entry_names(self.spark, self._sink, "trade_date=*")
        ]
        latest_day = F.unix_date(
            F.array_max(F.lit(partition_dates).cast("array<date>"))
        )
        return self.spark.range(1).select(latest_day).first()[0] or 0

    def _openings(self, day_ranges: list[Range], decisions: DataFrame) -> DataFrame:
        """Return each budget's opening spend in ``day_ranges``, from trades or decisions made before its eviction."""
        trades = limits.filter_trades_by_days(self.load("trades"), day_ranges)
        trade_spend = _add_day_column(limits.aggregate_trades_by_budget(trades)).select(
            *_BUDGET_KEY, "spent"
        )
        expired_budget_decisions = decisions.where(
            within("day", day_ranges) & (F.col("day") < self._today - self.open_days)
        )
        combined_spend = trade_spend.union(
            expired_budget_decisions.select(*_BUDGET_KEY, "spent_after")
        )
        return combined_spend.groupBy(*_BUDGET_KEY).agg(F.max("spent").alias("opening"))

    def _hand_over(self, orders: DataFrame) -> None:
        """Stage the orders, then enqueue one complete wave at a time, blocking until each is processed."""
        staging_id = uuid.uuid4().hex
        staging_dir = f"{self.folder}/staged/{staging_id}"
        queue_dir = f"{self._queue}/{staging_id}"
        orders.write.partitionBy("wave").parquet(staging_dir)
        files.make_directory(self.spark, queue_dir)
        for wave_index in range(
            len(files.glob_paths(self.spark, staging_dir, "wave=*"))
        ):
            files.move(
                self.spark,
                f"{staging_dir}/wave={wave_index}",
                f"{queue_dir}/{wave_index}",
            )
            self.budgets.processAllAvailable()
        for directory in (staging_dir, queue_dir):
            files.remove(self.spark, directory)

    def decisions(self) -> DataFrame:
        """Return all decisions so far, each with its UTC ``trade_date`` and the corresponding epoch ``day``."""
        return _add_day_column(
            self.spark.read.schema(_DECIDED_SCHEMA).parquet(self._sink)
        )

    def result(self) -> DataFrame:
        return self.decisions().drop("trade_date", "day")


def _add_day_column(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.unix_date("trade_date"))


def stream_order_limits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    interval_seconds: int = 5,
    order_limit: float = limits.ORDER_LIMIT,
    daily_limit: float = limits.DAILY_LIMIT,
) -> DataFrame:
    """Check each order against the per-order and daily limits as it arrives."""
    return OrderLimits(spark, data_dir, out_dir, order_limit, daily_limit).run(
        inbox, interval_seconds
    )
