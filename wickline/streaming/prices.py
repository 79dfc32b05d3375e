"""Streaming job that maintains the live price board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline.functions.text import add_suffix
from wickline.plans.market.quotes import get_latest_quotes, latest_fx_rate
from wickline.session import checkpoint
from wickline.sources.tables import Table
from wickline.streaming.base import ForeachBatchStream, start_stateful_query


class PriceBoard(ForeachBatchStream):
    """Tracks the latest quote per pair. Overwrites the whole table, since a new exchange rate changes every row."""

    source = "quotes"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        super().__init__(spark, data_dir, out_dir)
        schema = "symbol string, provider string, quoted_at timestamp, usdt double, usd_inr double, inr double"
        self.board = Table(spark, f"{self.out_dir}/price_board", schema)

    def arrival_order(self) -> Column:
        return F.col("quote_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_quotes(stream_df)

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return start_stateful_query(self.spark, writer)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        latest_quotes = checkpoint(batch_df)
        coin_quotes = (
            self.load("coins")
            .select("symbol", add_suffix("symbol", "USDT").alias("pair"))
            .join(latest_quotes, "pair")
        )
        board = coin_quotes.select(
            "symbol",
            "provider",
            "quoted_at",
            F.col("price").alias("usdt"),
            latest_fx_rate(latest_quotes).alias("usd_inr"),
        )
        self.board.replace(board.withColumn("inr", F.col("usdt") * F.col("usd_inr")))

    def result(self) -> DataFrame:
        return self.board.read()


def stream_price_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    interval_seconds: int = 60,
) -> DataFrame:
    """Maintain the latest USDT and INR prices of every registered coin from the quote stream."""
    return PriceBoard(spark, data_dir, out_dir).run(inbox, interval_seconds)
