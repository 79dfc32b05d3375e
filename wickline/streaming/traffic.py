"""Streaming job that computes the service's request rate from metric scrapes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DAY, HOUR
from wickline.operators.ranking import keep_last
from wickline.plans.telemetry import rates
from wickline.session import checkpoint
from wickline.sources.maintained import period_index
from wickline.sources.scrapes import REQUESTS
from wickline.sources.tables import Table
from wickline.streaming.base import ForeachBatchStream

_READING_KEY = [*rates.COUNTER_KEYS, "scraped_at"]


class RequestRate(ForeachBatchStream):
    """Stores each counter's latest reading and adds every batch's increases to their time windows.

    Every reading is also stored with its predecessor, so a late reading can be inserted between two others and the
    affected windows adjusted by the delta. A batch reads only the stored readings at or after its earliest timestamp.
    """

    source = "metric_scrapes"

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        super().__init__(spark, data_dir, out_dir)
        counter_schema = "instance string, name string, labels string, scraped_at timestamp, value double"
        window_schema = "window_end timestamp, requests double"
        self.counters = Table(
            spark,
            f"{self.out_dir}/request_counters",
            counter_schema,
            rates.COUNTER_KEYS,
        )
        reading_schema = f"{counter_schema}, increase double, previous struct<scraped_at: timestamp, value: double>"
        hourly_partitioning = {"hour": period_index("scraped_at", HOUR)}
        daily_partitioning = {"day": period_index("window_end", DAY)}
        self.readings = Table(
            spark,
            f"{self.out_dir}/request_readings",
            reading_schema,
            _READING_KEY,
            hourly_partitioning,
        )
        self.windows = Table(
            spark,
            f"{self.out_dir}/request_windows",
            window_schema,
            ["window_end"],
            daily_partitioning,
        )

    def arrival_order(self) -> Column:
        return F.unix_micros("scraped_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("body").contains(REQUESTS))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_readings = checkpoint(
            rates.get_counter_readings(batch_df, REQUESTS).select(
                *_READING_KEY, "value"
            )
        )
        batch_start = F.lit(
            batch_readings.agg(F.min(F.col("scraped_at").cast("long"))).first()[0]
        ).cast("long")
        recent_readings = self.readings.read_partitioned().filter(
            F.col("hour") >= period_index(batch_start, HOUR)
        )
        recent_readings = recent_readings.filter(
            F.col("scraped_at") >= F.timestamp_seconds(batch_start)
        )
        latest_per_counter = self.counters.read().join(
            batch_readings.select(*rates.COUNTER_KEYS).distinct(),
            rates.COUNTER_KEYS,
            "left_semi",
        )

        # Readings from before the batch serve only as baselines. When deduplicating, the stored reading takes precedence.
        baseline_readings = (
            recent_readings.select(*rates.COUNTER_KEYS, "previous.*")
            .dropna(subset="scraped_at")
            .unionByName(latest_per_counter)
        )
        stored_readings = recent_readings.select(
            *_READING_KEY, "value", F.struct("increase", "previous").alias("was")
        )
        ranked_sources = [
            df.withColumn("rank", F.lit(rank))
            for rank, df in enumerate(
                [baseline_readings, batch_readings, stored_readings]
            )
        ]
        combined_readings = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), ranked_sources
        )
        deduplicated = keep_last(combined_readings, _READING_KEY, "rank")
        is_new_or_changed = F.col("was").isNull() | ~F.col("previous").eqNullSafe(
            F.col("was.previous")
        )
        changed_readings = checkpoint(
            rates.with_increase(deduplicated).filter(
                (F.col("rank") > 0) & is_new_or_changed
            )
        )

        increase_delta = F.col("increase") - F.coalesce("was.increase", F.lit(0.0))
        window_deltas = rates.sum_increase_per_window(
            changed_readings.withColumn("increase", increase_delta)
        )
        total_requests = (F.coalesce("requests", F.lit(0.0)) + F.col("increase")).alias(
            "requests"
        )
        stored_windows = self.windows.read_partitioned().filter(
            F.col("day") >= period_index(batch_start, DAY)
        )
        # Upsert the windows first: if the stream stops between writes, the batch is replayed against unchanged
        # readings, and the label acts as an idempotency key that prevents double-counting its increases.
        self.windows.upsert(
            window_deltas.join(stored_windows, "window_end", "left").select(
                "window_end", total_requests
            ),
            label,
        )
        self.readings.upsert(changed_readings.drop("rank", "was"), label)
        self.counters.upsert(
            keep_last(
                batch_readings.unionByName(latest_per_counter),
                rates.COUNTER_KEYS,
                "scraped_at",
            ),
            label,
        )

    def result(self) -> DataFrame:
        return rates.with_request_rate(self.windows.read())


def stream_request_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    interval_seconds: int = 60,
) -> DataFrame:
    """Report the service-wide five-minute request rate every minute from the stream of metric scrapes."""
    return RequestRate(spark, data_dir, out_dir).run(inbox, interval_seconds)
