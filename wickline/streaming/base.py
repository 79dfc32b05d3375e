"""Base classes for file streams: inbox ingestion, checkpointing, and replay of recorded rows."""

from __future__ import annotations

import threading
import uuid
from abc import ABC, abstractmethod
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline.session import resolve_output_folder
from wickline.sources import files
from wickline.sources.inputs import load, table_path
from wickline.sources.schemas import SCHEMAS

_MIN_DELIVERIES = 3

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_query_start_lock = threading.Lock()


def start_stateful_query(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a query with at most one state store per core and no-data micro-batches disabled.

    Each state store writes files in every micro-batch, regardless of its size. A query copies the session config at
    startup, so the original values can be restored afterwards.
    """
    with _query_start_lock:
        original_conf = {
            name: spark.conf.get(name)
            for name in (_SHUFFLE_PARTITIONS_CONF, _NO_DATA_BATCHES_CONF)
        }
        spark.conf.set(
            _SHUFFLE_PARTITIONS_CONF,
            min(
                int(original_conf[_SHUFFLE_PARTITIONS_CONF]),
                spark.sparkContext.defaultParallelism,
            ),
        )
        spark.conf.set(_NO_DATA_BATCHES_CONF, False)
        try:
            return writer.start()
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)


class FileStream(ABC):
    """A stream of Parquet files with the schema of the input table ``source``.

    The checkpoint is stored under ``out_dir`` alongside the output tables, because they are only valid together.
    ``data_dir`` holds the lookup tables.
    """

    source: str
    output_mode = "append"
    max_bytes_per_batch = 64 << 30

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = resolve_output_folder(spark, out_dir)
        self.name = type(self).__name__
        self.folder = f"{self.out_dir}/streams/{self.name}"

    @abstractmethod
    def arrival_order(self) -> Column:
        """Return the integer expression that orders recorded rows during replay."""

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the sink."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query."""
        return writer.start()

    def close(self) -> None:
        """Stop anything launched alongside the query. Call this after stopping a query returned by :meth:`start`."""

    def start(self, inbox: str, interval_seconds: int) -> StreamingQuery:
        """Poll for new files every ``interval_seconds`` until stopped. A backlog is processed oldest file first."""
        writer = self._writer(inbox, maxBytesPerTrigger=self.max_bytes_per_batch)
        return self.launch(writer.trigger(processingTime=f"{interval_seconds} seconds"))

    def catch_up(self, inbox: str) -> None:
        """Resume from the checkpoint, process all new files in one micro-batch, and stop."""
        with closing(self):
            self.launch(
                self._writer(inbox).trigger(availableNow=True)
            ).awaitTermination()

    def replay(self, rows: DataFrame, deliveries: int = _MIN_DELIVERIES) -> None:
        """Replay recorded rows in arrival order as ``deliveries`` roughly equal batches, processing each in turn."""
        order = self.arrival_order()
        quantiles = [index / deliveries for index in range(1, deliveries + 1)]
        upper_bounds = rows.agg(F.percentile_approx(order, quantiles)).first()[0] or []
        batch_index = F.size(
            F.filter(
                F.lit(upper_bounds[:-1]).cast("array<bigint>"),
                lambda bound: bound < order,
            )
        )

        replay_id = uuid.uuid4().hex
        staging_dir = f"{self.folder}/staged/{replay_id}"
        inbox = f"{self.folder}/inbox"
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            staging_dir
        )
        files.make_directory(self.spark, f"{inbox}/{replay_id}")
        staged_names = set(files.list_entry_names(self.spark, staging_dir))
        for name in (f"delivery={index}" for index in range(deliveries)):
            if name in staged_names:
                files.move(
                    self.spark, f"{staging_dir}/{name}", f"{inbox}/{replay_id}/{name}"
                )
                self.catch_up(inbox)

    def run(self, inbox: str | None, interval_seconds: int) -> DataFrame:
        """Watch ``inbox`` until stopped, or replay the recorded table if no inbox is given."""
        if inbox:
            with closing(self):
                self.start(inbox, interval_seconds).awaitTermination()
        else:
            size_bytes = files.get_size_bytes(
                self.spark, table_path(self.data_dir, self.source)
            )
            self.replay(
                self.load(self.source),
                max(_MIN_DELIVERIES, size_bytes // self.max_bytes_per_batch + 1),
            )
        return self.result()

    def load(self, table: str) -> DataFrame:
        """Load the current snapshot of an input table."""
        return load(self.spark, self.data_dir, table)

    def _writer(self, inbox: str, **reader_options: int) -> DataStreamWriter:
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        stream_df = reader.options(recursiveFileLookup=True, **reader_options).parquet(
            inbox
        )
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        return self.sink(
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        )


class ForeachBatchStream(FileStream):
    """A stream that processes each micro-batch with regular Spark jobs via ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Merge a micro-batch into the output tables. An interrupted batch is retried with the same label."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(
            lambda batch, batch_id: self.apply(batch, f"{self.name}-{batch_id:09d}")
        )
