"""Loaders and common filters for the service's input tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import CANDLE_KEY, SERIES_KEY, SERVED_SERIES_KEY
from wickline.functions.numbers import is_finite
from wickline.operators.ranking import keep_last
from wickline.sources import files, maintained
from wickline.sources.schemas import SCHEMAS
from wickline.sources.tables import Table

_SMALL_TABLE_BYTES = 128 << 20
_BYTES_PER_PARSING_TASK = 64 << 10


class StatefulDataDir(str):
    """A ``data_dir`` for any job, in which maintained tables under ``state_dir`` override the original inputs."""

    state_dir: str

    def __new__(cls, data_dir: str, state_dir: str) -> StatefulDataDir:
        instance = super().__new__(cls, data_dir)
        instance.state_dir = state_dir.rstrip("/")
        return instance


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def _get_maintained_copy(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    return (
        maintained.get_maintained_copy(spark, data_dir.state_dir, name)
        if isinstance(data_dir, StatefulDataDir)
        else None
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema. For a :class:`StatefulDataDir`, use the maintained copy if any."""
    original = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    state_table = _get_maintained_copy(spark, data_dir, name)
    if state_table is None:
        return original
    if name != "stored_candles":
        return state_table.read().select(*original.columns)
    path = F.format_string(
        "archive/%1$s/%2$s_inr_%1$s.csv", "timeframe", F.lower("symbol")
    )
    archived = state_table.read().withColumns({"path": path, "layer": F.lit("archive")})
    return original.filter(F.col("layer") != "archive").unionByName(archived)


def get_table_locations(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the paths that :func:`load` reads a table from."""
    state_table = _get_maintained_copy(spark, data_dir, name)
    return [table_path(data_dir, name), *([state_table.root] if state_table else [])]


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table of raw text, repartitioning it if needed to parallelize parsing.

    Text compresses well, so a small table can fit in one input partition yet need many cores to parse.
    Large tables keep their input partitioning.
    """
    df = load(spark, data_dir, name)
    size_bytes = files.get_size_bytes(spark, table_path(data_dir, name))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_PARSING_TASK
    )
    if size_bytes < _SMALL_TABLE_BYTES and num_partitions > len(df.inputFiles()):
        return df.repartition(num_partitions)
    return df


def load_responses(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load the recorded API responses of the given kinds."""
    return load_for_parsing(spark, data_dir, "api_responses").filter(
        F.col("kind").isin(*kinds)
    )


def load_layer(spark: SparkSession, data_dir: str, *layers: str) -> DataFrame:
    """Load stored candles from the training ``archive``, its ``live`` working copy, or both."""
    return load(spark, data_dir, "stored_candles").filter(F.col("layer").isin(*layers))


def load_archive_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's finite closes, deduplicated by series and ``ts``, keeping the last row in file order."""
    closes = filter_valid_closes(load_layer(spark, data_dir, "archive")).select(
        *SERIES_KEY, "ts", "seq", "close"
    )
    return keep_last(closes, [*SERIES_KEY, "ts"], "seq").drop("seq")


def load_unique_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving table deduplicated by candle key, keeping the row with the highest ``id``."""
    return keep_last(load(spark, data_dir, "ohlcv"), CANDLE_KEY, "id")


def load_served_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the finite closes from the serving table."""
    return filter_valid_closes(load(spark, data_dir, "ohlcv")).select(
        *CANDLE_KEY, "id", "close"
    )


def load_closes_by_month(
    spark: SparkSession, data_dir: str, unique: bool = False
) -> DataFrame:
    """Load the served closes with ``cadence`` and ``month``, which allow partition pruning on a maintained copy.

    With ``unique``, candles are first deduplicated as in :func:`load_unique_candles`.
    """
    state_table = _get_maintained_copy(spark, data_dir, "ohlcv")
    partition_cols = maintained.serving_partitions()
    candles = (
        state_table.read_partitioned()
        if state_table
        else load(spark, data_dir, "ohlcv").withColumns(partition_cols)
    )
    keys = [*CANDLE_KEY, *partition_cols]
    return filter_valid_closes(
        keep_last(candles, keys, "id") if unique else candles
    ).select(*keys, "id", "close")


def filter_valid_closes(candles: DataFrame) -> DataFrame:
    """Keep candles with a non-null timestamp and a finite close."""
    return candles.filter(F.col("ts").isNotNull() & is_finite("close"))


def get_distinct_requests(
    requests: DataFrame, endpoints: Sequence[str], *columns: str
) -> DataFrame:
    """Select ``request_id`` and ``columns`` from requests to ``endpoints``, deduplicating redelivered requests."""
    return (
        requests.filter(F.col("endpoint").isin(*endpoints))
        .select("request_id", *columns)
        .distinct()
    )


def require_columns(df: DataFrame, required: Sequence[str], source_name: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing a required column, ignoring the case of its column names."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Missing columns in {source_name}: {', '.join(missing)}.")
