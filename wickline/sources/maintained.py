"""Schemas and partitioning for the input table copies that jobs maintain in a state directory."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wickline.domain import CANDLE_KEY, DAY, SERIES_KEY, TIMEFRAMES
from wickline.functions import ColumnOrName, to_column
from wickline.functions.numbers import integer_divide
from wickline.functions.times import EPOCH_LIMIT
from wickline.sources.schemas import SCHEMAS
from wickline.sources.tables import Table, KeyPartitionedTable

# In this schema, ``layer`` records whether a row originated in the archive or in the live copy.
ARCHIVE_SCHEMA = """symbol string, timeframe string, ts bigint, seq bigint, layer string, instrument string,
    open double, high double, low double, close double, volume double, date_utc timestamp"""


def period_index(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the ``seconds``-long period containing ``ts``, clamping out-of-range timestamps."""
    return integer_divide(
        F.least(F.greatest(to_column(ts).cast("long"), F.lit(0)), F.lit(EPOCH_LIMIT)),
        seconds,
    )


def month_index(ts: ColumnOrName) -> Column:
    """Return the index of the 30-day period containing ``ts``."""
    return period_index(ts, 30 * DAY)


def id_partition(id_column: str) -> Column:
    """Map an id to one of 1,024 partitions, so that consecutive ids usually share a partition."""
    return F.pmod(integer_divide(id_column, 1 << 22), F.lit(1_024))


def serving_partitions() -> dict[str, Column]:
    """Return the expressions that partition the serving table by timeframe and month."""
    cadence = F.when(
        F.col("timeframe").isin(*TIMEFRAMES), F.col("timeframe")
    ).otherwise("other")
    return {"cadence": cadence, "month": month_index("ts")}


def served_candles(spark: SparkSession, state_dir: str) -> Table:
    """Return the serving table. ``response_id`` identifies the poll that last wrote each row."""
    schema = f"{SCHEMAS['ohlcv']}, response_id bigint"
    return Table(spark, f"{state_dir}/ohlcv", schema, CANDLE_KEY, serving_partitions())


def archive(spark: SparkSession, state_dir: str) -> Table:
    """Return the training archive, partitioned by series and sorted by time.

    Series share partitions when there are many of them. An upsert replaces entire series.
    """
    series_name = F.substring(
        F.regexp_replace(F.concat_ws("-", *SERIES_KEY), r"[^\w-]", "_"), 1, 100
    )
    sort_order = [*SERIES_KEY, F.asc_nulls_last("ts"), "seq"]
    return KeyPartitionedTable(
        spark,
        f"{state_dir}/archive",
        ARCHIVE_SCHEMA,
        SERIES_KEY,
        {"series": series_name},
        sort_order,
    )


def get_ledger_table(spark: SparkSession, state_dir: str, name: str) -> Table:
    """Return the ``predictions`` or ``trades`` ledger, partitioned by month. New entries carry their ``request_id``."""
    schema = f"{SCHEMAS[name]}, request_id bigint"
    partitions = {"month": month_index("created_at")}
    return Table(
        spark,
        f"{state_dir}/{name}",
        schema,
        ["id"],
        partitions,
        order=["request_id", "id"],
    )


def users(spark: SparkSession, state_dir: str) -> Table:
    """Return the accounts table, partitioned by creation quarter. ``created_by`` holds a new account's request id."""
    schema = f"{SCHEMAS['app_users']}, created_by bigint"
    partitions = {"quarter": period_index("created_at", 90 * DAY)}
    return Table(spark, f"{state_dir}/app_users", schema, ["id"], partitions)


def get_maintained_copy(spark: SparkSession, state_dir: str, name: str) -> Table | None:
    """Return an input table's maintained copy, or None if none exists. ``stored_candles`` maps to the archive."""
    if name in ("predictions", "trades"):
        table = get_ledger_table(spark, state_dir, name)
    elif table_factory := {
        "ohlcv": served_candles,
        "stored_candles": archive,
        "app_users": users,
    }.get(name):
        table = table_factory(spark, state_dir)
    else:
        return None
    return table if table.exists() else None
