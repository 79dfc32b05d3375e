"""Persistent ledger tables for forecasts and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.ids import fill_row_ids
from wickline.operators.ranking import top_n
from wickline.operators.reduction import anti_join_stored
from wickline.session import checkpoint
from wickline.sources import maintained
from wickline.sources.inputs import load
from wickline.sources.tables import Table


def open_ledger_table(
    spark: SparkSession, data_dir: str, out_dir: str, name: str
) -> Table:
    """Open the ``predictions`` or ``trades`` ledger under ``out_dir``, seeding it from the input on first use."""
    return maintained.get_ledger_table(spark, out_dir, name).seeded(
        load(spark, data_dir, name)
    )


def filter_new_entries(ledger: Table, entries: DataFrame) -> DataFrame:
    """Return the entries whose ``request_id`` is not yet in the ledger.

    Entries are timestamped with their request time, so the scan is pruned to their month partitions and, within
    those, to the row groups that may contain their request ids.
    """
    return anti_join_stored(entries, ledger.read_near(entries), "request_id")


def append_new_entries(ledger: Table, entries: DataFrame) -> None:
    """Append the result of :func:`filter_new_entries` with new ids. Cost scales with the batch, not the ledger.

    The id high-water mark is stored next to the ledger and updated first, so a failure in between only leaves id gaps.
    """
    max_id_table = Table(ledger.spark, f"{ledger.root}_highest_id", "id bigint")
    existing_ids = max_id_table.read() if max_id_table.exists() else ledger.read()
    new_entries = checkpoint(
        fill_row_ids(
            filter_new_entries(ledger, checkpoint(entries)),
            existing_ids,
            ["request_id"],
        )
    )
    if not new_entries.isEmpty():
        max_id_table.replace(new_entries.agg(F.max("id").alias("id")))
        ledger.append(new_entries)


def get_latest_per_user(entries: DataFrame, limit: int) -> DataFrame:
    """Return each user's latest ``limit`` entries, with ``position`` 1 for the most recent."""
    user_entries = entries.filter(F.col("user_id").isNotNull())
    latest = top_n(
        user_entries, ["user_id"], [F.desc("created_at"), F.desc("id")], limit
    )
    return latest.select(
        "user_id", "position", *[name for name in entries.columns if name != "user_id"]
    )
