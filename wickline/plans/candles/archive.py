"""Maintain the training archive: merge live candles, drop invalid rows and overwrite individual series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import PRICE_FLOOR, PRICES, SERIES_KEY
from wickline.functions.numbers import is_finite_at_least
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint, resolve_output_folder
from wickline.sources import maintained
from wickline.sources.csv_files import (
    read_series,
    restore_partition_key,
    write_report,
    write_series,
)
from wickline.sources.inputs import load, load_layer
from wickline.sources.tables import Table

_VALUES = (*PRICES, "volume")


def open_archive_table(spark: SparkSession, data_dir: str, out_dir: str) -> Table:
    """Open the archive table under ``out_dir``, seeded from the input archive. Upserts replace entire series."""
    return maintained.archive(spark, out_dir).seeded(
        load_layer(spark, data_dir, "archive")
    )


def open_backup_table(spark: SparkSession, out_dir: str) -> Table:
    """Open the backup table, which holds a snapshot of each series from before live candles first changed it."""
    return Table(spark, f"{out_dir}/archive_backup", maintained.ARCHIVE_SCHEMA)


def merge_live_candles(
    archive: Table, backups: Table, live: DataFrame, corrections: bool = False
) -> DataFrame:
    """Merge live rows into each archived series if that increases its row count. Live rows take precedence per ``ts``.

    With ``corrections``, a series is also rewritten if live rows only change its values. Returns each series'
    ``status`` (``archived``, ``up_to_date`` or ``skipped``) and its ``added`` and ``corrected`` row counts.
    """
    archived = archive.read()
    series_key = list(SERIES_KEY)
    columns = archive.schema.names
    is_live = F.col("is_live")
    values = F.struct(*_VALUES)
    combined = archived.withColumn("is_live", F.lit(False)).union(
        live.select(*columns, F.lit(True))
    )
    versions = combined.groupBy(*series_key, "ts").agg(
        F.max_by(F.struct(*columns), F.struct(is_live, "seq")).alias("winner"),
        F.max_by(values, F.when(~is_live, F.col("seq"))).alias("before"),
        F.count_if(~is_live).alias("n_stored"),
        F.max(is_live).alias("is_live"),
    )
    deduplicated = versions.select("winner.*", "n_stored", "is_live", "before")
    merged = checkpoint(
        deduplicated.withColumn("differs", values != F.col("before")).drop("before")
    )

    change_counts = {
        "added": F.count("*") - F.sum("n_stored"),
        "corrected": F.count_if("differs"),
    }
    in_both_layers = F.max(is_live) & (F.sum("n_stored") > 0)
    needs_rewrite = in_both_layers & (
        (change_counts["added"] > 0)
        | (F.lit(corrections) & (change_counts["corrected"] > 0))
    )
    status = (
        F.when(needs_rewrite, "archived")
        .when(in_both_layers, "up_to_date")
        .otherwise("skipped")
        .alias("status")
    )
    applied_counts = [
        F.when(needs_rewrite, count).otherwise(0).alias(name)
        for name, count in change_counts.items()
    ]
    report = checkpoint(merged.groupBy(*series_key).agg(status, *applied_counts))

    changed_series = report.filter(F.col("status") == "archived").select(*series_key)
    series_to_back_up = checkpoint(
        changed_series.join(
            backups.read().select(*series_key).distinct(), series_key, "left_anti"
        )
    )
    backups.append(Lookup(series_to_back_up, series_key).join(archived, "seq"))
    archive.upsert(
        Lookup(changed_series, series_key).join(merged, "seq").select(*columns)
    )
    return report


def archive_live_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    corrections: bool = False,
) -> DataFrame:
    """Merge each live series into the archive, after a one-time backup, and return the archive.

    A series with no new candles is left unchanged unless ``corrections`` is set.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    archive = open_archive_table(spark, data_dir, out_dir)
    report = merge_live_candles(
        archive,
        open_backup_table(spark, out_dir),
        load_layer(spark, data_dir, "live"),
        corrections,
    )
    write_report(report, f"{out_dir}/archive_report")
    merged = Lookup(report, SERIES_KEY).join(archive.read(), "seq")
    return merged.select(
        "seq", *SERIES_KEY, "ts", *_VALUES, F.col("layer").alias("source"), "added"
    )


def drop_invalid_rows(archive: Table, coins: DataFrame) -> DataFrame:
    """Rewrite the archive, dropping registered coins' rows that have a null date or an invalid price or volume.

    Valid values are finite and at least 1. Returns each series' ``rows_before`` and ``rows_kept``.
    """
    is_valid = F.col("date_utc").isNotNull() & is_finite_at_least(PRICE_FLOOR, *_VALUES)
    candles = Lookup(coins.select("symbol", "alias"), ["symbol"]).join(
        archive.read(), "seq", "left"
    )
    candles = candles.withColumn("keep", F.col("alias").isNull() | is_valid)
    archive.replace(candles.filter("keep").drop("alias", "keep"))
    return candles.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("rows_before"), F.count_if("keep").alias("rows_kept")
    )


def filter_archive_in_place(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop rows with a null date or near-zero values from the stored archive, and return the remaining rows."""
    out_dir = resolve_output_folder(spark, out_dir)
    archive = open_archive_table(spark, data_dir, out_dir)
    write_report(
        drop_invalid_rows(archive, load(spark, data_dir, "coins")),
        f"{out_dir}/filter_report",
    )
    return archive.read().select("seq", *SERIES_KEY, "ts", *_VALUES, "date_utc")


def save_series(candles: DataFrame, series_dir: str) -> None:
    """Write candles as CSV sorted by timestamp, overwriting only the partitions of their series."""
    write_series(
        candles,
        series_dir,
        ["timeframe", "symbol"],
        [F.asc_nulls_last("ts"), "seq"],
        ["seq", "ts", *_VALUES],
    )


def load_series(spark: SparkSession, series_dir: str) -> DataFrame:
    """Read the candles that :func:`save_series` wrote to ``series_dir``."""
    schema = "seq bigint, ts bigint, " + ", ".join(f"{name} double" for name in _VALUES)
    return read_series(spark, series_dir, SERIES_KEY, schema).select(
        "seq", *SERIES_KEY, "ts", *_VALUES
    )


def csv_series_overwrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the archive as CSV partitioned by series, then overwrite each series with its live copy, if any."""
    series_dir = f"{resolve_output_folder(spark, out_dir)}/series"
    archived, live = (
        load_layer(spark, data_dir, layer) for layer in ("archive", "live")
    )
    for layer in (archived, live):
        save_series(layer, series_dir)
    symbols = archived.select("symbol").union(live.select("symbol"))
    return restore_partition_key(
        load_series(spark, series_dir), "symbol", symbols, "seq"
    )
