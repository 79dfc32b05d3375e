"""Load the serving tables into the service's relational database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.plans.access import SERVING_TABLES
from wickline.session import checkpoint, resolve_output_folder, run_concurrently
from wickline.sources.database import Database
from wickline.sources.inputs import load

JDBC_URL_KEY = "spark.wickline.jdbc.url"


def load_and_verify(database: Database, rows: DataFrame, table: str) -> DataFrame:
    """Overwrite a table, verify its row count, and return the rows read back from the database."""
    database.write(rows, table)
    loaded_df = checkpoint(database.read(rows.sparkSession, table))
    if (actual := loaded_df.count()) != (expected := rows.count()):
        raise RuntimeError(
            f"The database holds {actual} rows of {table}, but {expected} were loaded."
        )
    return loaded_df


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Bulk-load the four serving tables, read them all back, and return the candles as stored in the database.

    The JDBC URL comes from ``url`` or the ``spark.wickline.jdbc.url`` setting. If neither is set, a local session uses
    an embedded database under ``out_dir``.
    """
    url = url or spark.conf.get(JDBC_URL_KEY, None)
    database = (
        Database(url)
        if url
        else Database.embedded(
            spark, f"{resolve_output_folder(spark, out_dir)}/database"
        )
    )
    load_jobs = [
        partial(load_and_verify, database, load(spark, data_dir, name), name)
        for name in SERVING_TABLES
    ]
    return dict(zip(SERVING_TABLES, run_concurrently(spark, *load_jobs)))["ohlcv"]
