"""Hourly candle features: a compact history, the latest values for online serving, and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DAY, DEFAULT_AS_OF, HOUR, PRICES
from wickline.functions.numbers import is_finite
from wickline.functions.text import add_suffix
from wickline.functions.times import MICROS
from wickline.operators.asof import asof_join
from wickline.operators.ranking import keep_last, top_n
from wickline.plans.candles.cleaning import read_merged
from wickline.session import resolve_output_folder
from wickline.sources.inputs import load, load_layer
from wickline.sources.tables import Table

FEATURES = (*PRICES, "volume")
HISTORY_ROWS = 500
FEATURE_TTL_DAYS = 7


def _build_schema(value_type: str) -> str:
    return "instrument string, date_utc timestamp, " + ", ".join(
        f"{name} {value_type}" for name in FEATURES
    )


def _filter_complete_rows(candles: DataFrame) -> DataFrame:
    is_complete = (
        F.col("instrument").isNotNull()
        & F.col("date_utc").isNotNull()
        & is_finite(*FEATURES)
    )
    return candles.filter(is_complete).select(
        "seq", "instrument", "date_utc", *FEATURES
    )


def load_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's hourly candles that have an instrument, a date and all five feature values."""
    return _filter_complete_rows(
        load_layer(spark, data_dir, "archive").filter(F.col("timeframe") == "hourly")
    )


def get_history_folder(out_dir: str) -> str:
    """Return the path of the feature history."""
    return f"{out_dir}/feature_history"


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the feature history written by :func:`feature_source`."""
    return spark.read.schema(f"seq bigint, {_build_schema('double')}").parquet(
        get_history_folder(out_dir)
    )


def open_online_table(spark: SparkSession, out_dir: str) -> Table:
    """Open the online table, which stores each instrument's latest features as 32-bit floats."""
    return Table(
        spark, f"{out_dir}/online_features", _build_schema("float"), ["instrument"]
    )


def load_clean_feature_rows(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Load the complete rows of the merged hourly dataset for all coins under ``clean_dir``."""
    hourly = read_merged(spark, clean_dir, "hourly")
    return _filter_complete_rows(
        hourly.withColumns(
            {"seq": F.col("ts"), "date_utc": F.col("date_utc").try_cast("timestamp")}
        )
    )


def feature_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_instrument: int = HISTORY_ROWS,
    clean_dir: str | None = None,
) -> DataFrame:
    """Write the latest complete hourly rows of each instrument as the feature history.

    Reads from the clean layer under ``clean_dir`` if it is set, otherwise from the archive.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    features = (
        load_clean_feature_rows(spark, clean_dir)
        if clean_dir
        else load_feature_rows(spark, data_dir)
    )
    latest = top_n(
        features,
        ["instrument"],
        [F.desc("date_utc"), F.desc("seq")],
        rows_per_instrument,
    )
    latest.drop("position").write.parquet(get_history_folder(out_dir), mode="overwrite")
    return read_history(spark, out_dir)


def get_time_bounds(history: DataFrame, as_of: int = DEFAULT_AS_OF) -> tuple[int, int]:
    """Return the history's min and max timestamps in epoch microseconds; both default to ``as_of`` if it is empty."""
    bounds = [
        F.coalesce(F.unix_micros(agg_fn("date_utc")), F.lit(as_of * MICROS))
        for agg_fn in (F.min, F.max)
    ]
    return tuple(history.agg(*bounds).first())


def materialize(
    online_table: Table, history: DataFrame, time_range: tuple[int, int]
) -> DataFrame:
    """Upsert each instrument's latest row within ``time_range`` (inclusive) and return the upserted rows."""
    start, end = (F.timestamp_micros(F.lit(bound)) for bound in time_range)
    latest = keep_last(
        history.filter(F.col("date_utc").between(start, end)),
        ["instrument"],
        "date_utc",
        "seq",
    )
    upserted = online_table.upsert(
        latest.select(
            *[F.col(field.name).cast(field.dataType) for field in online_table.schema]
        )
    )
    return upserted.withColumns({"window_start": start, "window_end": end})


def materialize_history(
    spark: SparkSession, out_dir: str, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the online table from the full feature history under ``out_dir``."""
    history = read_history(spark, out_dir)
    return materialize(
        open_online_table(spark, out_dir), history, get_time_bounds(history, as_of)
    )


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    clean_dir: str | None = None,
) -> DataFrame:
    """Rebuild the feature history and refresh the online table with each instrument's latest features."""
    out_dir = resolve_output_folder(spark, out_dir)
    feature_source(spark, data_dir, out_dir, clean_dir=clean_dir)
    return materialize_history(spark, out_dir, as_of)


def with_features(
    entities: DataFrame,
    features: DataFrame,
    time_col: str,
    lifetime_days: int = FEATURE_TTL_DAYS,
) -> DataFrame:
    """Add the instrument's ``feature_time`` and features as of ``time_col``, or nulls if their TTL has expired.

    Only features that are valid at some point between the earliest and latest entity timestamps are read.
    """
    ttl_micros = lifetime_days * DAY * MICROS
    start, end = entities.agg(
        F.unix_micros(F.min(time_col)) - ttl_micros, F.unix_micros(F.max(time_col))
    ).first()
    in_range = F.col("date_utc").between(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in (start, end))
    )
    # Each slice also holds every distinct lookup timestamp in its range, so limit its width to a few hours.
    joined = asof_join(
        entities,
        features.filter(in_range),
        ["instrument"],
        time_col,
        "date_utc",
        "row",
        "seq",
        6 * HOUR,
    )
    age_micros = F.unix_micros(time_col) - F.unix_micros("row.date_utc")
    feature_row = F.when(age_micros <= ttl_micros, F.col("row"))
    feature_columns = [feature_row[name].cast("float").alias(name) for name in FEATURES]
    return joined.select(
        *entities.columns,
        feature_row["date_utc"].alias("feature_time"),
        *feature_columns,
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, lifetime_days: int = FEATURE_TTL_DAYS
) -> DataFrame:
    """Join each stored forecast to its features as of ``created_at``, without leaking future data."""
    instrument = add_suffix("coin", "-INR").alias("instrument")
    forecasts = load(spark, data_dir, "predictions").select(
        "id", instrument, "created_at"
    )
    return with_features(
        forecasts, load_feature_rows(spark, data_dir), "created_at", lifetime_days
    )
