"""Data quality checks for candle files, and training and serving readiness checks for each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import PRICES, QUALITY_FLOOR, SERIES_KEY
from wickline.functions import all_of
from wickline.functions.numbers import is_finite_at_least, is_finite, parse_number
from wickline.functions.paths import file_name
from wickline.functions.signals import context_status
from wickline.functions.text import null_if_empty
from wickline.models.settings import TrainingSettings
from wickline.plans.candles.cleaning import MERGED_FOLDER, read_clean_files
from wickline.plans.monitoring.retention import expected_path
from wickline.plans.registry import get_registered_series
from wickline.session import resolve_output_folder
from wickline.sources.csv_files import publish_report
from wickline.sources.inputs import (
    load,
    load_for_parsing,
    load_layer,
    load_served_closes,
    require_columns,
    table_path,
)

_CHECKED_COLUMNS = ["path", "ts", "instrument", *PRICES]


def check_columns(raw: DataFrame) -> DataFrame:
    """Run 16 checks per raw file in one pass: existence and not-null on six columns, minimum value on four prices."""
    numeric_columns = ("timestamp_text", *PRICES)
    parsed_columns = {
        "instrument": null_if_empty("instrument"),
        **{name: parse_number(name) for name in numeric_columns},
    }
    row_count = F.count("*")

    failure_counts = {
        (name, "exists"): F.when(F.count(name) == 0, row_count).otherwise(0)
        for name in parsed_columns
    }
    failure_counts |= {
        (name, "not_null"): row_count - F.count(f"{name}_value")
        for name in parsed_columns
    }
    failure_counts |= {
        (name, "min_value"): F.count_if(F.col(f"{name}_value") < QUALITY_FLOOR)
        for name in PRICES
    }
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(check).alias("check_name"),
            failed_count.alias("failed_rows"),
        )
        for (name, check), failed_count in failure_counts.items()
    ]

    parsed = raw.withColumns(
        {f"{name}_value": value for name, value in parsed_columns.items()}
    )
    file_checks = parsed.groupBy("path").agg(
        row_count.alias("row_count"), F.array(*checks).alias("checks")
    )
    return file_checks.select("path", "row_count", F.inline("checks")).select(
        "path",
        "column_name",
        "check_name",
        "row_count",
        "failed_rows",
        (F.col("failed_rows") == 0).alias("passed"),
    )


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column checks on every raw file and count the failed rows per check."""
    return check_columns(load_for_parsing(spark, data_dir, "raw_candles"))


def validate_files(candles: DataFrame, is_merged: Column | None = None) -> DataFrame:
    """Return one validation result per ``path``.

    Merged files contain multiple coins, so they may have duplicate timestamps. By default, a file is treated as
    merged if its name contains "merged".
    """
    is_merged = (
        F.lower(file_name("path")).contains("merged")
        if is_merged is None
        else is_merged
    )
    require_columns(candles, _CHECKED_COLUMNS, "the stored candles")

    def is_missing(column_name: str) -> Column:
        return F.col(column_name).isNull() | F.isnan(column_name)

    violations = {
        f"{name}_not_null": F.col(name).isNull() for name in ("ts", "instrument")
    }
    violations |= {f"{name}_not_null": is_missing(name) for name in PRICES}
    violations |= {f"{name}_min": F.col(name) < QUALITY_FLOOR for name in PRICES}
    flag_aggs = [
        F.max(flag).alias(name)
        for name, flag in {**violations, "has_close": ~is_missing("close")}.items()
    ]

    # Grouping by timestamp first detects duplicates and distributes a large file across many tasks.
    timestamp_stats = candles.groupBy("path", "ts").agg(
        F.count("*").alias("n"), *flag_aggs
    )
    failed_checks = F.concat_ws(
        ";", *[F.when(F.max(name), name) for name in violations]
    )
    results = {
        "checks_passed": failed_checks == "",
        "timestamp_unique": (F.max("n") == 1) | is_merged,
        "close_has_values": F.max("has_close"),
    }
    return timestamp_stats.groupBy("path").agg(
        F.sum("n").alias("row_count"),
        *[result.alias(name) for name, result in results.items()],
        all_of(results.values()).alias("success"),
        failed_checks.alias("failed_checks"),
    )


def validate_clean_layer(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Return one validation result per dataset in the clean layer under ``clean_dir``."""
    return validate_files(
        read_clean_files(spark, clean_dir), F.col("path").startswith(MERGED_FOLDER)
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clean_dir: str | None = None,
) -> DataFrame:
    """Validate every stored candle file and write the full report. Raise ``ValueError`` if there are no files.

    If ``clean_dir`` is set, validate the clean layer in that output folder instead.
    """
    if clean_dir:
        results = validate_clean_layer(spark, clean_dir)
    else:
        require_columns(
            spark.read.parquet(table_path(data_dir, "stored_candles")),
            _CHECKED_COLUMNS,
            "the stored candles",
        )
        results = validate_files(load(spark, data_dir, "stored_candles"))
    report = publish_report(
        results, f"{resolve_output_folder(spark, out_dir)}/quality_report"
    )
    if report.isEmpty():
        raise ValueError(
            f"There are no stored candle files to validate in {clean_dir or data_dir}."
        )
    return report


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered series' training and serving readiness: data volume, quality and model availability."""
    has_timestamp = F.col("ts").isNotNull()
    is_valid = (
        has_timestamp
        & F.col("instrument").isNotNull()
        & is_finite_at_least(QUALITY_FLOOR, *PRICES)
    )
    archive = load_layer(spark, data_dir, "archive")
    timestamp_stats = archive.groupBy(*SERIES_KEY, "ts").agg(
        ((F.count("*") == 1) & (F.count_if(is_valid) == 1)).alias("sound"),
        F.max(has_timestamp & is_finite("close")).alias("has_close"),
    )
    archive_stats = timestamp_stats.groupBy(*SERIES_KEY).agg(
        F.min("sound").alias("quality_ok"),
        F.count_if("has_close").alias("archive_closes"),
    )
    served_by_series = load_served_closes(spark, data_dir).groupBy(
        F.col("coin").alias("symbol"), "timeframe"
    )

    series = (
        get_registered_series(load(spark, data_dir, "coins"), "alias")
        .join(archive_stats, list(SERIES_KEY), "left")
        .join(
            served_by_series.agg(F.count("*").alias("serving_closes")),
            list(SERIES_KEY),
            "left",
        )
        .join(
            load(spark, data_dir, "stored_files"),
            F.col("path") == expected_path("model"),
            "left",
        )
        .fillna(
            {
                "quality_ok": False,
                "archive_closes": 0,
                "serving_closes": 0,
                "size_bytes": 0,
            }
        )
    )
    has_model = F.col("size_bytes") > 0
    return series.select(
        *SERIES_KEY,
        "quality_ok",
        "archive_closes",
        (F.col("archive_closes") >= TrainingSettings().min_closes).alias("trainable"),
        "serving_closes",
        has_model.alias("has_model"),
        context_status(
            "serving_closes", F.when(has_model, "model").otherwise("momentum")
        ).alias("serves"),
    )
