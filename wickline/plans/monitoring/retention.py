"""Retention audit: check that the required files of every registered coin still exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import SERIES_KEY
from wickline.functions.paths import megabytes
from wickline.plans.registry import get_registered_series
from wickline.session import resolve_output_folder
from wickline.sources.csv_files import publish_report
from wickline.sources.files import list_relative_files
from wickline.sources.inputs import load

# Path template per file kind. Arguments: 1 = timeframe, 2 = lowercase symbol, 3 = alias, 4 = uppercase alias.
_PATH_TEMPLATES = {
    "raw": "raw/%1$s/%2$s_inr_%1$s.csv",
    "live": "live/%1$s/%2$s_inr_%1$s.csv",
    "archive": "archive/%1$s/%3$s_inr_%1$s.csv",
    "model": "models/%1$s/%4$s_INR.model",
    "scaler": "scalers/%1$s/%4$s_INR.scaler",
}


def expected_path(kind: str, by_alias: bool = False) -> Column:
    """Build a series' expected path for ``kind``. ``by_alias`` selects the alternate name for raw and live files."""
    stem = F.col("alias") if by_alias else F.lower("symbol")
    return F.format_string(
        _PATH_TEMPLATES[kind], "timeframe", stem, "alias", F.upper("alias")
    )


def audit_required_files(coins: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one row per required file (ten per coin) with its size and whether it is present in the listing."""

    def build_candidate_paths(kind: str) -> Column:
        default_path = expected_path(kind)
        alias_path = expected_path(kind, by_alias=True)
        return F.struct(
            F.lit(kind).alias("kind"),
            default_path.alias("usual"),
            alias_path.alias("other"),
        )

    required_files = get_registered_series(coins, "alias").select(
        *SERIES_KEY, F.inline(F.array(*map(build_candidate_paths, _PATH_TEMPLATES)))
    )
    for name in ("usual", "other"):
        required_files = required_files.join(
            listing.select("path", "size_bytes").toDF(name, f"{name}_size"),
            name,
            "left",
        )

    size = F.coalesce("usual_size", "other_size")
    only_alias_exists = F.col("usual_size").isNull() & size.isNotNull()
    return required_files.select(
        *SERIES_KEY,
        "kind",
        F.when(only_alias_exists, F.col("other"))
        .otherwise(F.col("usual"))
        .alias("path"),
        size.isNotNull().alias("present"),
        F.coalesce(megabytes(size), F.lit(0.0)).alias("size_mb"),
    )


def retention_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    storage: str | None = None,
) -> DataFrame:
    """Check every registered coin's data and model files against the file listing, and write the full report.

    If ``storage`` is set, list that folder instead of using the stored listing. Empty files count as present.
    """
    listing = (
        list_relative_files(spark, storage)
        if storage
        else load(spark, data_dir, "stored_files")
    )
    report = audit_required_files(load(spark, data_dir, "coins"), listing)
    return publish_report(
        report, f"{resolve_output_folder(spark, out_dir)}/retention_report"
    )
