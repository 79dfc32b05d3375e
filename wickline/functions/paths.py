"""Extract metadata from candle file paths. Files are usually named ``<stem>_inr_<timeframe>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, to_column
from wickline.functions.text import capitalized

MEGABYTE = 1_048_576


def file_name(path: ColumnOrName) -> Column:
    """Return the base name, the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: ColumnOrName) -> Column:
    """Return the parent directory path, or an empty string if the path has no slash."""
    return F.left(to_column(path), F.length(path) - F.length(file_name(path)) - 1)


def file_timeframe(path: ColumnOrName) -> Column:
    """Return ``hourly`` or ``daily`` based on the file name suffix; null for other files."""
    path = to_column(path)
    return F.when(path.endswith("_hourly.csv"), "hourly").when(
        path.endswith("_daily.csv"), "daily"
    )


def file_stem(path: ColumnOrName) -> Column:
    """Extract the coin symbol or alias from the file name."""
    return F.replace(
        F.regexp_replace(file_name(path), r"(_hourly|_daily)?\.csv\z", ""),
        F.lit("_inr"),
    )


def file_label(path: ColumnOrName) -> Column:
    """Return the file name up to the first underscore, capitalized. Aliases with the same first word share a label."""
    return capitalized(F.substring_index(file_name(path), "_", 1))


def file_model_name(path: ColumnOrName) -> Column:
    """Return the name of the model trained on the file: the uppercased file name without timeframe or extension."""
    return F.upper(
        F.regexp_replace(file_name(path), r"(?i:_daily|_hourly)?\.csv\z", "")
    )


def is_single_coin_file(path: ColumnOrName) -> Column:
    """Check that the path is a CSV file and not a merge output (a path containing ``merged``)."""
    return to_column(path).endswith(".csv") & ~to_column(path).contains("merged")


def megabytes(size_bytes: ColumnOrName) -> Column:
    """Convert bytes to megabytes, rounded half-even to three decimal places."""
    return F.bround(to_column(size_bytes) / MEGABYTE, 3)
