"""Import an existing storage directory of candle CSV files into the input tables that the other jobs read.

The directory has the layers ``raw``, ``archive`` and ``live``, with files named ``<stem>_inr_<timeframe>.csv``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.domain import PRICES
from wickline.functions.numbers import parse_number
from wickline.functions.paths import file_stem, file_timeframe
from wickline.functions.times import parse_day_first
from wickline.operators.lookup import Lookup
from wickline.plans.monitoring.inventory import layer_summary
from wickline.plans.registry import with_symbol
from wickline.session import checkpoint, resolve_output_folder, run_concurrently
from wickline.sources import layouts
from wickline.sources.csv_files import CsvTree
from wickline.sources.files import list_relative_files
from wickline.sources.inputs import load, table_path
from wickline.sources.schemas import SCHEMAS

_HEADER_MAPPING = (
    layouts.RAW | layouts.CLEAN["hourly"] | {"TIMESTAMP": "timestamp_text"}
)


def read_numbered_lines(csv_tree: CsvTree) -> DataFrame:
    """Read the lines of all files as string columns, with a ``seq`` that increases monotonically within each file."""
    lines = csv_tree.select(
        **{name: F.lit(header) for header, name in _HEADER_MAPPING.items()}
    ).drop("header")
    return checkpoint(
        lines.orderBy("path", "line")
        .drop("line")
        .withColumn("seq", F.monotonically_increasing_id())
    )


def parse_stored_candles(
    lines: DataFrame, files: DataFrame, coins: DataFrame
) -> DataFrame:
    """Parse the lines of archive and live ``files`` into typed candles with their series key."""
    file_metadata = files.select(
        "path",
        F.substring_index("path", "/", 1).alias("layer"),
        file_timeframe("path").alias("timeframe"),
        file_stem("path").alias("stem"),
    )
    series_files = with_symbol(
        file_metadata.filter(F.col("layer").isin("archive", "live")).dropna(), coins
    )
    return (
        Lookup(series_files, ["path"])
        .join(lines, "seq")
        .withColumns({name: parse_number(name) for name in (*PRICES, "volume")})
        .withColumn("ts", parse_number("timestamp_text").try_cast("long"))
        .withColumn(
            "date_utc",
            parse_day_first(
                F.replace(F.coalesce("date_utc", "date_text"), F.lit("+00:00"))
            ),
        )
    )


def import_files(
    spark: SparkSession, data_dir: str, storage: str, out_dir: str | None = None
) -> DataFrame:
    """Write a storage directory's CSV files and file listing as input tables, and return a summary per layer.

    ``data_dir`` only needs to contain the coin registry. Merged files are skipped because they duplicate the others.
    """
    out_dir, csv_tree = resolve_output_folder(spark, out_dir), CsvTree(spark, storage)
    lines = read_numbered_lines(csv_tree)
    tables = {
        "raw_candles": lines.filter(F.col("path").startswith("raw/")),
        "stored_candles": parse_stored_candles(
            lines, csv_tree.headers, load(spark, data_dir, "coins")
        ),
        "stored_files": list_relative_files(spark, storage),
    }

    def write_table(name: str) -> None:
        tables[name].select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
            table_path(out_dir, name)
        )

    run_concurrently(spark, *[partial(write_table, name) for name in tables])
    return layer_summary(spark, out_dir)
