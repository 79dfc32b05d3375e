"""Loader for the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.sources import files
from wickline.sources.inputs import table_path

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "toxic"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding", "label"],
    "conversations": ["conv_id", "turn", "role", "text"],
}

_SMALL_TABLE_BYTES = 32 << 20
_BYTES_PER_TASK = 256 << 10


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the known columns of a corpus table.

    A single small file is repartitioned, since its CPU-heavy processing would otherwise run in one task.
    """
    path = table_path(data_dir, name)
    raw_df = spark.read.parquet(path)
    df = raw_df.select(
        *[column for column in COLUMNS[name] if column in raw_df.columns]
    )
    size_bytes = files.get_size_bytes(spark, path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    if (
        size_bytes < _SMALL_TABLE_BYTES
        and num_partitions > 1
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions)
    return df
