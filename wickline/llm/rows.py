"""Row identification for tables that may contain null ids, duplicate ids or fully duplicated rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from wickline.operators.lookup import Lookup
from wickline.session import checkpoint, get_shuffle_partitions

# Composite key of document id and text hash. Neither is ever null, so results can be joined back to their source text.
KEY = ["_id", "_version"]

_COPIES_PER_TASK = 1 << 16


def key_columns() -> list[Column]:
    """Build the ``KEY`` columns from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("_id"),
        F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text").alias("_version"),
    ]


def normalise_text(name: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``KEY``, ``doc_id`` and the normalised ``text``, preserving all input columns in the ``row`` struct."""
    return docs.select(
        *key_columns(),
        "doc_id",
        normalise_text().alias("text"),
        F.struct("*").alias("row"),
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``KEY``, returning the remaining rows unchanged."""
    rejected_keys = Lookup(checkpoint(rejected.select(*KEY).distinct()), KEY)
    return rejected_keys.join(with_document_key(docs), how="left_anti").select("row.*")


def keep_first_rows(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Drop rows flagged as not ``is_first``, and deduplicate the first rows by ``KEY``. Row values are unchanged."""
    affected = checkpoint(
        flags.groupBy(*KEY, "is_first").count().filter("NOT is_first OR count > 1")
    )
    rows = with_document_key(docs).select(*KEY, "row")
    retained = Lookup(affected.select(*KEY), KEY).join(rows, how="left_anti")
    duplicate_keys = affected.filter("is_first").select(*KEY)
    if not duplicate_keys.isEmpty():
        duplicates = Lookup(duplicate_keys, KEY).join(rows)
        retained = retained.unionByName(
            duplicates.groupBy(*KEY).agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return retained.select("row.*")


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join group aggregates onto each row. Unlike a window, this does not need an entire group in one task.

    Spark splits a skewed join key only between two plain shuffles, so the aggregates are checkpointed first.
    """
    return rows.join(checkpoint(rows.groupBy(key).agg(*aggregates)), key)


def serialise_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, serialising nested types to JSON so they can be hashed and sized."""
    nested_types = ArrayType | MapType | StructType | VariantType
    typed_columns = [
        (F.col(f"`{field.name.replace('`', '``')}`"), field.dataType)
        for field in rows.schema
    ]
    return [
        F.to_json(column) if isinstance(data_type, nested_types) else column
        for column, data_type in typed_columns
    ]


class RowIdViews(NamedTuple):
    """Two views of the same rows. Both have ``ticket`` and the summary columns; ``rows`` also has the full ``row``."""

    rows: DataFrame
    summaries: DataFrame


def assign_row_ids(rows: DataFrame, **summary: Column) -> RowIdViews:
    """Assign each row a unique id, ``ticket``, that depends only on the data and so is stable across task retries.

    The id combines a 128-bit row hash with the row's index among its exact duplicates. A single pass checkpoints the
    hashes and summary columns, so a job can plan its work without rescanning the input. Only duplicated rows are
    shuffled, one copy per input partition.
    """
    hash_inputs = [
        part for column in serialise_columns(rows) for part in (column.isNull(), column)
    ]
    hashes = {name: F.xxhash64(F.lit(name), *hash_inputs) for name in ("high", "low")}
    projection = {**hashes, **summary, "row": F.struct("*")}
    hashed = rows.select(*[column.alias(name) for name, column in projection.items()])
    counts = checkpoint(
        hashed.groupBy(*hashes, *summary).agg(F.count("*").alias("copies"))
    )
    duplicates = counts.filter("copies > 1")

    full_rows = hashed.withColumn("copy", F.lit(0))
    summaries = counts.filter("copies = 1").withColumn("copy", F.lit(0))
    if not duplicates.isEmpty():
        duplicate_lookup = Lookup(duplicates.select(*hashes, "copies"), list(hashes))
        numbered_copies = _explode_copies(
            duplicate_lookup.join(hashed).dropDuplicates(list(hashes))
        )
        full_rows = duplicate_lookup.join(full_rows, how="left_anti").unionByName(
            numbered_copies.drop("copies")
        )
        summaries = summaries.unionByName(_explode_copies(duplicates))
    row_id = F.struct(*hashes, F.col("copy").cast("long").alias("copy")).alias("ticket")
    return RowIdViews(
        full_rows.select(row_id, *summary, "row"), summaries.select(row_id, *summary)
    )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Explode to one row per copy, working in blocks to spread a heavily duplicated row across tasks."""
    blocks = row_counts.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_TASK))),
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(row_counts.sparkSession), "high", "copy"
    )
    last_index = F.least(F.col("copy") + _COPIES_PER_TASK, F.col("copies")) - 1
    return repartitioned.withColumn("copy", F.explode(F.sequence("copy", last_index)))
