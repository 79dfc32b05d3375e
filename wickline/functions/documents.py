"""Strict JSON parsing into VARIANT columns. Field names are case-sensitive and the schema may vary by row."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, to_column


def parse_json_document(
    text: ColumnOrName, spark: SparkSession | None = None
) -> Column:
    """Parse a string as a VARIANT, returning null unless it is exactly one complete JSON value.

    Spark's parser ignores trailing content. To detect it, the input is wrapped in an array followed by a sentinel
    (its own hash, which it cannot contain) and is accepted only if the second element equals that sentinel.

    For duplicate keys, the last value wins. Spark rejects them by default, so as a side effect this enables
    ``spark.sql.variant.allowDuplicateKeys`` on ``spark``, or on the active session if none is given.
    """
    (spark or SparkSession.active()).conf.set(
        "spark.sql.variant.allowDuplicateKeys", "true"
    )
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), to_column(text), F.lit(',"'), sentinel, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == sentinel,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def extract_text(document: ColumnOrName, path: str) -> Column:
    """Extract a field as a string regardless of its JSON type; null if it is missing or a JSON null."""
    return F.try_variant_get(document, path, "string")


def extract_records(document: ColumnOrName, path: str, *fields: str) -> Column:
    """Extract the array at ``path`` as structs of string fields; null if not an array. Non-objects become null."""
    fields_ddl = ", ".join(f"`{field}`: string" for field in fields)
    return F.try_variant_get(document, path, f"array<struct<{fields_ddl}>>")
