"""Read and write WARC archives, deduplicating payloads with revisit records.

Both reads and writes go through Spark's built-in text source. Archives can therefore use any storage that Spark
supports, failed tasks leave no partial files, and archives of any size are read as a stream.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.domain import DEFAULT_AS_OF
from wickline.llm.rows import assign_row_ids
from wickline.llm.warc_records import decode_records, encode_record
from wickline.llm.workers import prepare_workers
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint
from wickline.sources import files

UNFINISHED = "UNFINISHED"

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_RECORDS_PER_BATCH = 256
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)


def write_archives(
    captures: DataFrame,
    folder: str,
    min_bytes: int = 0,
    as_of: int = DEFAULT_AS_OF,
    content_type: str = "text/html; charset=utf-8",
) -> None:
    """Write rows of ``page_id``, ``url`` and ``payload`` to a new folder of ``.warc.gz`` files, generating new headers.

    Payloads of at least ``min_bytes`` are deduplicated: the row with the lowest ``page_id`` becomes the response record
    and the rest become revisit records. Only headers are shuffled to find duplicates. Each record is a separate gzip
    member, dated ``as_of``.

    Null payloads are written as empty, null URLs as ``about:blank``, and spaces and control characters in URLs as
    ``%20``. Null ids sort last. Every row gets a unique record id, so duplicate rows also become revisits. Other
    columns are ignored, and empty input produces no records. Reading the folder after an interrupted write raises.
    """
    spark = captures.sparkSession
    prepare_workers(spark)
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    indexed = assign_row_ids(
        captures.select("page_id", "url", payload.alias("payload")),
        page_id=F.col("page_id").cast("long"),
        uri=F.coalesce(
            F.regexp_replace(F.nullif("url", F.lit("")), r"[\x00-\x20\x7F]", "%20"),
            F.lit("about:blank"),
        ),
        digest=F.unhex(F.sha1("payload")),
        size=F.length("payload"),
    )
    headers = indexed.summaries.withColumn("record_id", _record_id()).where(
        F.col("size") >= min_bytes
    )
    grouped = headers.groupBy("digest").agg(
        _first_record("uri").alias("original"), F.count("*").alias("records")
    )
    originals = Lookup(
        checkpoint(grouped.where("records > 1").drop("records")), ["digest"]
    )

    joined = originals.join(
        indexed.rows.withColumn("record_id", _record_id()), "record_id", "left"
    )
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    records = joined.withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(~is_revisit, F.col("row.payload")),
        }
    )
    date = datetime.fromtimestamp(as_of, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    compress = partial(_compress_batches, date=date, content_type=content_type)
    gzip_members = records.drop("row", "ticket").mapInArrow(compress, "member binary")
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    # Spark's writer cannot set file names, so keep the marker file until both the write and the renames are done.
    files.write_text(
        spark,
        f"{folder}/{UNFINISHED}",
        "The archives in this folder are not complete yet.\n",
    )
    gzip_members.select(F.col("member").cast("string")).write.mode("append").text(
        folder, compression="none", lineSep="\0"
    )
    for name in files.list_entry_names(spark, folder, "part-*.txt"):
        files.move(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )
    files.remove(spark, f"{folder}/{UNFINISHED}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from a folder's ``.warc.gz`` files, verifying payloads against their digests.

    Revisits have a null ``payload`` and ``payload_bytes`` until resolved. Raises ``ValueError`` if the folder or any
    subfolder contains an incomplete write.
    """
    prepare_workers(spark)
    if markers := spark.read.text(
        folder, pathGlobFilter=UNFINISHED, recursiveFileLookup=True
    ).inputFiles():
        raise ValueError(f"The archives beside {markers[0]} are unfinished.")
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return lines.select(F.concat("value", F.lit("\n")).cast("binary")).mapInArrow(
        _parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Join each revisit to the first response with the same payload digest, adding its ``page_id`` as ``refers_to``.

    Revisits inherit ``payload_bytes``, and also ``payload`` if ``with_payloads`` is set. Rows with payloads can be
    passed to :func:`write_archives` to merge several crawls. Revisits with no matching response keep their nulls.
    """
    inherited_cols = (
        ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    )
    checkpointed = checkpoint(records if with_payloads else records.drop("payload"))
    responses = checkpointed.where("record_type = 'response'")
    revisits = checkpointed.where("record_type = 'revisit'")
    revisited = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    originals = checkpoint(
        revisited.groupBy("payload_digest").agg(
            _first_record(*inherited_cols).alias("original")
        )
    )
    joined = Lookup(originals, ["payload_digest"]).join(revisits, "record_id", "left")
    resolved_cols = {
        "refers_to": F.col("original.page_id"),
        **{name: F.col(f"original.{name}") for name in inherited_cols},
    }
    return responses.unionByName(
        joined.withColumns(resolved_cols).drop("original"), allowMissingColumns=True
    )


def _first_record(*extra_cols: str) -> Column:
    return F.min(
        F.struct(
            F.isnull("page_id").alias("unnumbered"), "page_id", "record_id", *extra_cols
        )
    )


def _record_id() -> Column:
    """Build a name-based UUID from the row id in the ``ticket`` column."""
    hex_digest = F.md5(F.to_json("ticket"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _compress_batches(
    batches: Iterator[pa.RecordBatch], date: str, content_type: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            captures = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
            yield pa.record_batch(
                {
                    "member": [
                        _to_gzip_line(encode_record(row, date, content_type))
                        for row in captures
                    ]
                }
            )


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the text writer restores as its line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of 16 MB or more, so
    an empty gzip member is appended in that case.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = decode_records(
        line for batch in batches for line in batch[0].to_numpy(zero_copy_only=False)
    )
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)
