"""Uniform random permutation of a table of any size, using a two-pass external shuffle (Rao 1961, Sandelius 1962)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.numbers import integer_divide
from wickline.llm.rows import serialise_columns, assign_row_ids
from wickline.llm.workers import prepare_workers
from wickline.operators.lookup import Lookup
from wickline.operators.scans import preceding, with_window_aggregates
from wickline.session import checkpoint

BUCKET_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 128
_ROWS_PER_BATCH = 1_024


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows randomly, and assign each a ``shard`` and a consecutive ``slot`` within that shard.

    The first pass partitions rows by a seeded hash into enough buckets for each to hold about ``bucket_bytes``. The
    second shuffles each bucket in memory. The concatenated buckets are then split into ``shards`` contiguous ranges
    whose row counts differ by at most one. The order is deterministic for the same rows and parameters.

    Any schema is supported, including null values; input columns named ``shard`` or ``slot`` are replaced. Duplicate
    rows are kept and shuffled independently. A row larger than a bucket is not split. Empty input produces empty output.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "The number of shards and the size of a bucket must be positive."
        )
    prepare_workers(rows.sparkSession)
    rows = rows.drop("shard", "slot")
    sizes = [
        F.coalesce(F.octet_length(column.cast("string")), F.lit(0)).cast("long")
        for column in serialise_columns(rows)
    ]
    id_views = assign_row_ids(rows, bytes=sum(sizes, F.lit(_ROW_OVERHEAD_BYTES)))
    total_rows, total_bytes = id_views.summaries.agg(
        F.count("*"), F.sum("bytes")
    ).first()
    n_buckets = max(shards, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), "ticket"), F.lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )

    counts = id_views.summaries.groupBy(bucket).count()
    offsets = with_window_aggregates(
        counts,
        [],
        ["bucket"],
        integer_divide("bucket", 4_096),
        before=preceding(F.sum, "count"),
    )
    bucketed = Lookup(checkpoint(offsets.drop("count")), ["bucket"]).join(
        id_views.rows.select("*", bucket)
    )
    schema = StructType([bucketed.schema["row"]]).add("position", "long")
    shuffled = bucketed.repartitionById(n_buckets, "bucket").mapInArrow(
        partial(_shuffle_bucket, seed=seed), schema
    )

    shard = integer_divide(F.col("position") * shards, max(total_rows, 1))
    slot = F.col("position") - integer_divide(shard * total_rows + shards - 1, shards)
    return shuffled.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    rows: DataFrame,
    folder: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new Parquet directory, and read it back.

    Each shard is a partition directory ``shard=<number>``, whose files are in slot order when sorted by name.
    """
    sharded = shuffle_into_shards(rows, shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return rows.sparkSession.read.schema(sharded.schema).parquet(folder)


def fisher_yates(items: list[int], rng: np.random.Generator) -> list[int]:
    """Shuffle in place, from the last index down, swapping each with a uniformly drawn index at or before it."""
    indices = np.arange(len(items) - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(0, indices + 1).tolist()):
        items[i], items[j] = items[j], items[i]
    return items


def _shuffle_bucket(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    buffered = [batch for batch in batches if batch.num_rows]
    if not buffered:
        return
    bucket = pa.concat_batches(buffered)
    buffered.clear()
    # Input order is nondeterministic. Sort by row id first so that task retries produce the same result.
    sorted_indices = np.lexsort(
        [field.to_numpy() for field in bucket["ticket"].flatten()]
    )
    rng = np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()])
    permutation = fisher_yates(sorted_indices.tolist(), rng)
    offset = bucket["before"][0].as_py() or 0
    for start in range(0, len(permutation), _ROWS_PER_BATCH):
        indices = permutation[start : start + _ROWS_PER_BATCH]
        yield pa.record_batch(
            {
                "row": bucket["row"].take(indices),
                "position": offset + start + np.arange(len(indices)),
            }
        )
