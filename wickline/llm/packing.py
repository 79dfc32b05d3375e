"""Pack documents into fixed-length training sequences using best-fit decreasing (Ding et al., 2024)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm.rows import assign_row_ids
from wickline.llm.tokens import tokenize_documents
from wickline.llm.workers import prepare_workers
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint, get_shuffle_partitions

POOL_PIECES = 1 << 16


class OpenBins:
    """Open bins indexed by free space, using a segment tree whose nodes store the maximum in their subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: defaultdict[int, list[range]] = defaultdict(list)

    def take_tightest(self, size: int) -> tuple[range, int] | None:
        """Pop a range of bins that best fit ``size``. Return their ids and free space, or ``None`` if none fit."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_ids = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_ids, free_space

    def put(self, bin_ids: range, free_space: int) -> None:
        """Index bins by their free space, skipping full bins."""
        if bin_ids and free_space:
            self._bins[free_space].append(bin_ids)
            self._set(free_space, free_space)

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


class Run(NamedTuple):
    """A run of equal-sized ``pieces``, placed ``per_bin`` to a bin from ``first_bin`` on, starting at ``offset``."""

    pieces: int
    per_bin: int
    first_bin: int
    offset: int


def best_fit_runs(
    size_counts: Iterable[tuple[int, int]], capacity: int
) -> Iterator[Run]:
    """Yield best-fit runs for (size, count) pairs. Identically filled bins are batched, so large counts are cheap."""
    bins, n_bins = OpenBins(capacity), 0
    for size, count in size_counts:
        while count:
            best_match = bins.take_tightest(size)
            bin_ids, free_space = best_match or (
                range(n_bins, n_bins + count),
                capacity,
            )
            per_bin = min(free_space // size, count)
            used_bins = bin_ids[: count // per_bin]
            if best_match:
                bins.put(bin_ids[len(used_bins) :], free_space)
            bins.put(used_bins, free_space - per_bin * size)
            n_bins = max(n_bins, used_bins.stop)
            count = count - len(used_bins) * per_bin
            yield Run(
                len(used_bins) * per_bin,
                per_bin,
                used_bins.start,
                capacity - free_space,
            )


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit bin and offset for each size in order, in O(log capacity) time per item."""
    return (
        (run.first_bin, run.offset)
        for run in best_fit_runs(((size, 1) for size in sizes), capacity)
    )


def place_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    A global packing plan is computed longest first, using only the histogram of lengths. Pools (hash buckets) of about
    ``pool_pieces`` rows then look up their placements in that plan. The result is deterministic: ties are broken by row
    hash, and each duplicate row gets its own placement. Existing ``sequence_id`` and ``offset`` columns are replaced.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    with_ids = assign_row_ids(
        checkpoint(pieces.drop("sequence_id", "offset")),
        length=F.col("length").cast("long"),
    )
    count, n_valid = with_ids.summaries.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < count:
        raise ValueError(
            f"{count - n_valid} pieces do not have a length from 1 to {capacity}."
        )
    n_pools = max(1, math.ceil(count / pool_pieces))
    histogram = sorted(
        with_ids.summaries.groupBy("length").count().collect(), reverse=True
    )
    runs = np.array(list(best_fit_runs(histogram, capacity)), np.int64).reshape(
        -1, len(Run._fields)
    )
    sizes, size_counts = np.array(histogram, np.int64).reshape(-1, 2).T
    run_starts = np.cumsum(runs[:, 0]) - runs[:, 0]
    size_starts = np.cumsum(size_counts) - size_counts

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [field.to_numpy() for field in pool["ticket"].flatten()] + [
            -pool["length"].to_numpy()
        ]
        pool = pool.take(np.lexsort(sort_keys))
        neg_sizes = -pool["length"].to_numpy()
        rank_within_size = (
            pool["earlier"].to_numpy()
            + np.arange(len(pool))
            - np.searchsorted(neg_sizes, neg_sizes)
        )
        global_rank = size_starts[np.searchsorted(-sizes, neg_sizes)] + rank_within_size
        run_idx = np.searchsorted(run_starts, global_rank, side="right") - 1
        _, per_bin, first_bin, offset = runs[run_idx].T
        bins, slots = np.divmod(global_rank - run_starts[run_idx], per_bin)
        return pa.table(
            {
                "ticket": pool["ticket"],
                "sequence_id": first_bin + bins,
                "offset": offset - slots * neg_sizes,
            }
        )

    pooled = with_ids.summaries.withColumn(
        "pool", F.pmod(F.xxhash64("ticket"), F.lit(n_pools)).cast("int")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("pool")
    ) - F.col("count")
    pool_offsets = (
        pooled.groupBy("pool", "length")
        .count()
        .select("pool", "length", preceding_count.alias("earlier"))
    )
    with_offsets = Lookup(checkpoint(pool_offsets), ["pool", "length"]).join(pooled)
    partitioned = with_offsets.repartitionById(
        min(n_pools, get_shuffle_partitions(spark)), "pool"
    )
    schema = (
        StructType([pooled.schema["ticket"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    placements = partitioned.groupBy("pool").applyInArrow(pack_pool, schema)
    return with_ids.rows.join(placements, "ticket").select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and pack documents into sequences with columns ``sequence_id``, ``length``, ``ids`` and ``pieces``.

    The piece offsets are the boundaries for an attention mask. See :func:`tokenize_documents` for edge cases.
    """
    placed = place_pieces(
        tokenize_documents(docs, tokenizer_file, capacity, end_id), capacity
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids"))
    )
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
