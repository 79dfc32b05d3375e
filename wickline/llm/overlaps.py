"""Exact intersection sizes for sets of 64-bit hashes, and a lossless prefix filter to prune candidate pairs.

Each set is stored as an array of hashes. Thresholds are fractions to avoid floating-point rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import integer_divide
from wickline.llm.rows import KEY
from wickline.llm.workers import release_memory
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint

_CELLS_PER_PRODUCT = 1 << 22


def build_shingle_sets(
    items: DataFrame,
    texts: DataFrame,
    shingle_fn: Callable[[pa.StringArray], Iterable[np.ndarray]],
) -> DataFrame:
    """Return each ``item``'s ``shingles``, joining its text on ``KEY``. Texts are hashed once, in their partition."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array(
                [hashes.view(np.int64) for hashes in shingle_fn(batch["text"])],
                pa.list_(pa.int64()),
            )
            yield batch.select(["item"]).append_column("shingles", sets)
        release_memory()

    item_texts = (
        Lookup(items.select(*KEY, "item"), KEY).join(texts).select("item", "text")
    )
    return checkpoint(
        item_texts.mapInArrow(
            hash_batches, "item long, shingles array<long>"
        ).dropDuplicates(["item"])
    )


def decode_shingle_sets(shingles: pa.ListArray | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow column of shingle sets to a list of NumPy arrays."""
    return list(shingles.to_numpy(zero_copy_only=False))


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets by multiplying their incidence matrices.

    If ``right`` is omitted or empty, the left sets are compared with each other and the diagonal should be ignored.
    """
    sets = [*left, *(right or [])]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = shingles[order[1:]] == shingles[order[:-1]]
    # A shingle that occurs in only one set is in no intersection, so it needs no matrix column.
    is_shared = np.append(False, is_duplicate) | np.append(is_duplicate, False)
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(np.append(True, ~is_duplicate)[is_shared]) - 1

    right_rows = slice(len(left) if right else 0, None)
    counts = np.zeros((len(left), len(sets[right_rows])), np.int64)
    chunk_size = max(_CELLS_PER_PRODUCT // len(sets), 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[right_rows].T).astype(np.int64)
    return counts


def prefix_filter_nodes(
    sets: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (``node``, ``item``) rows such that any two items meeting the similarity threshold share a node.

    This is a prefix filter (Xiao et al., 2008). With shingles sorted by ascending frequency, two sets with overlap
    ``o`` must have their first common shingle before the last ``o - 1`` of either. At a threshold of 0.8, the prefix is
    a fifth of a set, and a ninth of the smaller one. Pages that only have boilerplate in common therefore share no
    node, because boilerplate shingles sort last.
    """
    sets = checkpoint(
        Lookup(checkpoint(items.select("item").distinct()), ["item"]).join(sets)
    )
    shingles = sets.select(
        "item",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("node"),
    )
    shared_shingles = checkpoint(
        shingles.groupBy("node")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "node"))).node.alias(
        "shared"
    )
    sorted_sets = (
        Lookup(shared_shingles, ["node"])
        .join(shingles, "item")
        .groupBy("item", "size")
        .agg(by_frequency)
    )

    def prefix_length(min_overlap_ratio: Fraction) -> Column:
        """Return the number of shared shingles in the prefix. Shingles unique to the set sort before all of them."""
        numerator, denominator = min_overlap_ratio.as_integer_ratio()
        min_overlap = integer_divide(
            F.col("size") * numerator + denominator - 1, denominator
        )
        return F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")

    prefix = F.posexplode(F.slice("shared", 1, prefix_length(threshold))).alias(
        "place", "node"
    )
    index_prefix_length = prefix_length(2 * threshold / (1 + threshold)).alias(
        "as_smaller"
    )
    postings = checkpoint(sorted_sets.select("item", index_prefix_length, prefix))
    has_pairs = F.bool_or(F.col("place") < F.col("as_smaller")) & (F.count("*") > 1)
    nodes = checkpoint(
        postings.groupBy("node")
        .agg(has_pairs.alias("is_useful"))
        .filter("is_useful")
        .select("node")
    )
    return Lookup(nodes, ["node"]).join(postings.select("node", "item"), "item")
