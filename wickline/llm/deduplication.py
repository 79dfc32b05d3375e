"""Near-duplicate removal using SuperMinHash, LSH banding, exact verification and union-find.

Only the connected components (groups) are needed, not every edge, so pairs already in the same group are skipped.
This keeps the cost linear for large clusters of near-duplicates:

1. Texts with identical shingle sets collapse into one item. Items whose signatures match in a band share a bucket.
2. Items closely connected through buckets are assigned to size-bounded blocks. Each task verifies its block's pairs on
   the full sets and merges them with union-find. When a cluster spans several blocks, representatives (delegates) from
   each block are merged in further rounds.
3. Most buckets now fall within one group and are resolved. In the rest, different groups are compared block by block.
   Oversized buckets are first split by prefix filtering on their items' rarest shingles, which loses no matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm import superminhash
from wickline.llm.blocks import (
    BLOCK_ITEMS,
    block_pairs,
    compare_blocks,
    assign_blocks,
    assign_home_groups,
)
from wickline.llm.components import component_roots
from wickline.llm.overlaps import (
    decode_shingle_sets,
    overlap_counts,
    prefix_filter_nodes,
    build_shingle_sets,
)
from wickline.llm.rows import (
    KEY,
    keep_first_rows,
    with_document_key,
    with_group_aggregates,
)
from wickline.llm.workers import prepare_workers, release_memory
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint

_MERGE_SCHEMA = "item long, root long, new_root long, is_delegate boolean"

# A group gets a delegate if it has at least two items and makes up at least this fraction of its block.
_DELEGATION_FRACTION = 1 / 8


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. Two texts match if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    A signature has ``bands * rows`` slots. With the defaults, the false negative rate is about three in a million for
    a pair exactly at the threshold, and below one in a hundred million for a pair at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold must be from 1 to 100 percent, and all sizes must be positive."
            )

    def shingles(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield the set of hashed word shingles for each text."""
        return superminhash.hash_word_shingles(texts, self.shingle_words)


def find_duplicate_groups(
    docs: DataFrame, banding: LshConfig = LshConfig(), block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, and whether it ``is_first`` in its group.

    A group is a connected component of matching texts, identified by its smallest ``doc_id``. Every match is verified
    on the full shingle sets, so there are no false positives.

    A null or blank text has no shingles and forms its own group. A text shorter than one shingle matches only exact
    duplicates. Rows that share an id are distinguished by their text, and duplicate rows get the same result. Null ids
    sort last. Other columns are ignored. Empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = with_document_key(docs).drop("row")
    signature_schema = StructType.fromDDL(
        "content binary, size long, buckets array<long>"
    )
    signatures = checkpoint(
        texts.mapInArrow(
            partial(_sign, banding),
            StructType([*texts.drop("text").schema, *signature_schema]),
        )
    )

    sort_key = F.struct(F.isnull("doc_id").alias("unnumbered"), *KEY, "doc_id")
    by_content = signatures.filter("size > 0").groupBy("content", "size", "buckets")
    by_content = by_content.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    # Hashing a single long is a bijection, so item ids are pseudo-random but still unique.
    items = checkpoint(
        by_content.withColumn("item", F.xxhash64(F.monotonically_increasing_id()))
    )

    grouped = items.drop("buckets").join(
        _find_group_roots(items, texts, banding, block_items), "item", "left"
    )
    grouped = checkpoint(
        grouped.filter("copies > 1 OR root IS NOT NULL").withColumn(
            "root", F.coalesce("root", "item")
        )
    )
    canonical_docs = with_group_aggregates(
        grouped, "root", F.min("first").alias("leader")
    ).select("content", "leader")

    canonical_key = F.coalesce("leader", sort_key)
    return (
        Lookup(checkpoint(canonical_docs), ["content"])
        .join(signatures, "_id", "left")
        .select(
            *KEY,
            "doc_id",
            F.col("size").alias("n_shingles"),
            canonical_key.doc_id.alias("component_id"),
            (canonical_key == sort_key).alias("is_first"),
        )
    )


def drop_duplicates(docs: DataFrame, banding: LshConfig = LshConfig()) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each group found by :func:`find_duplicate_groups`.

    If several rows share that id and text, only one is kept. All rows whose text has no words are kept.
    """
    return keep_first_rows(
        docs, find_duplicate_groups(docs, banding).filter("n_shingles > 0")
    )


def _sign(
    banding: LshConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_sets = list(banding.shingles(batch["text"]))
        signatures = superminhash.compute_signatures(
            shingle_sets, banding.bands * banding.rows, banding.seed
        )
        buckets = superminhash.compute_band_hashes(signatures, banding.bands)
        new_columns = {
            "content": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "buckets": pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), banding.bands
            ).cast(pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != "text"}
            | new_columns
        )
    release_memory()


def _find_group_roots(
    items: DataFrame, texts: DataFrame, banding: LshConfig, block_items: int
) -> DataFrame:
    """Return each ``item`` that shares a bucket with another, along with the ``root`` item of its group."""
    item_buckets = items.select(F.explode("buckets").alias("node"), "item")
    shared_buckets = checkpoint(
        item_buckets.groupBy("node").count().filter("count > 1").select("node")
    )
    nodes = checkpoint(Lookup(shared_buckets, ["node"]).join(item_buckets, "item"))
    members = assign_blocks(
        assign_home_groups(nodes, items.select("item", "size", "first.*")), block_items
    )
    shingle_sets = build_shingle_sets(members, texts, banding.shingles)

    def find_merges(blocks: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
        block_sets = blocks.select("item", "root", "block").join(shingle_sets, "item")
        return checkpoint(
            compare_blocks(
                block_sets,
                pairs,
                partial(_merge_verified_pairs, percent=banding.percent),
                _MERGE_SCHEMA,
            )
        )

    grouped = _merge_within_home_groups(
        members.withColumn("root", F.col("item")), find_merges, block_items
    )
    unresolved = _unresolved_candidate_nodes(
        grouped, shingle_sets, Fraction(banding.percent, 100), block_items
    )
    if not unresolved.isEmpty():
        candidates = _assign_blocks_by_side(
            assign_home_groups(unresolved, grouped.select("item", "size", "root")),
            block_items,
        )
        edges = find_merges(candidates, block_pairs(candidates, "side")).select(
            "root", "new_root"
        )
        grouped = _apply_merges(
            grouped, component_roots(edges).toDF("root", "new_root")
        )
    return grouped.select("item", "root")


def _apply_merges(grouped: DataFrame, merges: DataFrame) -> DataFrame:
    merged = grouped.join(merges.select("root", "new_root"), "root", "left")
    return merged.withColumn("root", F.coalesce("new_root", "root")).drop("new_root")


def _merge_within_home_groups(
    members: DataFrame, find_merges: Callable[[DataFrame], DataFrame], block_items: int
) -> DataFrame:
    """Update each member's ``root`` from the matches within its home group. The delegate count halves each round."""
    grouped = members.select("item", "size", "root", "block", "nodes")
    while True:
        merges = find_merges(members)
        grouped = _apply_merges(grouped, merges)
        delegates = (
            members.filter("parts > 1")
            .drop("root")
            .join(merges.filter("is_delegate"), "item")
        )
        delegates = checkpoint(
            delegates.select("item", "size", "home", F.col("new_root").alias("root"))
        )
        if delegates.isEmpty():
            return checkpoint(grouped)
        members = assign_blocks(delegates, block_items)


def _unresolved_candidate_nodes(
    grouped: DataFrame, shingle_sets: DataFrame, threshold: Fraction, block_items: int
) -> DataFrame:
    """Return ``node`` and ``item`` rows covering every candidate pair that could still merge two groups."""

    def filter_unresolved(memberships: DataFrame) -> DataFrame:
        is_unresolved = (F.min("root") < F.max("root")) & (
            F.min("block") < F.max("block")
        )
        nodes = memberships.groupBy("node").agg(
            is_unresolved.alias("is_open"),
            (F.count("*") > block_items).alias("is_crowded"),
        )
        return checkpoint(
            Lookup(checkpoint(nodes.filter("is_open")), ["node"]).join(
                memberships, "item"
            )
        )

    buckets = filter_unresolved(
        grouped.select("item", "root", "block", F.explode("nodes").alias("node"))
    )
    small_buckets = buckets.filter("NOT is_crowded").select("node", "item")
    large_buckets = buckets.filter("is_crowded")
    if large_buckets.isEmpty():
        return small_buckets
    prefix_nodes = prefix_filter_nodes(shingle_sets, large_buckets, threshold)
    return small_buckets.union(
        filter_unresolved(
            checkpoint(prefix_nodes.join(grouped.drop("nodes"), "item"))
        ).select("node", "item")
    )


def _assign_blocks_by_side(members: DataFrame, block_items: int) -> DataFrame:
    """Assign items to blocks. Each large group becomes a ``side`` whose own blocks are not paired with each other."""
    with_counts = with_group_aggregates(
        checkpoint(members), "root", F.count("*").alias("in_group")
    )
    side = F.when(2 * F.col("in_group") > block_items, F.xxhash64("root"))
    return assign_blocks(
        with_counts.withColumns({"side": side, "home": F.coalesce(side, "home")}),
        block_items,
    )


def _merge_verified_pairs(
    own: pa.RecordBatch, other: pa.RecordBatch | None, percent: int
) -> pa.RecordBatch:
    """Return the matching items within one block or between two, each with the ``new_root`` of its merged group.

    A large group's delegate is its highest-degree item, which is the most likely to match the cluster in other blocks.
    """
    left = decode_shingle_sets(own["shingles"])
    right = other and decode_shingle_sets(other["shingles"])
    overlaps = overlap_counts(left, right)
    union_sizes = (
        np.add.outer([len(s) for s in left], [len(s) for s in right or left]) - overlaps
    )
    is_match = 100 * overlaps >= percent * union_sizes
    first, second = np.nonzero(is_match if right else np.triu(is_match, 1))
    items = pa.concat_batches(
        [block.select(["item", "root"]) for block in (own, other) if block]
    )
    second += len(items) - overlaps.shape[1]

    roots, root_indices = np.unique(items["root"].to_numpy(), return_inverse=True)
    groups = union_find(len(roots), root_indices[first], root_indices[second])[
        root_indices
    ]
    degrees = np.bincount(np.concatenate([first, second]), minlength=len(items))
    is_delegate = np.zeros(len(items), bool)
    for group in np.flatnonzero(
        np.bincount(groups) >= max(_DELEGATION_FRACTION * len(items), 2)
    ):
        is_delegate[np.where(groups == group, degrees, 0).argmax()] = True
    columns = {
        "item": items["item"],
        "root": items["root"],
        "new_root": roots[groups],
        "is_delegate": is_delegate,
    }
    return pa.record_batch(columns).filter(degrees > 0)


def union_find(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Union each ``(first[i], second[i])`` pair and return the smallest member of each element's set.

    Unions are vectorised: each round attaches every root to its smallest lower neighbour, then compresses all paths.
    """
    parents = np.arange(size)
    while len(first):
        np.minimum.at(parents, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        first, second = parents[first], parents[second]
        first, second = first[first != second], second[first != second]
    return parents
