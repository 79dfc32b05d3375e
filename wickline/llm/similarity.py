"""Corpus self-join on the Jaccard similarity of word shingles, and clustering of the resulting links.

1. Texts with identical shingle sets are collapsed into one weighted item.
2. The LSH forest finds candidate items that share a node, at the depth that achieves the target recall.
3. Nodes too large for one block are split by prefix filtering on their items' rarest shingles. This loses no links, and
   separates pages that share only a template.
4. Nearby items are grouped into blocks of bounded size, and blocks that share a node are paired.
5. In a group that spans several blocks, items are compared with the group's centre. Those close enough form its core.
   They are guaranteed to be linked to each other, so their links are counted without pairing their blocks.
6. Each task compares the shingle hashes of one block pair exactly. It returns each item's link count and a spanning
   forest of the links, so a large group of near duplicates never produces a row per pair.

Exact duplicates add no cost, and the cost of cores and template pages is linear in their size. Only a large group's
non-core texts, whose links are uncertain, are compared with the entire group, in tasks of bounded size.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.blocks import (
    BLOCK_ITEMS,
    block_pairs,
    compare_blocks,
    assign_blocks,
    assign_home_groups,
)
from wickline.llm.components import component_roots
from wickline.llm.cores import find_cores, count_cross_block_links
from wickline.llm.forest import LshForest, shingle_sets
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
from wickline.llm.workers import prepare_workers
from wickline.session import checkpoint


def compute_similarity_clusters(
    docs: DataFrame, forest: LshForest = LshForest(), block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return each row's ``class_id``, ``n_links``, ``best_similarity`` and whether it ``is_first`` in its cluster.

    Two rows are linked if the Jaccard similarity of their shingle sets reaches the forest's threshold. A cluster is a
    connected component, identified by its smallest ``doc_id``. ``n_links`` counts the other rows linked to a row,
    including exact duplicates. There are no false positives; a link exactly at the threshold is found with the forest's
    ``recall``. ``best_similarity`` is the row's highest computed similarity. Inferred links may have a higher one.

    Null or blank text has no shingles and no links, and text shorter than a shingle matches only identical text. Rows
    that share an id are distinguished by their text, and repeated rows count as exact duplicates. Null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = with_document_key(docs).drop("row")
    signatures = checkpoint(forest.sign(texts))
    sort_key = F.struct(F.isnull("doc_id").alias("unnumbered"), *KEY, "doc_id")
    by_content = signatures.filter("size > 0").groupBy(
        "content", "size", "paths", "probe_depth"
    )
    items = checkpoint(
        by_content.agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    items = items.withColumn("item", F.xxhash64("content"))

    # Skip sets so small that one extra shingle puts them below the threshold: they can only match exact duplicates.
    searchable = items.filter(F.col("size") / (F.col("size") + 1) >= forest.threshold)
    depth = forest.search_depth(
        dict(searchable.groupBy("probe_depth").count().collect())
    )
    node_items = with_group_aggregates(
        checkpoint(forest.nodes(searchable, depth)),
        "node",
        F.count("*").alias("visitors"),
    )
    node_items = checkpoint(node_items.filter("visitors > 1"))
    candidates = searchable.select(
        "item", "content", "size", "copies", *[f"first.{name}" for name in KEY]
    )
    candidates = checkpoint(
        candidates.join(node_items.select("item").distinct(), "item")
    )
    sets = build_shingle_sets(
        candidates, texts, partial(shingle_sets, width=forest.shingle_words)
    )

    nodes = _split_oversized_nodes(node_items, sets, forest.threshold, block_items)
    members = _assign_cores(
        assign_blocks(assign_home_groups(nodes, candidates), block_items),
        sets,
        forest.threshold,
        block_items,
    )
    computed_links = _compare_block_pairs(members, sets, forest.threshold)
    inferred_links = count_cross_block_links(members)
    all_links = checkpoint(
        computed_links.unionByName(inferred_links, allowMissingColumns=True)
    )

    link_stats = all_links.groupBy("content").agg(
        F.sum("links").alias("links"), F.max("best").alias("best")
    )
    roots = component_roots(all_links.select("content", "root")).withColumnRenamed(
        "node", "content"
    )
    matched = (
        items.select("content", "first", "copies")
        .join(link_stats, "content", "left")
        .filter("copies > 1 OR links > 0")
    )
    components = checkpoint(
        matched.join(roots, "content", "left").withColumn(
            "root", F.coalesce("root", "content")
        )
    )
    clusters = with_group_aggregates(components, "root", F.min("first").alias("leader"))

    representative = F.coalesce("leader", sort_key)
    return signatures.join(clusters, "content", "left").select(
        *KEY,
        "doc_id",
        representative.doc_id.alias("class_id"),
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        F.when(F.col("copies") > 1, 1.0)
        .otherwise(F.col("best"))
        .alias("best_similarity"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each :func:`compute_similarity_clusters` cluster.

    If several rows share that id and text, only one is kept. All texts without words are kept.
    """
    return keep_first_rows(
        docs, compute_similarity_clusters(docs, forest).filter("n_links > 0")
    )


def _split_oversized_nodes(
    node_items: DataFrame, sets: DataFrame, threshold: float, block_items: int
) -> DataFrame:
    """Return (``node``, ``item``) rows, splitting nodes larger than a block by prefix filtering on rare shingles."""
    is_oversized = F.col("visitors") > block_items
    small = node_items.filter(~is_oversized).select("node", "item")
    oversized = node_items.filter(is_oversized)
    if oversized.isEmpty():
        return small
    relaxed_threshold = Fraction(max(math.ceil(threshold * 10**6) - 1, 1), 10**6)
    return small.union(prefix_filter_nodes(sets, oversized, relaxed_threshold))


def _assign_cores(
    members: DataFrame, sets: DataFrame, threshold: float, block_items: int
) -> DataFrame:
    """Add each item's ``core``, if any. Cores get dedicated blocks, so non-core items occupy only a few blocks."""
    multi_block = members.filter("parts > 1")
    single_block = members.filter("parts = 1")
    single_block = single_block.withColumn("core", F.lit(None).cast("long"))
    if multi_block.isEmpty():
        return single_block
    with_cores = multi_block.drop("parts", "block").join(
        find_cores(multi_block, sets, threshold), "item", "left"
    )
    return single_block.unionByName(
        assign_blocks(
            with_cores.withColumn("home", F.coalesce("core", "home")), block_items
        )
    )


def _compare_block_pairs(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``links`` count, ``best`` similarity and local component ``root`` per block pair and linked item.

    Any two items are compared in at most one block pair, so the counts can be summed without double counting.
    """
    with_shingles = members.select("item", "block", "content", "copies").join(
        sets, "item"
    )
    schema = "content binary, root binary, links long, best double"
    return compare_blocks(
        with_shingles,
        block_pairs(members, "core"),
        partial(_compute_tile_links, threshold=threshold),
        schema,
    )


def _compute_tile_links(
    own: pa.RecordBatch, other: pa.RecordBatch | None, threshold: float
) -> pa.RecordBatch:
    left = decode_shingle_sets(own["shingles"])
    right = other and decode_shingle_sets(other["shingles"])
    overlaps = overlap_counts(left, right)
    similarity = overlaps / (
        np.add.outer([len(s) for s in left], [len(s) for s in right or left]) - overlaps
    )
    if right:
        zero_blocks = [np.zeros((len(side), len(side))) for side in (left, right)]
        similarity = np.block(
            [[zero_blocks[0], similarity], [similarity.T, zero_blocks[1]]]
        )
    adjacency = similarity >= threshold
    np.fill_diagonal(adjacency, False)
    tile = pa.concat_batches(
        [block.select(["content", "copies"]) for block in (own, other) if block]
    )
    columns = {
        "content": tile["content"],
        "root": tile["content"].take(_find_component_roots(adjacency)),
        "links": adjacency @ tile["copies"].to_numpy(),
        "best": similarity.max(axis=1, where=adjacency, initial=0),
    }
    return pa.record_batch(columns).filter(adjacency.any(axis=1))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each vertex's component, by breadth-first search of a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
