"""Blocking for pairwise comparison, with bounded task sizes and without materializing a row per item pair.

A *node* is a blocking key that marks its items as candidates: a bucket, a signature prefix or a rare shingle. Items
closely connected through nodes get the same *home* group, each group is split into *blocks*, and blocks that share a
node are paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.rows import with_group_aggregates
from wickline.llm.workers import release_memory
from wickline.session import checkpoint, get_shuffle_partitions

BLOCK_ITEMS = 256

# A long text uses one block slot per this many shingles, capped at a quarter of the block.
_SHINGLES_PER_SLOT = 512


def assign_home_groups(nodes_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the items that share a node, each with its ``nodes`` and a single ``home`` group.

    An item's home is the minimum item within two hops through shared nodes, so a tight cluster of near-duplicates gets
    the same home. ``nodes_df`` should already be materialized.
    """
    node_stats_df = with_group_aggregates(
        nodes_df, "node", F.min("item").alias("home"), F.count("*").alias("items")
    )
    agg_exprs = [F.min("home").alias("home"), F.collect_set("node").alias("nodes")]
    one_hop_df = node_stats_df.filter("items > 1").groupBy("item").agg(*agg_exprs)
    item_nodes_df = checkpoint(one_hop_df).select(
        "item", F.explode("nodes").alias("node"), F.col("home").alias("near")
    )
    homes_df = (
        with_group_aggregates(item_nodes_df, "node", F.min("near").alias("home"))
        .groupBy("item")
        .agg(*agg_exprs)
    )
    return items_df.join(homes_df, "item")


def assign_blocks(items_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each item a ``block``, weighting it by ``size``. Large home groups are hash-partitioned into ``parts``."""
    slots = F.least(
        F.ceil(F.col("size") / _SHINGLES_PER_SLOT), F.lit(max(block_size // 4, 1))
    )
    num_parts = F.ceil(F.sum(slots) / block_size).alias("parts")
    block_id = F.xxhash64("home", F.pmod("item", "parts"))
    return checkpoint(
        with_group_aggregates(checkpoint(items_df), "home", num_parts).withColumn(
            "block", block_id
        )
    )


def block_pairs(members_df: DataFrame, group_col: str) -> DataFrame:
    """Pair each block with itself and with every block that shares a node with it, ordered as ``block <= partner``.

    Blocks whose items have the same value in ``group_col`` do not need to be compared. They are treated as one group
    at each node, so pairs between them are never generated.
    """
    group_key = F.coalesce(group_col, "block").alias("party")
    block_nodes_df = members_df.select(
        "block", group_key, F.explode("nodes").alias("node")
    ).distinct()
    node_groups_df = block_nodes_df.select(
        "node", F.col("party").alias("other")
    ).distinct()
    candidates_df = (
        block_nodes_df.join(node_groups_df, "node")
        .filter("party <> other")
        .select("block", "other")
        .distinct()
    )
    cross_group_df = candidates_df.join(
        members_df.select(group_key, "block").distinct().toDF("other", "partner"),
        "other",
    )
    pairs_df = cross_group_df.select(
        F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        pairs_df.union(members_df.select("block", "block"))
        .toDF("block", "partner")
        .distinct()
    )


def compare_blocks(
    members_df: DataFrame,
    pairs_df: DataFrame | None,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch | None], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with the members of both blocks of each pair, sorted by ``item``.

    The second argument is None when a block is paired with itself. If ``pairs_df`` is None, every block is compared
    only with itself. Each block is shuffled as a single row.
    """
    member = F.struct(
        "item", *[name for name in members_df.columns if name not in ("item", "block")]
    )
    num_partitions = get_shuffle_partitions(members_df.sparkSession)
    blocks_df = (
        members_df.repartition(num_partitions, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(member)).alias("own"))
    )
    comparisons_df = blocks_df.select("own", F.slice("own", 1, 0).alias("other"))
    if pairs_df is not None:
        blocks_df = checkpoint(blocks_df)
        pairs_df = checkpoint(pairs_df)
        self_pairs_df = blocks_df.join(
            pairs_df.filter("block = partner"), "block"
        ).select("own", F.slice("own", 1, 0).alias("other"))
        cross_pairs_df = pairs_df.filter("block <> partner").join(
            blocks_df.hint("merge"), "block"
        )
        cross_pairs_df = cross_pairs_df.join(
            blocks_df.toDF("partner", "other").hint("merge"), "partner"
        )
        comparisons_df = self_pairs_df.union(
            cross_pairs_df.repartition(num_partitions, "block", "partner").select(
                "own", "other"
            )
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                (pa.RecordBatch.from_struct_array(block.values) for block in side)
                for side in batch.columns
            )
            yield pa.concat_batches(
                [compare(left, right or None) for left, right in zip(*sides)]
            )
        release_memory()

    return comparisons_df.mapInArrow(compare_partition, schema)
