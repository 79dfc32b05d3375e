"""Linear-time detection of a near-duplicate cluster's core: the texts that are guaranteed to be pairwise similar.

Take any set of ``c`` shingles as a centre. Two sets that are missing ``m1`` and ``m2`` of them, and have ``e1`` and
``e2`` extra shingles, have an intersection of at least ``c - m1 - m2`` and a union of at most ``c + e1 + e2``. So their
Jaccard similarity is at least ``t`` if each satisfies ``m + t * e <= (1 - t) * c / 2``. A poor centre shrinks the core
but never causes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.overlaps import decode_shingle_sets
from wickline.llm.rows import with_group_aggregates
from wickline.session import checkpoint

# Exclude sets exactly on the bound, so that rounding errors cannot cause false positives.
_MARGIN = 1e-6


def majority_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles in over half of the sets. For edited copies this recovers the original, even if missing."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def is_central(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to the centre to guarantee similarity to every other such set."""
    intersection_size = np.count_nonzero(np.isin(shingles, centre, assume_unique=True))
    deviation = (
        len(centre)
        - intersection_size
        + threshold * (len(shingles) - intersection_size)
    )
    return bool(2 * deviation + _MARGIN < (1 - threshold) * len(centre))


def find_cores(
    members_df: DataFrame, shingles_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each central ``item`` of every ``home`` group with its ``core`` id.

    Groups must already be split into bounded blocks. The centre is computed from one block per group, and every block
    then checks its own shingle sets against it.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "home": block["home"][:1],
                "centre": [
                    majority_shingles(decode_shingle_sets(block["shingles"])).tobytes()
                ],
            }
        )

    def filter_central_items(block: pa.Table, centre_table: pa.Table) -> pa.Table:
        centre = np.frombuffer(centre_table["centre"][0].as_py(), np.int64)
        central_mask = [
            is_central(shingles, centre, threshold)
            for shingles in decode_shingle_sets(block["shingles"])
        ]
        return block.select(["item", "home"]).filter(central_mask)

    blocks_df = members_df.select("home", "block").distinct()
    member_shingles_df = checkpoint(
        members_df.select("item", "home", "block").join(shingles_df, "item")
    )
    sample_df = member_shingles_df.join(
        blocks_df.groupBy("home").agg(F.min("block").alias("block")), ["home", "block"]
    )
    centres_df = checkpoint(
        sample_df.groupBy("home").applyInArrow(
            compute_centre, "home long, centre binary"
        )
    )
    block_centres_df = blocks_df.join(centres_df, "home").select(
        F.col("block").alias("addressee"), "centre"
    )
    cogrouped = member_shingles_df.groupBy("block").cogroup(
        block_centres_df.groupBy("addressee")
    )
    return cogrouped.applyInArrow(filter_central_items, "item long, home long").select(
        "item", F.xxhash64("home").alias("core")
    )


def count_cross_block_links(members_df: DataFrame) -> DataFrame:
    """For each ``content`` in a core, count its ``links`` to rows in the core's other blocks and add the ``root``."""
    core_members_df = members_df.filter(F.col("core").isNotNull())
    block_stats_df = core_members_df.groupBy("core", "block").agg(
        F.sum("copies").alias("in_block"), F.min("content").alias("least")
    )
    agg_exprs = [F.sum("in_block").alias("in_core"), F.min("least").alias("root")]
    counts_df = core_members_df.join(
        with_group_aggregates(checkpoint(block_stats_df), "core", *agg_exprs), "block"
    )
    return counts_df.select(
        "content", "root", (F.col("in_core") - F.col("in_block")).alias("links")
    )
