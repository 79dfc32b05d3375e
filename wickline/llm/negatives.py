"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

The top-scoring rows of another label are often mislabelled positives, and low-scoring rows give no training signal.
Negatives are therefore selected from a score range defined as a percentage of each positive's score.

Rows are sorted by label and partitioned into cells of bounded size. One cover tree is built per cell and checkpointed
to shared storage. A search joins query blocks to candidate cells, tasks search each cell's tree with each block, and
Spark merges the per-cell top-k results. All rows are indexed and all scores are integers, so the result is exact.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import integer_divide
from wickline.llm.cover_tree import CoverTree, Queries
from wickline.llm.vectors import to_matrix, is_valid_vector, pad_vector, quantise_vector
from wickline.llm.workers import prepare_workers
from wickline.operators.ranking import top_n
from wickline.operators.scans import running, with_window_aggregates, with_sorted_slices
from wickline.session import checkpoint, get_shuffle_partitions

# Target number of vector components per cell and per query block.
CELL_VALUES = 1 << 20
BLOCK_VALUES = 1 << 17

# A task buffers one band (group of query blocks) in memory while streaming through its cells.
_BLOCKS_PER_BAND = 32

_TASKS_PER_PARTITION = 4
_MAX_SCORE = 2**62
_QUERY_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
_CELL_SCHEMA = "cell long, first long, last long, tree binary"
_MATCH_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Components are multiplied by ``scale`` and floored; ``positives`` is the limit per anchor.

    Each positive gets at most ``negatives`` negatives, scoring from ``low_percent`` to ``high_percent`` of its score.
    """

    scale: float = 256
    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "Both counts must be positive, and the window must lie between 0 and 100 percent."
            )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    cell_values: int = CELL_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``df`` needs an integer ``vec_id`` and ``label``, and an ``embedding``. A score is the inner product of quantised
    vectors. Matches are ranked by descending score, then ascending id. An anchor's positives are the top-ranked other
    rows with the same label. A positive that scores below zero has an empty score range, which yields no triplets.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short vectors are zero-padded.
    Rows are deduplicated by id, keeping the minimum by label and vector. Other columns are ignored, and empty input
    returns an empty result. Raises ``ValueError`` if vector norms are large enough for scores to overflow 64 bits.
    """
    prepare_workers(df.sparkSession)
    points = _quantise_points(df, is_anchor, config.scale)
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    count, n_anchors, width, max_squared_norm = points.agg(
        F.count("*"),
        F.count_if("is_anchor"),
        F.greatest(F.max(F.size("vector")), F.lit(1)),
        F.max(squared_norm),
    ).first()
    if count and max_squared_norm >= _MAX_SCORE:
        raise ValueError("Scores would not fit 64 bits. Choose a smaller scale.")
    points = points.withColumn("vector", pad_vector("vector", width))
    index = _CellIndex.build(
        points,
        count,
        width,
        max(cell_values // width, 1),
        max(block_values // width, 1),
    )

    anchors = points.filter("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), "label", "vector"
    )
    query_defaults = {
        "positive_id": 0,
        "positive_score": 0,
        "low": -_MAX_SCORE,
        "high": _MAX_SCORE,
    }
    queries = anchors.withColumns(
        {name: F.lit(value).cast("long") for name, value in query_defaults.items()}
    )
    positives = index.search(
        queries, n_anchors, config.positives, same_label=True
    ).select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )

    score = F.col("positive_score")
    score_bounds = {
        "low": -_percent_of(-score, config.low_percent),
        "high": _percent_of(score, config.high_percent),
    }
    queries = checkpoint(
        positives.withColumns(score_bounds)
        .filter("low <= high")
        .join(anchors, "anchor_id")
    )
    return index.search(
        queries, queries.count(), config.negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        F.col("position").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _quantise_points(df: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    valid_rows = df.filter(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector("embedding")
    )
    point = F.struct(
        F.col("label").cast("long").alias("label"),
        quantise_vector("embedding", scale).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    points = valid_rows.select(F.col("vec_id").cast("long"), point.alias("point"))
    return checkpoint(
        points.groupBy("vec_id")
        .agg(F.min("point").alias("point"))
        .select("vec_id", "point.*")
    )


def _percent_of(value: Column, percent: int) -> Column:
    """Return ``floor(value * percent / 100)`` without overflowing the intermediate product."""
    remainder = F.pmod(value, F.lit(100))
    return integer_divide(value - remainder, 100) * percent + integer_divide(
        remainder * percent, 100
    )


@dataclass(frozen=True)
class _CellIndex:
    """Vector index with one row per cell, holding its label range and its pickled ids, labels and cover tree."""

    cells: DataFrame
    n_cells: int
    width: int
    block_queries: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        count: int,
        width: int,
        cell_size: int,
        block_queries: int,
    ) -> _CellIndex:
        """Build the index, assigning cells by row number over label and id to split up skewed labels or vectors."""

        def build_tree(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("vec_id")
            ids = cell["vec_id"].to_numpy()
            labels = cell["label"].to_numpy()
            pickled_cell = pickle.dumps(
                (ids, labels, CoverTree.build(to_matrix(cell["vector"], width)))
            )
            label_range = {"first": [labels.min()], "last": [labels.max()]}
            return pa.table(
                {"cell": cell["cell"][:1], **label_range, "tree": [pickled_cell]}
            )

        order = ["label", "vec_id"]
        n_cells = max(math.ceil(count / cell_size), 1)
        numbered = with_window_aggregates(
            with_sorted_slices(points, order),
            [],
            order,
            "slice",
            number=running(F.sum, F.lit(1)),
        )
        assigned = numbered.withColumn(
            "cell",
            integer_divide(F.col("number") - 1, max(math.ceil(count / n_cells), 1)),
        )
        cells = assigned.repartition(n_cells, "cell").groupBy("cell")
        return cls(
            checkpoint(cells.applyInArrow(build_tree, _CELL_SCHEMA)),
            n_cells,
            width,
            block_queries,
        )

    def search(
        self, queries: DataFrame, n_queries: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return each query's top ``k`` matches scoring between its ``low`` and ``high``, ranked in ``position``.

        With ``same_label``, match rows with the query's label, excluding the anchor. Otherwise match any other label.
        """
        n_blocks = max(math.ceil(n_queries / self.block_queries), 1)
        block_id = F.pmod(F.xxhash64(*_QUERY_COLUMNS), F.lit(n_blocks)).alias("block")
        query = F.struct(*_QUERY_COLUMNS, "label", "vector", "low", "high")
        blocks = queries.groupBy(block_id).agg(F.collect_list(query).alias("queries"))

        max_tasks = _TASKS_PER_PARTITION * get_shuffle_partitions(queries.sparkSession)
        n_bands, n_lanes = _tile_grid_shape(n_blocks, self.n_cells, max_tasks)
        n_tasks = min(n_bands * n_lanes, max_tasks)
        tile_keys = ["band", "lane"]
        tiled_blocks = blocks.withColumn("band", F.col("block") % n_bands)
        tiled_blocks = tiled_blocks.withColumn(
            "lane", _explode_range(n_lanes)
        ).repartition(n_tasks, *tile_keys)
        tiled_cells = self.cells.withColumn("lane", F.col("cell") % n_lanes)
        tiled_cells = tiled_cells.withColumn(
            "band", _explode_range(n_bands)
        ).repartition(n_tasks, *tile_keys)
        tiles = tiled_cells.join(tiled_blocks.hint("merge"), tile_keys)
        if same_label:
            queries_in_range = F.filter(
                "queries", lambda q: q.label.between(F.col("first"), F.col("last"))
            )
            tiles = tiles.withColumn("queries", queries_in_range).filter(
                F.size("queries") > 0
            )

        search_partition = partial(
            _search_tiles, width=self.width, k=k, same_label=same_label
        )
        top_k_per_cell = tiles.select("tree", "queries").mapInArrow(
            search_partition, _MATCH_SCHEMA
        )
        return top_n(top_k_per_cell, _QUERY_COLUMNS, [F.desc("score"), "vec_id"], k)


def _tile_grid_shape(n_blocks: int, n_cells: int, n_tasks: int) -> tuple[int, int]:
    """Return the number of bands (groups of query blocks) and lanes (groups of cells). Each band-lane pair is a tile.

    Every tree is shuffled once per band, and the trees are larger than the queries. Use the fewest bands that memory
    allows, unless there are too few cells to give every task a tile.
    """
    n_bands = max(
        math.ceil(n_blocks / _BLOCKS_PER_BAND),
        min(n_blocks, math.ceil(n_tasks / n_cells)),
    )
    return n_bands, min(n_cells, math.ceil(n_tasks / n_bands))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _search_tiles(
    tiles: Iterator[pa.RecordBatch], width: int, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        for pickled_cell, block in zip(batch["tree"], batch["queries"]):
            queries = pa.RecordBatch.from_struct_array(block.values)
            yield _search_cell(
                *pickle.loads(pickled_cell.as_buffer()), queries, width, k, same_label
            )


def _search_cell(
    ids: np.ndarray,
    labels: np.ndarray,
    tree: CoverTree,
    block: pa.RecordBatch,
    width: int,
    k: int,
    same_label: bool,
) -> pa.RecordBatch:
    anchor_ids, query_labels, low, high = (
        block[name].to_numpy() for name in ("anchor_id", "label", "low", "high")
    )

    def is_eligible(query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        labels_match = query_labels[query_idx, None] == labels[point_idx]
        return (
            labels_match & (anchor_ids[query_idx, None] != ids[point_idx])
            if same_label
            else ~labels_match
        )

    query_idx, point_idx, scores = tree.search(
        Queries(to_matrix(block["vector"], width), low, high), k, is_eligible
    ).matches()
    query_columns = {name: block[name].take(query_idx) for name in _QUERY_COLUMNS}
    return pa.record_batch(query_columns | {"vec_id": ids[point_idx], "score": scores})
