import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    make_embeddings_df,
    edge_case_vectors,
    read_table,
)
from tests.support import measure_row_metrics
from wickline.llm import queries
from wickline.llm.cover_tree import (
    CoverTree,
    Queries,
    lift_to_unit_sphere,
    next_level_radius,
)
from wickline.llm.negatives import MiningConfig, mine_hard_negatives


def brute_force_triplets(rows, anchor_interval, scale=256):
    """Return all triplets by scoring each anchor against every row with exact Python integer arithmetic."""
    points = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            point = (label, [math.floor(scale * x) for x in vector])
            points[vec_id] = min(point, points.get(vec_id, point))
    triplets = []
    for anchor, (label, vector) in points.items():
        if anchor % anchor_interval == 0:
            scores = {
                other: sum(map(int.__mul__, vector, point[1]))
                for other, point in points.items()
            }
            ranked = sorted(
                scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
            )
            for positive in [other for other in ranked if points[other][0] == label][
                :5
            ]:
                low, high = 50 * scores[positive], 95 * scores[positive]
                hard_negatives = [
                    other
                    for other in ranked
                    if points[other][0] != label and low <= 100 * scores[other] <= high
                ]
                triplets += [
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                    for rank, negative in enumerate(hard_negatives[:3], 1)
                ]
    return triplets


def make_clustered_vectors(count, width, noise_std, seed=0):
    """Generate vectors of varying norm, clustered around 20 random centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, width)) * rng.uniform(0.3, 1, (20, 1))
    return centres[rng.integers(0, 20, count)] + noise_std * rng.normal(
        size=(count, width)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = (256 * make_clustered_vectors(3_000, 6, 0.2)).astype(np.int64)
    tree, (unit_vectors, _) = CoverTree.build(
        points, leaf_points=8
    ), lift_to_unit_sphere(points)
    assert sorted(tree.order) == list(range(3_000)) and np.allclose(
        np.linalg.norm(unit_vectors, axis=1), 1
    )
    for node, (start, end) in enumerate(tree.children):
        covered = unit_vectors[tree.order[slice(*tree.spans[node])]]
        assert (covered @ unit_vectors[tree.centres[node]]).min() >= math.cos(
            tree.radii[node]
        ) - 1e-12
        if start < end:
            child_radius = next_level_radius(tree.radii[node])
            centres = unit_vectors[tree.centres[start:end]]
            assert (
                tree.centres[start] == tree.centres[node]
                and tree.radii[start:end].max() <= child_radius + 1e-9
            )
            assert (centres @ centres.T)[
                np.triu_indices(end - start, 1)
            ].max() < math.cos(child_radius)
            assert np.ptp(tree.spans[start:end], axis=1).sum() == len(covered)
    assert len(tree.children) > 400


def test_tree_search_is_exact_and_prunes_most_points_outside_score_range():
    points = (256 * make_clustered_vectors(8_000, 16, 0.05)).astype(np.int64)
    scores = points[:100] @ points.T
    high = scores.max(axis=1) // 2
    top_k = CoverTree.build(points).search(
        Queries(points[:100], high // 2, high), 3, lambda *_: True
    )
    expected = [
        (query, point, row[point])
        for query, row in enumerate(scores)
        for point in [
            i
            for i in np.argsort(-row, kind="stable")
            if high[query] // 2 <= row[i] <= high[query]
        ][:3]
    ]
    assert list(zip(*top_k.matches())) == expected and top_k.verified < scores.size / 5


@pytest.mark.parametrize(
    "sizes", [(), (800, 300), (400, 20)], ids=["whole", "lanes", "bands"]
)
def test_triplets_match_brute_force(spark, sizes):
    vectors = np.round(make_clustered_vectors(900, 5, 0.3), 1).tolist()
    rows = [
        (n - 20, vectors[0 if n % 3 == 0 else n], n % 4 if n % 2 else 0)
        for n in range(900)
    ]
    rare_label_rows = [(2_000, vectors[1], 77), (2_010, [1.0], 78), (2_011, [-1.0], 78)]
    zero_norm_rows = [(2_020, [], 1), (2_030, [0.0], 0)]
    rows += [
        *rare_label_rows,
        *zero_norm_rows,
        *rows[:30],
        (10, vectors[5], -1),
        *edge_case_vectors(),
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        F.col("vec_id") % 10 == 0,
        MiningConfig(),
        *sizes,
    )
    assert to_multiset(triplets_df) == to_multiset(brute_force_triplets(rows, 10))


def test_trees_are_not_shuffled_once_per_query_block(spark):
    # 60 cells and 60 query blocks. Labels are unique, so no matches add to the rows shuffled for the trees.
    embeddings_df = make_embeddings_df(
        spark, [(n, [1.0, n / 256], n) for n in range(120)]
    )
    metrics = measure_row_metrics(
        spark,
        lambda: mine_hard_negatives(
            embeddings_df, F.lit(True), cell_values=4, block_values=4
        ).count(),
    )
    assert metrics.shuffled < 60 * 60


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [
        (
            n,
            [2.0**29 + n % 7, 3.0 - n] if n % 2 else [2.0**29 * 0.75 + n % 3, 1.0 * n],
            n % 2,
        )
        for n in range(200)
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") % 7 == 0, MiningConfig(scale=1)
    )
    assert (
        to_multiset(triplets_df)
        == to_multiset(brute_force_triplets(rows, 7, scale=1))
        != {}
    )
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(make_embeddings_df(spark, rows), F.lit(True))


@pytest.mark.parametrize("rows", [[], edge_case_vectors()], ids=["empty", "odd"])
def test_empty_or_invalid_input_returns_no_triplets(spark, rows):
    assert (
        mine_hard_negatives(make_embeddings_df(spark, rows), F.lit(True)).count() == 0
    )


def test_sample_dataset_matches_brute_force(spark, medium):
    rows = [tuple(row.values()) for row in read_table(medium, "embeddings")]
    assert to_multiset(queries.hard_negatives(spark, medium)) == to_multiset(
        brute_force_triplets(rows, 50)
    )
