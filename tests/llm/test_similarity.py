import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    prose,
    read_table,
    text,
)
from wickline.llm import queries, similarity
from wickline.llm.blocks import block_pairs
from wickline.llm.components import component_roots
from wickline.llm.cores import majority_shingles, is_central
from wickline.llm.forest import LshForest
from wickline.llm.similarity import drop_near_duplicates, compute_similarity_clusters


def brute_force_classes(rows):
    """Return each row's document ID, class ID and link count, using all-pairs Jaccard similarity."""
    tokenised = [(content or "").lower().split() for _, content in rows]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenised
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    class_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], class_id, count)
        for row, class_id, count in zip(rows, class_ids, link_counts)
    ]


def apply_random_edits(words, seed, num_edits):
    rng, edited = random.Random(seed), list(words)
    for edit in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}x{edit}"
    return " ".join(edited)


@pytest.fixture(scope="module")
def corpus():
    dense_cluster = [
        (n, apply_random_edits(prose(1, 120), n, 1 + n % 3)) for n in range(150)
    ]
    chain = [(500 - n, " ".join(prose(2, 500)[9 * n : 9 * n + 100])) for n in range(40)]
    boilerplate = [(600 + n, f"{text(3, 60)} {text(600 + n, 12)}") for n in range(40)]
    # Pairs sharing 40 of 50 shingles (at the threshold) and 39 of 50 (just below it).
    boundary_docs = [
        (700, text(4, 54)),
        (701, text(4, 44)),
        (702, text(5, 54)),
        (703, text(5, 43)),
    ]
    short_docs = [
        (800, "Two  WORDS"),
        (801, "two words"),
        (802, "two words more"),
        (803, "words two"),
    ]
    duplicates = [(900 + n, dense_cluster[0][1]) for n in range(30)]
    return (
        dense_cluster
        + chain
        + boilerplate
        + boundary_docs
        + short_docs
        + duplicates
        + edge_case_documents()
    )


@pytest.mark.parametrize("block_items", [16, 512])
def test_clusters_and_link_counts_match_brute_force(spark, corpus, block_items):
    actual = compute_similarity_clusters(
        make_documents_df(spark, corpus), block_items=block_items
    ).collect()
    assert to_multiset(
        (row.doc_id, row.class_id, row.n_links) for row in actual
    ) == to_multiset(brute_force_classes(corpus))
    best_similarity = {row.doc_id: row.best_similarity for row in actual}
    assert (best_similarity[701], best_similarity[703], best_similarity[900]) == (
        0.8,
        None,
        1.0,
    )


@pytest.fixture
def paired(monkeypatch):
    """Record the block pairs that are compared."""
    pairs = []

    def spy_block_pairs(members, side):
        pairs.extend(block_pairs(members, side).collect())
        return block_pairs(members, side)

    monkeypatch.setattr(similarity, "block_pairs", spy_block_pairs)
    return pairs


def make_template_pages(count):
    """Build pages with a pairwise similarity of 0.65, plus a near-duplicate of every tenth page."""
    pages = [(n, f"{text(3, 119)} {text(10 + n, 31)}") for n in range(count)]
    return pages + [(-1 - n, f"{content} more") for n, content in pages[::10]]


def test_template_pages_are_not_compared_with_each_other(spark, paired):
    for count in (1_000, 2_000):
        paired.clear()
        linked_df = compute_similarity_clusters(
            make_documents_df(spark, make_template_pages(count)), block_items=16
        ).filter("n_links > 0")
        expected = [
            (doc_id, -1 - n, 1) for n in range(0, count, 10) for doc_id in (n, -1 - n)
        ]
        assert to_multiset(
            linked_df.select("doc_id", "class_id", "n_links")
        ) == to_multiset(expected)
        assert count / 10 <= len(paired) < count / 8


def test_dense_cluster_links_are_counted_without_cross_block_comparisons(spark, paired):
    dense_cluster = [(n, apply_random_edits(prose(1, 150), n, 1)) for n in range(600)]
    result_df = compute_similarity_clusters(
        make_documents_df(spark, dense_cluster + dense_cluster[:5]), block_items=16
    )
    assert to_multiset(result_df.select("class_id", "n_links")) == {(0, 604): 605}
    assert len(paired) > 30 and all(pair.block == pair.partner for pair in paired)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_central_sets_are_pairwise_similar(threshold):
    rng = random.Random(0)
    shingle_sets = [
        {
            *rng.sample(range(100), rng.randint(70, 100)),
            *rng.sample(range(100, 9_000), rng.randint(0, 15)),
        }
        for _ in range(400)
    ]
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets]
    centre = majority_shingles(arrays)
    central_sets = [
        shingles
        for shingles, array in zip(shingle_sets, arrays)
        if is_central(array, centre, threshold)
    ]
    assert centre.tolist() == list(range(100)) and 10 < len(central_sets) < len(
        shingle_sets
    )
    assert all(
        len(a & b) / len(a | b) >= threshold for a, b in combinations(central_sets, 2)
    )
    assert not is_central(arrays[0], centre[:0], threshold)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (2, text(1, 80)),
        (1, text(1, 78)),
        (3, text(1, 80)),
        (None, text(1, 80)),
        *edge_case_documents(),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert to_multiset(deduplicated_df) == to_multiset(
        make_documents_df(spark, [rows[1], *edge_case_documents()[:-2]])
    )


def test_search_depth_decreases_until_measured_and_expected_recall_meet_target():
    assert LshForest(recall=0.99).search_depth({8: 100}) == 8
    assert LshForest(recall=0.99).search_depth({8: 90, 7: 5, 5: 4, 2: 1}) == 5
    assert LshForest().search_depth({}) == 6 > LshForest(threshold=0.6).search_depth({})
    with pytest.raises(ValueError):
        LshForest(threshold=0.1, trees=2)


def test_long_path_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    roots_df = component_roots(
        spark.createDataFrame(
            [*zip(nodes, nodes[1:]), (100, 101), (7, 7)], "a long, b long"
        )
    )
    assert to_multiset(roots_df) == to_multiset(
        [(node, 0) for node in range(1, 60)] + [(101, 100)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_similarity_clusters(make_documents_df(spark, []), LshForest()).count()
        == 0
    )


def test_sample_report_matches_brute_force(spark, medium):
    expected = brute_force_classes(
        [(doc["doc_id"], doc["text"]) for doc in read_table(medium, "documents")]
    )
    assert to_multiset(
        queries.near_duplicate_classes(spark, medium).drop("best_similarity")
    ) == to_multiset(expected)
