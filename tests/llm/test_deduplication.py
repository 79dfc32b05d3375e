import random
import re
import string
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
from tests.llm.test_similarity import apply_random_edits, make_template_pages
from wickline.llm import deduplication, queries, superminhash
from wickline.llm.blocks import block_pairs
from wickline.llm.deduplication import (
    LshConfig,
    drop_duplicates,
    find_duplicate_groups,
    union_find,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(rows, width=4):
    """Return (doc_id, n_shingles, component_id) for each row, using all-pairs Jaccard similarity."""
    doc_words = [
        re.findall(r"[^\x20\x09-\x0D]+", (content or "").translate(ASCII_LOWER))
        for _, content in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature by permuting all slots for every element, without early termination."""
    signature = [2**64 - 1] * num_slots
    for element in elements.tolist():
        permutation = list(range(num_slots))
        states = np.array(
            [
                (element + (rank + 1) * superminhash._STEP) % 2**64
                for rank in permutation
            ],
            np.uint64,
        )
        for rank, random_bits in enumerate(superminhash._mix_bits(states).tolist()):
            swap_index = rank + (random_bits % 2**32 * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | random_bits >> 16
            )
    return signature


def test_early_termination_does_not_change_signatures():
    hash_sets = [random_hashes(size, size) for size in (1, 0, 2, 7, 40, 900)]
    assert superminhash.compute_signatures(hash_sets, 32).tolist() == [
        reference_signature(hashes, 32) for hashes in hash_sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hash_sets = [random_hashes(seed, 50) for seed in range(2_000)]
    left, right = (
        superminhash.compute_signatures([hashes[subset] for hashes in hash_sets], 160)
        for subset in (slice(45), slice(5, 50))
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.003)
        and estimates.var() < 0.6 * 0.8 * 0.2 / 160
    )
    assert (
        (
            superminhash.compute_band_hashes(left, 32)
            == superminhash.compute_band_hashes(right, 32)
        )
        .any(axis=1)
        .all()
    )


def test_union_find_merges_shuffled_path_into_one_component():
    path = np.array(random.Random(0).sample(range(1, 300), 299))
    assert union_find(301, path[1:], path[:-1]).tolist() == [0, *[1] * 299, 300]


@pytest.mark.parametrize("block_items", [8, 256])
def test_duplicate_groups_match_brute_force(spark, block_items):
    near_duplicates = [
        (n, apply_random_edits(prose(1, 120), n, 1 + n % 4)) for n in range(150)
    ]
    chain = [(500 - n, " ".join(prose(2, 500)[9 * n : 9 * n + 100])) for n in range(40)]
    boilerplate = [
        (600 + n, f"{text(3, 60)} {text(600 + n, 3 + n % 12)}") for n in range(60)
    ]
    # These pairs share 40 and 39 of 50 shingles: exactly at the Jaccard threshold and just below it.
    boundary_cases = [
        (700, text(4, 53)),
        (701, text(4, 43)),
        (702, text(5, 53)),
        (703, text(5, 42)),
    ]
    short_texts = [
        "Two\x0b WORDS",
        "two words",
        "two words more",
        "words two",
        "É",
        "é",
        "two\xa0words",
        "two\x1cwords",
    ]
    exact_duplicates = [(900 + n, near_duplicates[3][1]) for n in range(30)]
    rows = [
        *near_duplicates,
        *chain,
        *boilerplate,
        *boundary_cases,
        *enumerate(short_texts, 800),
        *exact_duplicates,
        *edge_case_documents(),
    ]
    groups_df = find_duplicate_groups(
        make_documents_df(spark, rows), LshConfig(shingle_words=4), block_items
    )
    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(brute_force_components(rows))


def test_large_cluster_and_template_pages_avoid_cross_block_comparisons(
    spark, monkeypatch
):
    pair_dfs = []
    monkeypatch.setattr(
        deduplication,
        "block_pairs",
        lambda *args: pair_dfs.append(block_pairs(*args)) or pair_dfs[-1],
    )
    near_duplicates = [
        (5_000 + n, apply_random_edits(prose(1, 150), n, 1)) for n in range(600)
    ]
    duplicates_df = find_duplicate_groups(
        make_documents_df(spark, near_duplicates + make_template_pages(1_000)),
        block_items=16,
    ).filter("NOT is_first")
    expected = [(doc_id, 5_000) for doc_id, _ in near_duplicates[1:]] + [
        (n, -1 - n) for n in range(0, 1_000, 10)
    ]
    assert to_multiset(duplicates_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )
    assert sum(df.filter("block <> partner").count() for df in pair_dfs) == 0


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, text(1, 80)),
        (1, text(1, 78)),
        (3, text(1, 80)),
        (None, text(1, 80)),
        *edge_case_documents(),
    ]
    assert to_multiset(drop_duplicates(make_documents_df(spark, rows))) == to_multiset(
        make_documents_df(spark, [rows[1], *edge_case_documents()[:-2]])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_sample_dataset_matches_brute_force(spark, medium):
    expected = brute_force_components(
        [(doc["doc_id"], doc["text"]) for doc in read_table(medium, "documents")]
    )
    assert to_multiset(queries.duplicate_components(spark, medium)) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )
