import random
import re
from collections import Counter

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
from wickline.llm import queries
from wickline.llm.label_model import fit_label_model
from wickline.llm.quality import assess_quality, drop_low_quality

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD = r"[^\x20\x09-\x0D]+"


def brute_force_statistics(doc_id, content):
    words = re.findall(WORD, content or "")
    lines = [line for line in (content or "").split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", content or "")), len(
        words
    ) < 10 or 5 * repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def reference_posteriors(votes):
    """Compute per-row posteriors by expectation-maximisation in probability space, with a prior pseudo-count of 10."""
    positive, negative = votes == 1, votes == -1
    p_good = p_bad = np.zeros(len(votes))
    for _ in range(2_000):
        class_prior = (p_good.sum() + 8) / (p_good.sum() + p_bad.sum() + 10)
        sensitivity = (p_good @ positive + 9.7) / (p_good @ (votes != 0) + 10)
        specificity = (p_bad @ negative + 4) / (p_bad @ (votes != 0) + 10)
        joint_good = class_prior * (
            sensitivity**positive * (1 - sensitivity) ** negative
        ).prod(axis=1)
        joint_bad = (1 - class_prior) * (
            specificity**negative * (1 - specificity) ** positive
        ).prod(axis=1)
        p_good = joint_good / (joint_good + joint_bad)
        p_bad = joint_bad / (joint_good + joint_bad)
    return p_good


def make_sentences(seed, count):
    return "\n".join(f"{text(seed * 100 + n, 9).capitalize()}." for n in range(count))


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a ",
        "b\n",
        "\n",
        "\x0b",
        "\r\n",
        "\u00a0",
        "#|",
        "\U0001f600 ",
    ]
    rows = (
        [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]
        + [(300, "x " * 50_000)]
        + edge_case_documents()
    )
    result_df = assess_quality(make_documents_df(spark, rows))
    assert to_multiset(result_df.select(COLUMNS)) == to_multiset(
        brute_force_statistics(*row) for row in rows
    )
    assert result_df.filter(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    good_rows = [(n, make_sentences(n, 12)) for n in range(80)] + [
        (80, make_sentences(80, 2))
    ]
    bad_rows = [
        (100 + n, (" | ", "!! ", "### ")[n % 3].join(prose(n, 80)).upper())
        for n in range(12)
    ]
    assert to_multiset(
        drop_low_quality(make_documents_df(spark, good_rows + bad_rows + [(200, None)]))
    ) == to_multiset(make_documents_df(spark, good_rows))


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.55}
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=10_000)
    votes = [
        [rng.choices([y, -y, 0], [p, 1 - p, 0.3])[0] for p in accuracies.values()]
        for y in true_labels
    ]
    model = fit_label_model(spark.createDataFrame(votes, list(accuracies)))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for name, accuracy in accuracies.items():
        assert model.accuracies[name] == pytest.approx((accuracy, accuracy), abs=0.04)


def test_verdicts_match_per_row_reference_fit(spark, medium):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table(medium, "documents")
    ] + edge_case_documents()
    actual = assess_quality(make_documents_df(spark, rows)).collect()
    posteriors = reference_posteriors(np.array([row.votes for row in actual]))
    assert [row.quality for row in actual] == pytest.approx(posteriors, abs=1e-4)
    assert [row.kept for row in actual] == [
        not row.base_failed and p >= 0.5 for row, p in zip(actual, posteriors)
    ]
    assert {
        row.kept for row in actual if not row.base_failed and -1 in row.votes[:]
    } == {True, False}


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents_df(spark, [])).count() == 0


def test_sample_report_matches_brute_force_and_held_out_labels(spark, medium):
    report_df = queries.quality_verdicts(spark, medium)
    docs = read_table(medium, "documents")
    labels = read_table(medium, "labels")
    assert to_multiset(report_df.select(COLUMNS)) == to_multiset(
        brute_force_statistics(doc["doc_id"], doc["text"]) for doc in docs
    )
    verdicts = dict(
        report_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    agreement = [
        verdicts[label["doc_id"]] == label["quality"]
        for label in labels
        if label["doc_id"] in verdicts
    ]
    assert sum(agreement) > 0.98 * len(agreement)
