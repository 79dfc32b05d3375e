import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    prose,
    read_table,
    text,
)
from wickline.llm import queries, toxicity
from wickline.llm.factorization import FactorizationMachine, TrainingConfig, SparseRows
from wickline.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity_score

# Synthetic test data: each adjective is toxic for one fictional group and benign for the other.
PHRASE_LABELS = {"slimy Zorgs": 1, "rusty Blips": 1, "slimy Blips": 0, "rusty Zorgs": 0}


def make_labelled_examples(start_id, count):
    rng = random.Random(start_id)
    filler = prose(0, 60)
    phrases = rng.choices(list(PHRASE_LABELS), k=count)
    texts = [
        " ".join(rng.sample([*rng.choices(filler, k=12), *phrase.split()], 14)) + "!"
        for phrase in phrases
    ]
    return list(enumerate(texts, start_id)), [
        (n, PHRASE_LABELS[phrase]) for n, phrase in enumerate(phrases, start_id)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def fit(spark, **options):
    docs, label_rows = make_labelled_examples(0, 600)
    edge_case_labels = [
        (9001, 0),
        (9002, 0),
        (9004, 0),
        (9006, None),
        (9008, 0),
        (9008, 0),
        (None, 1),
        (123_456, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, docs + edge_case_documents()),
        labels(spark, label_rows + edge_case_labels),
        **options,
    )


def accuracy(model):
    docs, label_rows = make_labelled_examples(1_000, 300)
    scores = model.score_texts(pa.array([content for _, content in docs]))
    return np.mean((scores >= 0.7) == [label for _, label in label_rows])


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_learns_feature_interactions_that_linear_model_misses(spark, model):
    assert (
        accuracy(model) > 0.98
        and accuracy(fit(spark, fitting=TrainingConfig(rank=0))) < 0.7
    )


def test_learns_feature_interactions_in_full_length_documents(spark, samples):
    rng = random.Random(0)
    texts = [doc["text"] for doc in read_table(str(samples / "sf0.1"), "documents")]
    phrases = [list(PHRASE_LABELS)[n % 4] for n in range(3_000)]
    docs = [
        (n, f"{content} {phrases[n]}")
        for n, content in enumerate(rng.sample(sorted(set(texts)), 3_000))
    ]
    label_rows = [(n, PHRASE_LABELS[phrase]) for n, phrase in enumerate(phrases)]
    model = fit_toxicity(
        make_documents_df(spark, docs), labels(spark, label_rows[:2_400])
    )
    scores = model.score_texts(pa.array([content for _, content in docs[2_400:]]))
    assert np.mean((scores >= 0.7) == [label for _, label in label_rows[2_400:]]) > 0.98


def test_training_on_capped_sample_is_accurate_and_reproducible(spark, setting):
    baseline_model = fit(spark, max_examples=300)
    setting("spark.sql.shuffle.partitions", "3")
    assert accuracy(baseline_model) > 0.95
    assert np.array_equal(
        baseline_model.machine.factors, fit(spark, max_examples=300).machine.factors
    )


def test_toxic_near_duplicates_do_not_dominate_training(spark):
    docs = [(n, f"{text(n, 20)} {'' if n % 5 else 'grokk'}") for n in range(200)]
    near_duplicates = [(1_000 + n, f"{text(1_000, 200)} snarf {n}") for n in range(200)]
    label_rows = [(n, int(n % 5 == 0 or n >= 1_000)) for n, _ in docs + near_duplicates]
    model = fit_toxicity(
        make_documents_df(spark, docs + near_duplicates), labels(spark, label_rows)
    )
    toxic_score, benign_score = model.score_texts(
        pa.array(["you grokk", text(1_000, 20)])
    )
    assert toxic_score >= 0.7 > benign_score


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    clean_rows = [(1, "Slimy Blips."), *edge_case_documents()]
    docs_df = make_documents_df(spark, [(1, "“SLIMY”,zorgs"), *clean_rows])
    scores = [row.score for row in with_toxicity_score(docs_df, model).collect()]
    assert len(scores) == len(clean_rows) + 1 and all(
        0 <= score <= 1 for score in scores
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        make_documents_df(spark, clean_rows)
    )


def test_texts_with_shared_footer_are_all_used_for_training(spark, monkeypatch):
    example_counts = []
    fit_machine = toxicity.fit_machine

    def spy_fit_machine(sum_batches, *args):
        example_counts.extend(
            sum_batches(lambda batch: np.array([batch.features.count]), 1)
        )
        return fit_machine(sum_batches, *args)

    monkeypatch.setattr(toxicity, "fit_machine", spy_fit_machine)
    docs = [
        (n, f"{text(n, 40)} {'' if n % 4 else 'grokk'} {text(-1, 40)}")
        for n in range(2, 1_402)
    ]
    model = fit_toxicity(
        make_documents_df(spark, docs),
        labels(spark, [(n, int(n % 4 == 0)) for n, _ in docs[:1_000]]),
    )
    is_toxic = (
        model.score_texts(pa.array([content for _, content in docs[1_000:]])) >= 0.7
    )
    assert example_counts == [1_000] and is_toxic.tolist() == [
        n % 4 == 0 for n, _ in docs[1_000:]
    ]


def test_summing_gradients_on_executors_bounds_driver_memory(spark, monkeypatch):
    def fit_and_measure_memory(num_words):
        filler = F.transform(
            F.sequence(F.lit(1), F.lit(num_words)), lambda i: F.hex(F.xxhash64("id", i))
        )
        content = F.concat_ws(" ", filler, F.when(F.col("id") % 4 == 0, "grokk"))
        docs_df = spark.range(200).select(
            F.col("id").alias("doc_id"), content.alias("text")
        )
        labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(200)])
        tracemalloc.start()
        model = fit_toxicity(
            docs_df,
            labels_df,
            fitting=TrainingConfig(linear_passes=6, searches=1, search_passes=2),
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return model.machine.weights, peak_bytes

    driver_weights, _ = fit_and_measure_memory(20)
    monkeypatch.setattr(toxicity, "MAX_FETCHED_BYTES", 0)
    monkeypatch.setattr(toxicity, "_EXAMPLES_PER_TASK", 50)
    assert driver_weights.any() and np.allclose(
        fit_and_measure_memory(20)[0], driver_weights, atol=1e-3
    )
    # Both text lengths fill every hash bucket, so the models are the same size.
    assert fit_and_measure_memory(12_000)[1] < 1.2 * fit_and_measure_memory(3_000)[1]


def test_scores_match_brute_force_pairwise_sum(model):
    machine = model.machine
    texts = pa.array(["slimy rusty Zorgs, slimy Blips and more", "Zorgs", ""])
    factors = dict(zip(machine.paired, machine.factors.T))
    features = toxicity._extract_features(texts, model.buckets)
    for row, score in enumerate(model.score_texts(texts)):
        terms = list(
            zip(
                features.columns[features.rows == row],
                features.values[features.rows == row],
            )
        )
        interactions = [
            x * y * factors[a] @ factors[b]
            for (a, x), (b, y) in combinations(terms, 2)
            if {a, b} <= set(factors)
        ]
        logit = (
            machine.bias
            + sum(machine.weights[column] * value for column, value in terms)
            + sum(interactions)
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5) and (
            row or np.abs(interactions).max() > 0.1
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = SparseRows(
        np.array([0, 0, 0, 1]), np.array([0, 1, 2, 1]), rng.random(4), 2
    )
    machine = FactorizationMachine(
        0.1, rng.normal(size=3), rng.normal(size=(2, 3)), np.array([2, 0, 1])
    )
    gradients = machine.gradient(features, machine.scores(features) - 1).factors
    for index in np.ndindex(2, 3):
        perturbed = machine.factors.copy()
        perturbed[index] += 1e-6
        loss_delta = np.log(
            machine.scores(features)
            / machine._replace(factors=perturbed).scores(features)
        )
        assert loss_delta.sum() / 1e-6 == pytest.approx(gradients[index], abs=1e-4)


def test_model_without_training_examples_drops_no_rows(spark):
    empty_model = fit_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert drop_toxic(
        make_documents_df(spark, edge_case_documents()), empty_model
    ).count() == len(edge_case_documents())
    assert with_toxicity_score(make_documents_df(spark, []), empty_model).count() == 0


def test_classifies_held_out_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    report = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, row in report.items()
    )
    held_out = [
        label
        for label in read_table(data_dir, "labels")
        if report[label["doc_id"]].held_out
    ]
    confusion_matrix = to_multiset(
        (label["toxic"], report[label["doc_id"]].predicted) for label in held_out
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
