import math

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpus import make_embeddings_df, edge_case_vectors, read_table
from wickline.llm import queries, sums
from wickline.llm.whitening import (
    VectorSet,
    fit_whitening,
    identity_error,
    with_whitened,
)


def table(spark, vectors):
    return make_embeddings_df(
        spark,
        [
            (n, vector, 0)
            for n, vector in enumerate(np.asarray(vectors, float).tolist())
        ],
    )


def assert_report_equals_brute_force(report, rows):
    """Check the report against a covariance eigendecomposition and deviations computed with exact Python integers."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    dim = max(len(vector) for _, vector, _ in valid_rows)
    quantised = {
        n: tuple(math.floor(64 * x) + 10**6 for x in [*vector, *[0] * dim][:dim])
        for n, vector, _ in valid_rows
    }
    unique_vectors = np.array(sorted(set(quantised.values())))
    count = len(unique_vectors)
    totals = unique_vectors.sum(axis=0).tolist()
    variances, eigenvectors = np.linalg.eigh(
        np.cov(unique_vectors.T - 10**6, bias=True)
    )

    signs, report = {}, report.collect()
    assert len(report) == len(valid_rows) * min(dim, 16)
    for row in sorted(report, key=lambda row: -abs(row.whitened)):
        deviations = [
            count * x - total for x, total in zip(quantised[row.vec_id], totals)
        ]
        expected = (
            np.dot(deviations, eigenvectors[:, -row.component])
            / count
            / math.sqrt(variances[-row.component])
        )
        assert row.whitened == approx(
            signs.setdefault(row.component, np.sign(row.whitened * expected)) * expected
        )
        assert (row.n, row.deviation) == (
            count,
            sum(d**2 for d in deviations),
        ) and row.identity_error < 1e-12
        assert row.explained == approx(
            variances[-row.component] / variances.sum(), rel=1e-12
        )


def test_sample_report_matches_brute_force(spark, medium):
    rows = [tuple(row.values()) for row in read_table(medium, "embeddings")]
    assert_report_equals_brute_force(queries.whitened_embeddings(spark, medium), rows)


def test_report_counts_duplicates_once_and_excludes_invalid_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 5)).tolist()
    rows = (
        [(n, vectors[n if n % 3 else 0], 0) for n in range(60)]
        + [(99, [], 0)] * 2
        + edge_case_vectors()
    )
    assert_report_equals_brute_force(
        queries.whitening_report(make_embeddings_df(spark, rows)), rows
    )


def test_whitens_data_with_ill_conditioned_covariance(spark, monkeypatch):
    monkeypatch.setattr(sums, "MAX_FETCHED_BYTES", 0)
    rng = np.random.default_rng(1)
    singular_values = np.logspace(0, -11, 20)
    noise = rng.normal(size=(500, 20))
    rows = (
        np.linalg.qr(noise - noise.mean(axis=0))[0]
        * singular_values
        @ np.linalg.qr(rng.normal(size=(20, 20)))[0]
    )
    assert np.linalg.eigvalsh(rows.T @ rows)[0] != approx(
        singular_values[-1] ** 2, rel=100, abs=0
    )

    vectors = VectorSet(table(spark, rows))
    model = fit_whitening(vectors)
    assert np.sqrt(500 * model.variances) == approx(singular_values, rel=1e-4, abs=0)
    assert identity_error(vectors, model) < 1e-4 and np.allclose(
        model.components @ model.components.T, np.eye(20)
    )


def test_drops_zero_variance_components(spark):
    independent = np.random.default_rng(2).integers(-9, 9, (40, 2))
    rows = (
        np.column_stack(
            [independent, independent.sum(axis=1), np.full(40, 7), independent[:, 0]]
        )
        + 1e12
    )
    vectors = VectorSet(table(spark, rows))
    model = fit_whitening(vectors)
    assert (
        len(model.variances) == 2
        and model.explained.sum() == approx(1)
        and identity_error(vectors, model) < 1e-12
    )

    input_df = make_embeddings_df(
        spark, [(1, rows[0].tolist(), 0), (2, [0.0] * 6, 0), *edge_case_vectors()[:4]]
    )
    whitened_df = with_whitened(input_df, model)
    assert whitened_df.columns == [*input_df.columns, "whitened"]
    assert [row.whitened for row in whitened_df.collect()] == [
        approx(model.apply(rows)[0].tolist()),
        *[None] * 5,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5, 2.0], 0)] * 3], ids=["empty", "constant"]
)
def test_empty_or_constant_input_returns_no_rows(spark, rows):
    assert queries.whitening_report(make_embeddings_df(spark, rows)).count() == 0
