import pytest

import corpus_pipeline
from tests.llm import (
    test_credentials,
    test_decontamination,
    test_packing,
    test_similarity,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    read_table,
)
from wickline.cli import main
from wickline.llm import queries
from wickline.llm.__main__ import JOBS
from wickline.llm.inputs import load


def test_each_stage_processes_previous_stage_output(spark, medium, out):
    packed = corpus_pipeline.run(spark, medium, out).collect()
    stage_outputs = [
        spark.read.parquet(f"{out}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(rows[0].asDict()) == ["doc_id", "text", "lang", "source", "n_chars"]
        for rows in stage_outputs
    )
    non_toxic, deduplicated, decontaminated, redacted = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )

    assert set(non_toxic) == {
        row.doc_id
        for row in queries.toxicity_scores(spark, medium).collect()
        if not row.predicted
    }
    outcomes = to_multiset(
        (label["toxic"], label["doc_id"] in non_toxic)
        for label in read_table(medium, "labels")
    )
    assert outcomes[1, False] > 5 * outcomes[1, True] and not outcomes[0, False]
    assert set(deduplicated) == {
        class_id
        for _, class_id, _ in test_similarity.brute_force_classes(
            list(non_toxic.items())
        )
    }
    items = [
        (item["item_id"], item["text"]) for item in read_table(medium, "benchmark")
    ]
    assert set(decontaminated) == {
        row[0]
        for row in test_decontamination.brute_force_contamination(
            deduplicated.items(), items
        )
        if not row[-1]
    }
    assert len(non_toxic) > len(deduplicated) > len(decontaminated) == len(redacted)
    assert all(
        (redacted[doc_id] != decontaminated[doc_id])
        == bool(test_credentials.brute_force_spans(decontaminated[doc_id]))
        for doc_id in decontaminated
    )
    assert all(
        not test_credentials.brute_force_spans(row.text)
        and row.n_chars == len(row.text)
        for row in stage_outputs[-1]
    )
    assert to_multiset(row[:5] for row in packed) == to_multiset(
        test_packing.reference_pieces(redacted.items(), 4_096)
    )


def test_drops_toxic_and_keeps_clean_documents_with_large_label_set(spark, samples):
    sf_dir = str(samples / "sf0.1")
    non_toxic_df = corpus_pipeline.remove_toxic(
        spark, load(spark, sf_dir, "documents"), sf_dir
    )
    non_toxic_ids = {row.doc_id for row in non_toxic_df.select("doc_id").collect()}
    outcomes = to_multiset(
        (label["toxic"], label["doc_id"] in non_toxic_ids)
        for label in read_table(sf_dir, "labels")
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )


@pytest.mark.parametrize("rows", [[], edge_case_documents()], ids=["empty", "odd"])
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, small, tmp_path, rows):
    docs_df = make_documents_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, small).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert to_multiset(docs_df) == to_multiset(make_documents_df(spark, rows[:-2]))
    packed = corpus_pipeline.pack_sequences(spark, docs_df, small).collect()
    assert to_multiset(row[:5] for row in packed) == to_multiset(
        test_packing.reference_pieces(rows[:-2], 4_096)
    )


def test_corpus_jobs_run_from_the_command_line(spark, small, out):
    options = ["--window-tokens", "600", "--history-tokens", "100", "--save", out]
    assert main(["chat_windows", small, *options], spark, JOBS) == 0
    assert (
        spark.read.parquet(out).filter("n_tokens > 600 AND NOT over_budget").isEmpty()
    )
