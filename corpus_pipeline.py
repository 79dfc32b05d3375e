"""Five-stage pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py run <data_dir>``.

Each stage reads the previous stage's output, and its own output is written before the next stage starts. All stages
except the last preserve the input columns, including extra columns of any name. Every stage processes untruncated text,
evaluates rows with null or duplicate IDs on their own text, and returns empty output for empty input.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from wickline.cli import main
from wickline.llm import credentials, decontamination, queries, similarity, toxicity
from wickline.llm.inputs import load
from wickline.session import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic.

    Null text is scored as empty text, and duplicate rows get the same prediction. Without labels, all rows are kept.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact and near duplicates.

    Duplicate rows are reduced to one. Null and blank texts never count as duplicates and are always kept.
    """
    return similarity.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and linked credential parts with a placeholder, updating ``n_chars`` for redacted rows.

    No rows are dropped. Rows without findings are unchanged, and null text stays null.
    """
    return credentials.redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 4,096-token sequence.

    Null or empty text yields a single end token. Duplicate rows are each packed separately.
    """
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to a new Parquet folder under ``out_dir``."""
    output_root = resolve_output_folder(spark, out_dir)
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
