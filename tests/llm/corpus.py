"""Helpers for building small test corpora. All words, people and credentials are synthetic."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "_id",
    "_version",
    "ticket",
    "score",
    "spans",
    "words",
    "count",
    "size",
    "start",
    "length",
    "rank",
]


def prose(seed: int, num_words: int) -> list[str]:
    """Generate random words of three to eight letters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(prose(seed, num_words))


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty and very long text, null IDs, an ID with two texts, and three identical rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, text(9004, 40_000)),
        (None, text(9005, 30)),
        (None, None),
        (9006, text(9006, 30)),
        (9006, text(9007, 30)),
        *[(9008, "Zoë \U0001f600 \ufeff\x00 " + text(9008, 30))] * 3,
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns that collide with internal names."""
    ids, texts = zip(*rows) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_multiset(rows) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def edge_case_vectors() -> list[tuple]:
    """Return (vec_id, embedding, label) rows covering null and invalid vectors, a null label and a null ID."""
    invalid = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0]]
    return [
        *((9_000 + 50 * n, vector, 1) for n, vector in enumerate(invalid)),
        (9_500, [1.0], None),
        (None, [1.0], 1),
    ]


def make_embeddings_df(spark, rows) -> DataFrame:
    """Build a DataFrame from (vec_id, embedding, label) rows, with extra columns that collide with internal names."""
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return add_conflicting_columns(df).withColumns(
        {name: F.lit("own") for name in ("vector", "point", "is_anchor", "pos", "n")}
    )
