"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions in addition to per-term weights. It can therefore flag a text that combines
a harsh word with the name of a group, even when neither is toxic on its own.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.factorization import (
    Batch,
    FactorizationMachine,
    TrainingConfig,
    SparseRows,
    BatchAggregator,
    fit_machine,
)
from wickline.llm.rows import KEY, with_document_key, normalise_text
from wickline.llm.sums import tree_sum
from wickline.llm.words import (
    TokenizedTexts,
    to_utf8_bytes,
    iter_chunk_slices,
    hash_words,
    split_words,
)
from wickline.llm.workers import prepare_workers, release_memory
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint

TOXICITY_THRESHOLD = 0.7
NUM_HASH_BUCKETS = 1 << 18

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "«»‘’“”„…¡¿–—"
# Word prefixes also count as terms, so the model generalizes to inflections and compounds.
_STEM_LENGTHS = (3, 5, 7)
_SHORT_TEXT_WORDS = 100

# Each task returns a full gradient per pass, and needs about this many examples to amortize that cost.
_EXAMPLES_PER_TASK = 5_000
# Features up to this size are collected to the driver once, which transfers less data than a few passes of gradients.
MAX_FETCHED_BYTES = 32 << 20

_BATCH_DTYPES = {
    "labels": np.float32,
    "sizes": np.int32,
    "columns": np.int32,
    "values": np.float32,
}


class ToxicityModel(NamedTuple):
    """A trained factorization machine and the number of buckets used for feature hashing."""

    buckets: int
    machine: FactorizationMachine

    def score_texts(self, texts: pa.StringArray) -> np.ndarray:
        """Score each text from 0 to 1, higher meaning more likely toxic. False negatives are weighted more heavily."""
        scores = [
            self.machine.scores(_extract_features(texts[chunk], self.buckets))
            for chunk in iter_chunk_slices(texts)
        ]
        return np.concatenate([[], *scores])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    buckets: int = NUM_HASH_BUCKETS,
    fitting: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Up to ``max_examples`` distinct labelled texts are sampled by hash. Every term is hashed into one of ``buckets``
    features, since a term that is uninformative alone may be predictive in a pair. Features are kept in shared
    storage and gradients are summed on the executors, so texts can be of any length.

    Null labels and ids are ignored. Exact duplicate texts count once, and are toxic if any copy is labelled toxic.
    With no training examples, the model gives every text the same low score.
    """
    prepare_workers(docs.sparkSession)
    keyed_docs = with_document_key(docs)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    labelled = keyed_docs.select(*KEY, "doc_id").distinct().join(doc_labels, "doc_id")
    deduplicated = labelled.groupBy("_version").agg(
        F.min("_id").alias("_id"), F.max("toxic").alias("toxic")
    )
    sample = checkpoint(
        deduplicated.orderBy(F.xxhash64(F.lit(fitting.seed), "_version")).limit(
            max_examples
        )
    )
    examples = (
        Lookup(sample, KEY)
        .join(keyed_docs)
        .select("_version", "text", "toxic")
        .distinct()
    )
    num_partitions = max(-(-sample.count() // _EXAMPLES_PER_TASK), 1)
    machine = fit_machine(
        _make_batch_aggregator(
            _build_feature_batches(examples, num_partitions, buckets), num_partitions
        ),
        buckets + 1,
        fitting,
    )
    release_memory()
    return ToxicityModel(buckets, machine)


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed only from the full ``text``. Does not shuffle.

    A null or empty text is scored as a text with no terms. Every row is scored, including duplicates, and
    an existing ``score`` column is replaced.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score_texts(texts))
        release_memory()

    return docs.withColumn("score", score_toxicity(normalise_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return (
        with_toxicity_score(with_document_key(docs), model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


def _hash_terms(texts: pa.StringArray) -> tuple[TokenizedTexts, list[np.ndarray]]:
    """Return the tokenized texts and 32-bit hashes of each distinct word and its stems (-1 if it is too short)."""
    normalised = [
        text.translate(_PUNCTUATION_TO_SPACES)
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]
    words = split_words(pa.array(normalised, pa.binary()).view(pa.string()))
    vocabulary = pc.utf8_trim(words.vocabulary, _TYPOGRAPHIC_MARKS)
    lengths = pc.utf8_length(vocabulary).to_numpy()

    def hash32(terms: pa.StringArray) -> np.ndarray:
        return (hash_words(terms) >> np.uint64(32)).astype(np.int64)

    def hash_stems(stem_length: int) -> np.ndarray:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length).dictionary_encode()
        stem_hashes = hash32(pc.binary_join_element_wise(stems.dictionary, "-", ""))
        return np.where(
            lengths >= stem_length, stem_hashes[stems.indices.to_numpy()], -1
        )

    return words, [hash32(vocabulary), *map(hash_stems, _STEM_LENGTHS)]


def _count_terms(
    words: TokenizedTexts, feature_ids: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as arrays of text index, feature id and count. Negative feature ids are ignored."""
    text_keys = words.owners() << 32
    occurrences = [ids[words.indices] for ids in feature_ids]
    pairs, counts = np.unique(
        np.concatenate([(text_keys | ids)[ids >= 0] for ids in occurrences]),
        return_counts=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_features(texts: pa.StringArray, buckets: int) -> SparseRows:
    """Build sublinear term frequencies per bucket, plus a final length feature as long texts match more by chance."""
    words, term_hashes = _hash_terms(texts)
    rows, columns, counts = _count_terms(
        words, [np.where(hashes >= 0, hashes % buckets, -1) for hashes in term_hashes]
    )
    length_ratio = np.maximum(np.diff(words.offsets) / _SHORT_TEXT_WORDS, 1)
    return SparseRows(
        np.concatenate([rows, np.arange(len(texts))]),
        np.concatenate([columns, np.full(len(texts), buckets)]),
        np.concatenate(
            [(1 + np.log(counts)) / np.sqrt(length_ratio[rows]), np.log(length_ratio)]
        ),
        len(texts),
    )


def _build_feature_batches(
    examples: DataFrame, num_partitions: int, buckets: int
) -> DataFrame:
    """Extract and checkpoint features, one row per size-limited batch. Batches do not depend on input partitioning."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                rows, columns, values, _ = _extract_features(
                    batch["text"][chunk], buckets
                )
                order = np.argsort(rows, kind="stable")
                fields = (
                    batch["toxic"][chunk].to_pylist(),
                    np.bincount(rows),
                    columns[order],
                    values[order],
                )
                serialized = [
                    [np.asarray(field, dtype).tobytes()]
                    for field, dtype in zip(fields, _BATCH_DTYPES.values())
                ]
                yield pa.record_batch(serialized, list(_BATCH_DTYPES))
        release_memory()

    partitioned = examples.repartitionById(
        num_partitions, F.pmod("_version", F.lit(num_partitions)).cast("int")
    )
    schema = ", ".join(f"{name} binary" for name in _BATCH_DTYPES)
    return checkpoint(
        partitioned.sortWithinPartitions("_version").mapInArrow(featurize, schema)
    )


def _make_batch_aggregator(features: DataFrame, num_partitions: int) -> BatchAggregator:
    """Build a function that sums over the feature batches: on the driver if small, otherwise one Spark job per call."""
    if (
        features.agg(F.sum(F.length("columns") + F.length("values"))).first()[0] or 0
    ) <= MAX_FETCHED_BYTES:
        local_batches = list(_deserialize_batches(features.toArrow()))
        return lambda map_fn, size: sum(
            map(map_fn, local_batches), np.zeros(size, np.float32)
        )

    def aggregate(map_fn: Callable[[Batch], np.ndarray], size: int) -> np.ndarray:
        return tree_sum(
            features,
            num_partitions,
            lambda serialized: sum(map(map_fn, _deserialize_batches(serialized))),
            size,
            np.float32,
        )

    return aggregate


def _deserialize_batches(serialized: pa.RecordBatch | pa.Table) -> Iterator[Batch]:
    for row in zip(*serialized.columns):
        labels, sizes, columns, values = map(
            np.frombuffer, [field.as_buffer() for field in row], _BATCH_DTYPES.values()
        )
        rows = np.repeat(np.arange(len(sizes)), sizes)
        yield Batch(
            SparseRows(rows, columns.astype(np.intp), values, len(sizes)), labels
        )
