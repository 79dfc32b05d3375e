import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    read_table,
    text,
)
from wickline.llm import packing, queries, tokens

WORD_BPE = tokens.resolve_tokenizer_path("word_bpe_49k.json")


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    for doc_id, content in rows:
        token_ids = np.array(
            [*tokenizer.encode(content or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes())


def count_sequences(placements, capacity):
    """Return the sequence count, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_tightest_bin(capacity):
    sizes = random.Random(0).choices(range(1, capacity + 1), k=1_000)
    free_space = {}
    for size, (bin_id, offset) in zip(sizes, packing.best_fit(sizes, capacity)):
        min_space = min(
            (space for space in free_space.values() if space >= size), default=capacity
        )
        assert free_space.get(bin_id, capacity) == min_space == capacity - offset
        free_space[bin_id] = min_space - size


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_uncached_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 50_000)
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [*"aJÉßΣİ1.,!?' \n\t\x0b\x1c\x85\u00a0\u0301\u030c\x00語\U0001f600"]
    fragments += ["'S", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    encoder = tokens.CachingEncoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    for batch_size in (3_000, 1, 3_000):
        texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(batch_size)]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ] == expected


def test_sequences_contain_all_pieces_of_edge_case_documents(spark):
    rows = (
        [(n, text(n, n)) for n in range(60)]
        + [(100, "a " * 127), (101, "a " * 128)]
        + edge_case_documents()
    )
    unpacked = []
    for sequence in packing.pack_documents(
        make_documents_df(spark, rows), WORD_BPE, 128, end_id=1
    ).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 128
        for offset, *piece, length in sequence.pieces:
            unpacked.append(
                (
                    *piece,
                    length,
                    zlib.crc32(sequence.ids[4 * offset : 4 * (offset + length)]),
                )
            )
    assert to_multiset(unpacked) == to_multiset(reference_pieces(rows, 128))


def test_packs_duplicate_rows_across_pools_with_little_padding(spark):
    pieces_df = spark.range(6_000).select(
        (F.col("id") % 3 * 10 + 10).alias("length"), F.lit("old").alias("offset")
    )
    placements = packing.place_pieces(pieces_df, 100, pool_pieces=1_000).collect()
    assert (
        len(placements) == 6_000 and 1_200 <= count_sequences(placements, 100) <= 1_206
    )
    assert to_multiset(placements) == to_multiset(
        packing.place_pieces(pieces_df.repartition(3), 100, pool_pieces=1_000)
    )
    with pytest.raises(ValueError):
        packing.place_pieces(pieces_df, 25)


@pytest.mark.parametrize("longest", [12, 60, 100])
def test_multi_pool_packing_matches_single_pass_best_fit_decreasing(spark, longest):
    sizes = random.Random(0).choices(range(1, longest + 1), k=1_000)
    free_space = []
    for size in sorted(sizes, reverse=True):
        if max(free_space, default=0) < size:
            free_space.append(100)
        free_space[
            free_space.index(min(space for space in free_space if space >= size))
        ] -= size
    pieces_df = spark.createDataFrame(list(enumerate(sizes)), "piece long, length long")
    placements = packing.place_pieces(pieces_df, 100, pool_pieces=50).collect()
    assert len(placements) == len(sizes) and count_sequences(placements, 100) == len(
        free_space
    )
    actual_free_space = [
        100 - sum(row.length for row in placements if row.sequence_id == n)
        for n in range(len(free_space))
    ]
    assert sorted(actual_free_space) == sorted(free_space)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(make_documents_df(spark, [])).count() == 0


def test_sample_dataset_packing_is_near_optimal(spark, medium):
    placements = queries.packed_pieces(spark, medium).collect()
    docs = [(doc["doc_id"], doc["text"]) for doc in read_table(medium, "documents")]
    assert to_multiset(row[:5] for row in placements) == to_multiset(
        reference_pieces(docs, 4_096)
    )
    assert (
        count_sequences(placements, 4_096)
        <= math.ceil(sum(row.length for row in placements) / 4_096) + 1
    )
