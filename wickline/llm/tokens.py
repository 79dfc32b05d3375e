"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wickline.llm.rows import normalise_text
from wickline.llm.words import (
    TokenizedTexts,
    to_utf8_bytes,
    iter_chunk_slices,
    split_words,
)
from wickline.llm.workers import prepare_workers, release_memory

# Token ids are packed into a single binary value as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 24 << 20
_TEXTS_PER_CALL = 512
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Latin letters with optional trailing punctuation. These words are safe to lowercase and split from their punctuation.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*$"
_PROBE_TEXT = "  It's 42,\tSAID  Zoë.\r\n\nÉtude?!  (x) \u0301a\x0b\x0c 語 "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. Documents longer than
    ``max_tokens`` are split into full-length pieces and a remainder. Rows are tokenized independently, regardless of
    id, and other columns are ignored. ``tokenizer_file`` uses the ``tokenizers`` JSON format and only needs to exist
    on the driver.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    tokenize = partial(
        _tokenize_batches, definition=definition, max_tokens=max_tokens, end_id=end_id
    )
    texts = docs.select(F.col("doc_id").cast("long"), normalise_text().alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once and stores its ids in a size-limited cache.

    Word-level caching requires a tokenizer that drops whitespace, lowercases and splits on punctuation. If word-level
    and full-text encoding disagree on a probe text, the encoder falls back to full-text encoding.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: list[pa.RecordBatch] = []
        self.by_word = self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ).to_pylist() == self._encode_whole([_PROBE_TEXT])

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return the packed token ids of each text, without special tokens."""
        return (
            to_utf8_bytes(self._encode_by_word(texts))
            if self.by_word
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            encode(texts[start : start + _TEXTS_PER_CALL])
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            for encodings in batches
            for encoding in encodings
        ]

    def _encode_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = split_words(texts.cast(pa.string()))
        vocabulary = words.vocabulary
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(vocabulary, ".,;:!?")), vocabulary
        )
        punctuation = pc.if_else(
            is_plain, pc.replace_substring_regex(vocabulary, "^[^.,;:!?]+", ""), ""
        )
        ids = self._look_up(pa.concat_arrays([stems, punctuation]))
        return _concat_token_ids(
            words,
            pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b""),
        )

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's token ids, encoding cache misses and caching them if they fit.

        The cache uses Arrow arrays, which take a fifth of the memory of a dict. Frequent words appear before it fills.
        """
        distinct = words.dictionary_encode()
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        hits = cache.filter(pc.is_in(cache["word"], distinct.dictionary))
        misses = distinct.dictionary.filter(
            pc.invert(pc.is_in(distinct.dictionary, hits["word"]))
        )
        new_entries = pa.record_batch(
            [misses, self._encode_whole(misses.to_pylist())], schema=_WORD_CACHE_SCHEMA
        )
        if len(misses) and cache.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._known.append(new_entries)
        entries = pa.concat_batches([*hits.to_batches(), new_entries])
        return entries["ids"].take(
            pc.index_in(distinct.dictionary, entries["word"]).take(distinct.indices)
        )


def _concat_token_ids(words: TokenizedTexts, ids: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, ids.take(words.indices)), b""
    )


# Spark reuses Python workers, so cache the encoder across tasks.
_get_worker_encoder = lru_cache(maxsize=1)(CachingEncoder)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = _get_worker_encoder(definition.value)
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    piece_bytes = max_tokens * TOKEN_ID_DTYPE.itemsize
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            encoded_docs = [
                ids + end_token for ids in encoder.encode(batch["text"][chunk])
            ]
            splits = [
                (row, offset)
                for row, ids in enumerate(encoded_docs)
                for offset in range(0, len(ids), piece_bytes)
            ]
            pieces = [
                encoded_docs[row][offset : offset + piece_bytes]
                for row, offset in splits
            ]
            rows, offsets = np.array(splits).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(rows),
                    "piece": (offsets // piece_bytes).astype(np.int32),
                    "start": offsets // TOKEN_ID_DTYPE.itemsize,
                    "length": [
                        len(piece) // TOKEN_ID_DTYPE.itemsize for piece in pieces
                    ],
                    "ids": pieces,
                }
            )
        release_memory()
