"""Split batches of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` has the ``vocabulary`` entries at ``indices[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.StringArray
    indices: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null or blank text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate([[0], np.cumsum(word_counts)]),
    )


def to_utf8_bytes(strings: pa.StringArray) -> list[bytes]:
    """Return each string as UTF-8 bytes."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words)), np.uint64, len(words)
    )


def iter_chunk_slices(
    texts: pa.StringArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of about ``chunk_bytes``, to bound memory during tokenization."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    total_bytes = end_offsets.max(initial=0)
    split_offsets = np.linspace(
        0, total_bytes, max(round(total_bytes / chunk_bytes), 1), endpoint=False
    )[1:]
    bounds = [0, *np.searchsorted(end_offsets, split_offsets).tolist(), len(texts)]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if start < stop
    )
