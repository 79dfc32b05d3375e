"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over word shingles.

Each tree indexes a text by a path of MinHash labels. Two texts with Jaccard similarity ``s`` match on a label with
probability ``s``, so they share a node at depth ``d`` with probability ``s ** d``. A tree is stored as a sorted list of
paths, so the texts under any node are contiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm.words import to_utf8_bytes, iter_chunk_slices, hash_words, split_words
from wickline.llm.workers import release_memory

_LABEL_DTYPE = np.dtype(">u2")
_SHINGLES_PER_STEP = 512

# The odd 64-bit multiplier nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.StringArray, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` lower-cased words as sorted 64-bit hashes.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    for chunk in iter_chunk_slices(texts):
        words = split_words(texts[chunk])
        # Zero-pad each text so that no shingle crosses into the next one.
        starts = words.offsets + np.arange(len(words.offsets)) * width
        padded = np.zeros(starts[-1] + width, np.uint64)
        word_hashes = hash_words(pc.utf8_lower(words.vocabulary))
        padded[np.arange(len(words.indices)) + words.owners() * width] = word_hashes[
            words.indices
        ]
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes ^ padded[offset : offset + len(shingle_hashes)]
            ) * _HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> np.uint64(32)
        for start, count in zip(starts.tolist(), np.diff(words.offsets).tolist()):
            sorted_hashes = np.sort(
                shingle_hashes[start : start + max(count - width + 1, min(count, 1))]
            )
            yield np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )


@dataclass(frozen=True)
class LshForest:
    """An LSH forest, configured by its similarity threshold, target recall at that threshold, and dimensions."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    height: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.trees, self.height) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes must be positive."
            )
        if self.expected_recall(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold."
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a node at ``depth`` in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def search_depth(self, probe_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length that meets the target recall, falling back to 1.

        ``probe_counts`` counts the corpus texts by the longest prefix they share with their probe. Both the recall
        measured on the probes and the expected recall must meet the target. The latter guards against sampling noise
        in a small corpus.
        """
        hits = 0
        for depth in range(self.height, 1, -1):
            hits += probe_counts.get(depth, 0)
            if (
                hits >= self.recall * sum(probe_counts.values())
                and self.expected_recall(depth) >= self.recall
            ):
                return depth
        return 1

    def sign(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its shingle set's ``content`` hash and ``size``, its ``paths`` and ``probe_depth``.

        A text's probe is its worst-case match: a random subset of its shingles just large enough to meet the threshold.
        """
        signature_schema = StructType.fromDDL(
            "content binary, size long, paths binary, probe_depth long"
        )
        return df.mapInArrow(
            self._sign, StructType([*df.drop("text").schema, *signature_schema])
        )

    def nodes(self, signatures: DataFrame, depth: int) -> DataFrame:
        """Return ``node`` and ``item`` rows for the nodes at ``depth`` with multiple items, plus a few singletons.

        The trees are sorted globally by path and item, so even a skewed node holding most of the corpus is spread over
        many tasks. An item is a singleton if neither of its neighbours in that order shares its prefix.
        """
        path_bytes = (self.height + 1) * _LABEL_DTYPE.itemsize
        paths = F.array(
            *[
                F.substring("paths", tree * path_bytes + 1, path_bytes)
                for tree in range(self.trees)
            ]
        )
        leaves = signatures.select(F.explode(paths).alias("path"), "item").orderBy(
            "path", "item"
        )

        def drop_singletons(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prefixes = np.frombuffer(
                    b"".join(to_utf8_bytes(batch["path"])), _LABEL_DTYPE
                ).reshape(-1, self.height + 1)
                same_prefix = (
                    prefixes[1:, : depth + 1] == prefixes[:-1, : depth + 1]
                ).all(axis=1)
                # Always keep the first and last leaves, whose neighbours may be in another batch.
                yield batch.filter(
                    np.append(True, same_prefix) | np.append(same_prefix, True)
                )

        node = F.xxhash64(F.substring("path", 1, (depth + 1) * _LABEL_DTYPE.itemsize))
        return leaves.mapInArrow(drop_singletons, leaves.schema).select(
            node.alias("node"), "item"
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 32-bit integers."""
        return np.random.default_rng(self.seed).integers(
            0, 2**32, self.trees * self.height, np.uint32
        ) | np.uint32(1)

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            chunk = shingles[start : start + _SHINGLES_PER_STEP, None].astype(np.uint32)
            np.minimum(
                min_hashes, (chunk * self._permutations).min(axis=0), out=min_hashes
            )
        return min_hashes

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_hashes, sizes = [], []
            minima = np.empty((2, batch.num_rows, len(self._permutations)), np.uint32)
            for row, shingles in enumerate(
                shingle_sets(batch["text"], self.shingle_words)
            ):
                content_hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sizes.append(len(shingles))
                probe_size = math.ceil(self.threshold * len(shingles))
                minima[0, row], minima[1, row] = self._minima(
                    shingles[:probe_size]
                ), self._minima(shingles[probe_size:])
            probe_sig, full_sig = (
                sig.reshape(-1, self.trees, self.height)
                for sig in (minima[0], minima.min(axis=0))
            )
            paths = np.insert(
                full_sig ^ (full_sig >> 16), 0, np.arange(self.trees), axis=2
            ).astype(_LABEL_DTYPE)
            new_columns = {
                "content": pa.array(content_hashes, pa.binary()),
                "size": pa.array(sizes, pa.int64()),
                "paths": pa.array([path.tobytes() for path in paths], pa.binary()),
                "probe_depth": np.logical_and.accumulate(probe_sig == full_sig, axis=2)
                .sum(axis=2)
                .max(axis=1),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | new_columns
            )
        release_memory()
