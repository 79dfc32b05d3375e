"""SuperMinHash signatures (Ertl, 2017) and LSH band hashes over word shingles.

MinHash assigns each element an independent value for every signature slot. SuperMinHash instead draws one random
permutation of the slots per element and uses the slot's rank plus a random fraction as the value. The probability that
two sets match in a slot is still their Jaccard similarity. However, an element that is the minimum in one slot is less
likely to be the minimum in another, so the slots sample the set more evenly. This halves the variance of the estimate
when the set size is close to the number of slots.

It is also cheap to compute. Values increase with rank, so a signature is final as soon as all its slots are filled.
For a large set this happens after the first rank, with one draw per element.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.words import iter_chunk_slices, hash_words, split_words

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_STEP = 0x9E3779B97F4A7C15
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Each value stores its rank in the upper 16 bits and its fraction in the lower 48.
_FRACTION_BITS = np.uint64(48)
_UNFILLED = np.iinfo(np.uint64).max
_PERMUTATION_BATCH_SIZE = 1 << 22


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def hash_word_shingles(texts: pa.StringArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words has one shingle, or none if it is blank.
    """
    for chunk in iter_chunk_slices(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        word_hashes = np.append(
            hash_words(words.vocabulary)[words.indices], np.zeros(width, np.uint64)
        )
        remaining = words.offsets[1:][words.owners()] - np.arange(len(words.indices))
        shingles = np.zeros(len(remaining), np.uint64)
        for offset in range(width):
            shingles = np.where(
                remaining > offset,
                _mix_bits(shingles + word_hashes[offset : offset + len(shingles)]),
                shingles,
            )
        for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            hashes = np.sort(shingles[start : min(max(stop - width, start) + 1, stop)])
            yield (
                hashes[np.append(True, hashes[1:] != hashes[:-1])]
                if len(hashes)
                else hashes
            )


def compute_signatures(
    sets: Sequence[np.ndarray], num_slots: int, seed: int = 0
) -> np.ndarray:
    """Return a signature matrix with one row of ``num_slots`` values per set."""
    end_offsets = np.cumsum(
        [len(elements) * num_slots for elements in sets], dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _PERMUTATION_BATCH_SIZE)) + 1).tolist(),
        len(sets),
    ]
    return np.vstack(
        [
            _compute_signature_batch(sets[start:stop], num_slots, seed)
            for start, stop in zip(bounds, bounds[1:])
        ]
    )


def _compute_signature_batch(
    sets: Sequence[np.ndarray], num_slots: int, seed: int
) -> np.ndarray:
    """Compute signatures by advancing each element's Fisher-Yates shuffle until all slots of its set are filled."""
    signatures = np.full((len(sets), num_slots), _UNFILLED)
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    permutations = rows = None
    for rank in range(num_slots):
        random_bits = _mix_bits(
            elements + np.uint64((seed * num_slots + rank + 1) * _STEP % 2**64)
        )
        swap_indices = rank + (
            (random_bits & np.uint64(0xFFFFFFFF)) * np.uint64(num_slots - rank)
            >> np.uint64(32)
        ).astype(np.intp)
        slot = permutations[rows, swap_indices] if rank else swap_indices
        value = (np.uint64(rank) << _FRACTION_BITS) | (random_bits >> np.uint64(16))
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slot, value)

        is_active = (signatures == _UNFILLED).any(axis=1)[set_ids]
        if not is_active.any():
            break
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        swap_indices = swap_indices[is_active]
        if rank:
            rows = rows[is_active]
        else:
            # Most elements finish after the first draw, so only materialize permutations for the rest.
            rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
                (len(rows), 1),
            )
        permutations[rows, swap_indices] = permutations[rows, rank]
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature's equal-sized bands, seeding with the band index so that different bands do not match."""
    hashes = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for column in np.moveaxis(
        signatures.reshape(
            len(signatures), num_bands, signatures.shape[1] // num_bands
        ),
        2,
        0,
    ):
        hashes = _mix_bits(_mix_bits(hashes) + column)
    return hashes.view(np.int64)
