"""Vectorized computation of shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areapulse.llm.batches import sizes_to_offsets, sorted_distinct
from areapulse.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64

# Signature values are fixed-point numbers: rank + fraction. The remaining bits of each random draw select the slot.
_FRACTION_BITS = 40
_ELEMENTS_AT_ONCE = 1 << 16


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_size)
    shingle_counts = words.counts - shingle_lengths + (shingle_lengths > 0)
    starts, text_indices = words.leading(shingle_counts)
    return [
        sorted_distinct(hashes)
        for hashes in np.split(
            words.hash(starts, shingle_lengths[text_indices]),
            sizes_to_offsets(shingle_counts)[1:-1],
        )
    ]


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_slots: int
) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element generates its own random permutation of the slots, with j plus a random fraction as the candidate
    value for the j-th slot. Each slot keeps its minimum. An element can have a low rank in only a few slots, so the
    slots are negatively correlated, which reduces variance. Processing of a set stops early once all its slots are
    filled, because later candidates cannot be smaller.
    """
    signatures = np.full(
        (len(shingle_sets), num_slots), num_slots << _FRACTION_BITS, np.int64
    )
    elements = np.concatenate(shingle_sets)
    set_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        _update_signatures(
            signatures,
            elements[start : start + _ELEMENTS_AT_ONCE],
            set_indices[start : start + _ELEMENTS_AT_ONCE],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit key for each LSH band of every signature. Bands are seeded separately so their keys differ."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in np.split(
        signatures.view(np.uint64), signatures.shape[1] // num_bands, axis=1
    ):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def _update_signatures(
    signatures: np.ndarray, rng_states: np.ndarray, set_indices: np.ndarray
) -> None:
    """Update signatures in place with vectorized Fisher-Yates shuffles, skipping sets that can no longer change."""
    num_slots = signatures.shape[1]
    signatures = signatures[set_indices[0] : set_indices[-1] + 1]
    set_indices = set_indices - set_indices[0]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(rng_states)
    )
    row_offsets = np.arange(len(rng_states)) * num_slots
    for rank in range(num_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        draws = mix64(rng_states)
        swap_indices = (
            row_offsets
            + rank
            + (
                (draws >> _FRACTION_BITS) * (num_slots - rank) >> 64 - _FRACTION_BITS
            ).view(np.int64)
        )
        selected_slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_offsets + rank]
        candidates = (
            draws.view(np.int64) & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1), set_indices * num_slots + selected_slots, candidates
        )
        active = np.flatnonzero(
            (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_indices]
        )
        if not len(active):
            return
        rng_states = rng_states[active]
        set_indices = set_indices[active]
        row_offsets = row_offsets[active]
