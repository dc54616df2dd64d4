"""Vectorized word n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from areapulse.llm.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and flattened into one word sequence.

    ``offsets`` holds each text's start position in the sequence, and ``counts`` holds its word count.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes[is_word]]
        self.offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(GOLDEN_GAMMA, len(hashes)), out=self._sums[1:])
        self._rewind = _powers(pow(GOLDEN_GAMMA, -1, 1 << 64), len(hashes))

    def hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram that depends only on its words and their order."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._rewind[starts]
        )

    def leading(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first ``counts[i]`` word positions of each text i, and the text index of each position."""
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            np.arange(len(text_indices))
            + (self.offsets - sizes_to_offsets(counts))[text_indices],
            text_indices,
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
