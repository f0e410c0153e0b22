"""Vectorized word tokenization and 64-bit n-gram fingerprints for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from presslake.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

# An odd multiplier: the golden ratio as a 64-bit fraction.
_BASE = 0x9E3779B97F4A7C15


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed ^= mixed >> 32
        mixed *= _BASE
    return mixed ^ (mixed >> 32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to fingerprint any token span in constant time."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        """Build the prefix sums from the batch's flattened token ``hashes`` and per-text token ``counts``."""
        self.counts = counts
        self.offsets = lengths_to_offsets(counts)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes)), out=self._sums[1:])
        self._inverses = _powers(pow(_BASE, -1, 1 << 64), len(hashes))

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the int64 fingerprints of token spans. ``starts`` are offsets into the flattened batch."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, batch offset and fingerprint of every sliding window of ``length`` tokens."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        starts = concat_ranges(self.offsets[:-1], window_counts)
        return get_parent_indices(window_counts), starts, self.at(starts, length)


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace and dictionary-encoded.

    ``codes`` holds the ``vocabulary`` index of every word in order, ``rows`` holds the index of each word's
    text, and ``counts`` holds the number of words per text.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = get_lengths(tokens) > 0
        encoded = tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[is_word]
        self.rows = get_parent_indices(get_lengths(token_lists))[is_word]
        self.counts = np.bincount(self.rows, minlength=len(texts))

    @cached_property
    def runs(self) -> RollingHash:
        return RollingHash(hash_strings(self.vocabulary)[self.codes], self.counts)
