"""T-occurrence search over an inverted index: find the sets that share at least T tokens with a query set.

Implements DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches" (2008). Posting lists are split into long and short. The short lists are merged with a heap, skipping sets
that cannot reach the threshold, and the few remaining candidates are looked up in the long lists by binary search.
"""

import heapq
import math

import numpy as np

from presslake.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from presslake.llm.words import mix64

# Coefficient from the paper that controls how many posting lists are treated as long.
_MU = 0.0085
# Consecutive set ids processed per heap iteration, so that counting runs in NumPy rather than Python.
_STRIDE = 512
# Long lists probed per batch. Candidates already accepted or ruled out are skipped in later batches.
_PROBES = 128


class InvertedIndex:
    """Maps each token to a posting list: the sorted ids of the sets that contain it.

    Adjacent shingles usually occur in the same sets, so identical lists are stored once and weighted by multiplicity.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        """Index the sets concatenated in ``tokens``, with the given ``sizes``. Tokens must be unique within a set."""
        self._set_count = len(sizes)
        self._set_offsets = lengths_to_offsets(sizes)
        order = np.argsort(tokens)
        set_ids = get_parent_indices(sizes)[order]
        is_list_start = mark_run_starts(tokens[order])
        list_hashes = np.add.reduceat(
            mix64(np.arange(1, len(sizes) + 1))[set_ids], np.flatnonzero(is_list_start)
        )
        unique_hashes, list_ids = np.unique(list_hashes, return_inverse=True)
        self._list_of = np.empty(len(tokens), np.int64)
        self._list_of[order] = list_ids[np.cumsum(is_list_start) - 1]
        # Store all postings in one sorted array, encoded as list_id * set_count + set_id.
        entries = np.sort(self._list_of[order] * self._set_count + set_ids)
        self._entries = entries[mark_run_starts(entries)]
        self._list_offsets = self._seek(np.arange(len(unique_hashes) + 1), 0)

    def _seek(self, list_ids: np.ndarray, set_ids: np.ndarray | int) -> np.ndarray:
        """Binary search for the offset of each list's first entry at or after the given set id."""
        return np.searchsorted(self._entries, list_ids * self._set_count + set_ids)

    def search(self, query_id: int, required: np.ndarray) -> np.ndarray:
        """Return the set ids below ``len(required)`` that share at least ``required[id]`` tokens with the query set."""
        query_lists = self._list_of[
            self._set_offsets[query_id] : self._set_offsets[query_id + 1]
        ]
        threshold = int(required.min(initial=len(query_lists) + 1))
        if threshold > len(query_lists):
            return np.empty(0, np.int64)
        list_ids, weights = np.unique(query_lists, return_counts=True)
        lengths = self._list_offsets[list_ids + 1] - self._list_offsets[list_ids]
        longest_first = np.argsort(-lengths)
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]
        max_long_weight = min(
            threshold - 1, threshold / (_MU * math.log2(lengths.max()) + 1)
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        merged = self._merge_skip(
            list_ids[n_long:],
            weights[n_long:],
            threshold - int(weights[:n_long].sum()),
            len(required),
        )
        return self._probe(
            list_ids[:n_long][::-1],
            weights[:n_long][::-1],
            merged[0],
            required[merged[0]] - merged[1],
        )

    def _merge_skip(
        self, list_ids: np.ndarray, weights: np.ndarray, threshold: int, limit: int
    ) -> np.ndarray:
        """Return the set ids below ``limit`` that occur at least ``threshold`` times in the lists, and their counts."""
        bases = list_ids * self._set_count
        ends = self._list_offsets[list_ids + 1]
        cursor_weights = weights.tolist()
        heap = list(
            zip(
                (self._entries[self._list_offsets[list_ids]] - bases).tolist(),
                range(len(list_ids)),
            )
        )
        heapq.heapify(heap)
        results = [np.empty((2, 0), np.int64)]
        while True:
            popped, popped_weight = [], 0
            while heap and popped_weight < threshold:
                low, cursor = heapq.heappop(heap)
                popped.append(cursor)
                popped_weight += cursor_weights[cursor]
            # No set id below ``low`` can reach the threshold, so all popped lists skip ahead to it.
            if popped_weight < threshold or low >= limit:
                break
            high = min(low + _STRIDE, limit)
            while heap and heap[0][0] < high:
                popped.append(heapq.heappop(heap)[1])
            popped = np.array(popped)
            starts = self._seek(list_ids[popped], low)
            stops = self._seek(list_ids[popped], high)
            cursors = np.repeat(popped, stops - starts)
            counts = np.bincount(
                self._entries[concat_ranges(starts, stops - starts)]
                - bases[cursors]
                - low,
                weights[cursors],
            )
            frequent = np.flatnonzero(counts >= threshold)
            results.append(np.array([frequent + low, counts[frequent]], np.int64))
            if high == limit:
                break
            has_more = stops < ends[popped]
            heads = self._entries[stops[has_more]] - bases[popped[has_more]]
            for entry in zip(heads.tolist(), popped[has_more].tolist()):
                heapq.heappush(heap, entry)
        return np.hstack(results)

    def _probe(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        candidates: np.ndarray,
        needed: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates that occur at least ``needed`` times in the lists."""
        remaining_weight = weights.sum()
        for start in range(0, len(list_ids), _PROBES):
            undecided = np.flatnonzero((needed > 0) & (needed <= remaining_weight))
            if not len(undecided):
                break
            batch = slice(start, start + _PROBES)
            probe_keys = list_ids[batch, None] * self._set_count + candidates[undecided]
            is_present = (
                self._entries.take(
                    np.searchsorted(self._entries, probe_keys), mode="clip"
                )
                == probe_keys
            )
            needed[undecided] -= weights[batch] @ is_present
            remaining_weight -= weights[batch].sum()
        return candidates[needed <= 0]
