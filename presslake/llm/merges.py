"""Byte-pair encoding (BPE): merge a word's adjacent tokens in rank order, leftmost pair first on ties."""

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from presslake.llm.arrays import get_string_buffers, build_list_array, scatter_parts

# Words up to this many bytes use the vectorized merge. It takes quadratic time, so longer words use a heap.
MAX_SHORT_WORD_LENGTH = 48


class MergeTable:
    def __init__(
        self,
        byte_ids: np.ndarray,
        last_byte_ids: np.ndarray,
        pairs: np.ndarray,
        merged_ids: np.ndarray,
    ):
        """A word's initial tokens are its byte ids. ``pairs`` holds ``left << 32 | right`` in rank order."""
        self._byte_ids = byte_ids
        self._last_byte_ids = last_byte_ids
        self._pairs = pd.Index(pairs)
        self._merged_ids = merged_ids

    def encode(self, words: pa.Array) -> pa.ListArray:
        content, offsets = get_string_buffers(words)
        lengths = np.diff(offsets)
        tokens = self._byte_ids[content].astype(np.int64)
        last_positions = offsets[1:][lengths > 0] - 1
        tokens[last_positions] = self._last_byte_ids[content[last_positions]]
        long_rows = np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH)
        merged = [
            self._merge_by_heap(tokens[offsets[row] : offsets[row + 1]].tolist())
            for row in long_rows
        ]
        parts = [(long_rows, pa.array(merged, pa.list_(pa.int32())))]

        # Each merge shortens a word by one token, so it is next batched with the words that started at that length.
        max_width = int(lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=0))
        rows = np.empty(0, np.int64)
        batch = np.empty((0, max_width), np.int64)
        for width in range(max_width, -1, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            batch = np.concatenate(
                [batch, tokens[offsets[new_rows, None] + np.arange(width)]]
            )
            is_done, merged_batch = self._merge_once(batch)
            ids = batch[is_done].ravel().astype(np.int32)
            parts.append(
                (rows[is_done], build_list_array(np.full(is_done.sum(), width), ids))
            )
            rows, batch = rows[~is_done], merged_batch
        return scatter_parts(*parts)

    def _merge_once(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of rows with no mergeable pair, and the remaining rows with their best-ranked pair merged."""
        num_rows, width = batch.shape
        if width < 2:
            return np.ones(num_rows, bool), batch[:0, 1:]
        ranks = self._pairs.get_indexer(
            (batch[:, :-1] << 32 | batch[:, 1:]).ravel()
        ).reshape(num_rows, width - 1)
        # Unknown pairs have rank -1, which sorts last when viewed as unsigned.
        best_pos = ranks.view(np.uint64).argmin(axis=1)
        best_rank = ranks[np.arange(num_rows), best_pos]
        is_done = best_rank < 0
        batch = batch[~is_done]
        best_pos = best_pos[~is_done]
        merged_batch = np.where(
            np.arange(width - 1) < best_pos[:, None], batch[:, :-1], batch[:, 1:]
        )
        merged_batch[np.arange(len(batch)), best_pos] = self._merged_ids[
            best_rank[~is_done]
        ]
        return is_done, merged_batch

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 1 << 32): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }

    def _merge_by_heap(self, tokens: list[int | None]) -> list[int]:
        ranks = self._ranks
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        # Doubly linked list: None marks removed tokens and is the sentinel for both ends.
        tokens.append(None)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = int(self._merged_ids[rank]), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if (pair := (tokens[left], tokens[right])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return [token for token in tokens if token is not None]
