"""A minimal acyclic finite-state transducer from words to token IDs, stored as flat arrays for memory mapping.

Each ID is emitted on the earliest arc that determines it. This often makes states equivalent, and equivalent
states are stored only once, so words share suffixes as well as prefixes (Mihov and
Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from presslake.llm.arrays import (
    get_string_buffers,
    build_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

# End-of-word sentinel. This byte never appears in valid UTF-8.
_END_BYTE = 0xFF
_MASKS_PER_STATE = 4


class Transducer(NamedTuple):
    """A transducer with a 256-bit bitmap of outgoing arc labels per state. The start state is stored last.

    ``arcs_before`` counts the set bits before each 64-bit mask, so an arc lookup takes a single popcount.
    """

    masks: np.ndarray
    arcs_before: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Self:
        states: dict[tuple, int] = {}

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int, emitted_count: int
        ) -> int:
            arcs = []
            remaining = entries if entries and len(entries[0][0]) > depth else ()
            for label, group in groupby(remaining, lambda entry: entry[0][depth]):
                group = list(group)
                output_prefix = commonprefix([ids for _, ids in group])
                arcs.append(
                    (
                        label,
                        build_state(group, depth + 1, len(output_prefix)),
                        output_prefix[emitted_count:],
                    )
                )
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted(
                (word + bytes([_END_BYTE]), tuple(ids)) for word, ids in lexicon.items()
            ),
            0,
            0,
        )
        arcs = [arc for state in states for arc in state]
        bit_indices = get_parent_indices(
            [len(state) for state in states]
        ) * 256 + np.array([label for label, _, _ in arcs], int)
        masks = np.zeros(_MASKS_PER_STATE * len(states), np.uint64)
        np.bitwise_or.at(
            masks, bit_indices >> 6, 1 << (bit_indices & 63).astype(np.uint64)
        )
        return cls(
            masks=masks,
            arcs_before=lengths_to_offsets(np.bitwise_count(masks)).astype(np.int32),
            targets=np.array([target for _, target, _ in arcs], np.int32),
            output_offsets=lengths_to_offsets([len(ids) for _, _, ids in arcs]).astype(
                np.int32
            ),
            outputs=np.array([token for _, _, ids in arcs for token in ids], np.int32),
        )

    @property
    def state_count(self) -> int:
        return len(self.masks) // _MASKS_PER_STATE

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and those words' token IDs. Traversal is vectorized across all words."""
        data, offsets = get_string_buffers(words)
        data = np.insert(data, offsets[1:], _END_BYTE)
        rows = np.arange(len(words))
        positions = offsets[:-1] + rows
        states = np.full(len(words), self.state_count - 1)
        is_known = np.zeros(len(words), bool)
        token_counts = np.zeros(len(words), np.int64)
        emissions = []
        while len(rows):
            labels = data[positions]
            mask_indices = states * _MASKS_PER_STATE + (labels >> 6)
            bits = 1 << (labels & 63).astype(np.uint64)
            masks = self.masks[mask_indices]
            matched = np.flatnonzero(masks & bits)
            arcs = (
                self.arcs_before[mask_indices] + np.bitwise_count(masks & (bits - 1))
            )[matched]
            rows = rows[matched]
            at_end = labels[matched] == _END_BYTE
            starts = self.output_offsets[arcs]
            lengths = self.output_offsets[arcs + 1] - starts
            emitting = np.flatnonzero(lengths)
            emissions.append(
                (
                    rows[emitting],
                    token_counts[rows[emitting]],
                    starts[emitting],
                    lengths[emitting],
                )
            )
            token_counts[rows[emitting]] += lengths[emitting]
            is_known[rows[at_end]] = True
            rows = rows[~at_end]
            positions = positions[matched[~at_end]] + 1
            states = self.targets[arcs[~at_end]]

        token_offsets = lengths_to_offsets(token_counts)
        ids = np.empty(token_offsets[-1], np.int32)
        for rows, prior_counts, starts, lengths in emissions:
            ids[concat_ranges(token_offsets[rows] + prior_counts, lengths)] = (
                self.outputs[concat_ranges(starts, lengths)]
            )
        return is_known, build_list_array(token_counts, ids).filter(is_known)
