"""Benchmark decontamination: detect benchmark questions, verbatim or with substituted numbers, names and units.

Token windows from both canonical forms of a text (verbatim and template) are hash-joined with the benchmark's
windows. A fixed-size Bloom filter drops windows that cannot match before the join. Windows that match an item at
the same document offset form one alignment. A template alignment counts only if its slots are consistent: repeated
values in the question map to repeated values in the document, and distinct values map to distinct values.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from presslake.llm.arrays import get_parent_indices, concat_ranges
from presslake.llm.batches import map_rows
from presslake.llm.frames import join_lookup
from presslake.llm.question_templates import Tokens, canonicalize
from presslake.session import materialize

_WINDOW_SCHEMA = "fingerprint long, at int, length int, slots array<string>"
# The Bloom filter uses the two 32-bit halves of a fingerprint as its hashes.
_BLOOM_HASH_SHIFTS = (0, 32)


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching documents against benchmark items.

    A window spans ``window`` tokens (the whole item if shorter) and needs at least ``min_literals`` non-slot tokens.
    Consistency is the smaller of the two sides' distinct value counts, divided by the number of distinct value pairs.
    ``filter_bits`` is the Bloom filter size, a power of two. It only affects how many windows reach the join.
    """

    window: int = 13
    min_literals: int = 7
    min_consistency: float = 0.8
    filter_bits: int = 1 << 25

    def __post_init__(self):
        if (
            not 0 < self.min_literals <= self.window
            or self.filter_bits.bit_count() != 1
            or self.filter_bits < 64
        ):
            raise ValueError(f"no such matching: {self}")


def _build_window_batch(
    row_keys: pa.Array,
    tokens: Tokens,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "fingerprint": tokens.runs.at(starts, lengths),
            "at": starts - tokens.runs.offsets[rows],
            "length": lengths,
            "slots": tokens.slots(starts, lengths),
            "owner": row_keys.take(rows),
        }
    )


def _batches_to_columns(batches: list[pa.RecordBatch]) -> dict:
    batch = pa.concat_batches(batches)
    return dict(zip(batch.column_names, batch.columns))


def _extract_benchmark_windows(
    texts: pa.Array, items: pa.Array, matching: MatchingConfig
) -> dict:
    batches = []
    for is_template, tokens in enumerate(canonicalize(texts)):
        lengths = np.minimum(tokens.runs.counts, matching.window)
        window_counts = tokens.runs.counts - lengths + 1
        rows = get_parent_indices(window_counts)
        starts = concat_ranges(tokens.runs.offsets[:-1], window_counts)
        slot_counts = tokens.slot_counts(starts, lengths[rows])
        # Skip template windows without slots, which duplicate the verbatim windows.
        is_valid = (lengths[rows] - slot_counts >= matching.min_literals) & (
            slot_counts >= is_template
        )
        batches.append(
            _build_window_batch(
                items, tokens, rows[is_valid], starts[is_valid], lengths[rows[is_valid]]
            )
        )
    return _batches_to_columns(batches)


def _extract_candidate_windows(
    texts: pa.Array, docs: pa.Array, lengths: list[int], bit_filter: Broadcast
) -> dict:
    batches, bits = [], bit_filter.value
    for is_template, tokens in enumerate(canonicalize(texts)):
        for length in lengths:
            rows, starts, fingerprints = tokens.runs.windows(length)
            for shift in _BLOOM_HASH_SHIFTS:
                bit_indices = fingerprints >> shift & (64 * len(bits) - 1)
                hits = np.flatnonzero(bits[bit_indices >> 6] >> (bit_indices & 63) & 1)
                rows = rows[hits]
                starts = starts[hits]
                fingerprints = fingerprints[hits]
            is_valid = tokens.slot_counts(starts, length) >= is_template
            batches.append(
                _build_window_batch(
                    docs,
                    tokens,
                    rows[is_valid],
                    starts[is_valid],
                    np.full(is_valid.sum(), length),
                )
            )
    return _batches_to_columns(batches)


def _build_bloom_filter(windows: DataFrame, num_bits: int) -> np.ndarray:
    index_exprs = ", ".join(
        f"shiftright(fingerprint, {shift}) & {num_bits - 1}"
        for shift in _BLOOM_HASH_SHIFTS
    )
    grouped = windows.selectExpr(f"explode(array({index_exprs})) AS place").groupBy(
        expr("shiftright(place, 6) AS cell")
    )
    bitmasks = grouped.agg(
        expr("bit_or(shiftleft(1L, int(place & 63))) AS bits")
    ).toArrow()
    bits = np.zeros(num_bits // 64, np.int64)
    bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bits


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return struct(
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def _find_alignments(
    docs: DataFrame, benchmark: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return one row per alignment of a ``doc`` and an ``item``, with ``matched_tokens`` and slot value ``pairs``."""
    schema = f"{_WINDOW_SCHEMA}, owner struct<id: long, text_hash: long>"
    items = benchmark.select("text", _row_key("item_id", "text"))
    windows = materialize(
        map_rows(partial(_extract_benchmark_windows, matching=matching), schema, items)
    )
    lengths = windows.selectExpr("collect_set(length)").first()[0] or [matching.window]
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, matching.filter_bits)
    )
    candidates = materialize(
        map_rows(
            partial(_extract_candidate_windows, lengths=lengths, bit_filter=bit_filter),
            schema,
            docs,
        )
    )
    item_windows = windows.selectExpr(
        "fingerprint", "owner AS item", "at AS item_at", "slots AS item_slots"
    )
    hits = join_lookup(
        candidates, col("fingerprint"), item_windows, spread_by="owner", how="inner"
    )
    return hits.groupBy(
        col("owner").alias("doc"), "item", expr("at - item_at"), expr("size(slots) > 0")
    ).agg(
        expr(
            "size(array_distinct(flatten(collect_set(sequence(at, at + length - 1))))) AS matched_tokens"
        ),
        expr(
            "array_distinct(flatten(collect_set(arrays_zip(item_slots, slots)))) AS pairs"
        ),
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = MatchingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match documents against a ``benchmark`` of ``(item_id, text)``, adding ``contaminated`` and ``n_items``.

    The longest match provides ``item_id``, ``matched_tokens`` and ``n_substitutions``, the number of slot values that
    differ from the item's. Ties are broken by fewest substitutions, then by lowest item id.

    Texts are not truncated. Null and empty texts are never flagged, and an empty benchmark flags nothing. Items with
    fewer than ``min_literals`` words are too generic and are ignored. Every row is evaluated on its own text and
    returned, even if its integer id is null or duplicated. Duplicate items count once.
    """
    join_key = _row_key(id_column, text_column)
    min_distinct_expr = "least(size(array_distinct(pairs.item_slots)), size(array_distinct(pairs.slots)))"
    matches = (
        _find_alignments(docs.select(text_column, join_key), benchmark, matching)
        .filter(f"{min_distinct_expr} >= {matching.min_consistency} * size(pairs)")
        .withColumn(
            "n_substitutions",
            expr("size(filter(pairs, pair -> pair.item_slots <> pair.slots))"),
        )
    )
    best_match_expr = (
        "min(struct(-matched_tokens, n_substitutions, item.id, matched_tokens)) AS best"
    )
    best_matches = (
        matches.groupBy("doc")
        .agg(expr("count(DISTINCT item) AS n_items"), expr(best_match_expr))
        .selectExpr(
            "doc",
            "n_items",
            "best.id AS item_id",
            "best.matched_tokens",
            "best.n_substitutions",
        )
    )
    joined = join_lookup(docs, join_key, best_matches)
    return joined.withColumns(
        {
            "contaminated": expr("n_items IS NOT NULL"),
            "n_items": expr("nvl(n_items, 0)"),
        }
    )
