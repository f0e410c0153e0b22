"""Deduplicate long text spans across documents using a compacted de Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a document is a walk.
An edge's *source* is the position (document, word offset) of its first occurrence, and an occurrence in a later
document is a *copy*.

1. Consecutive edges that share a minimizer are shuffled as one row, a *path*, as in Chikhi, Limasset and Medvedev,
   "Compacting de Bruijn graphs from sequencing data quickly and in low memory" (2016). Equal edges have equal
   minimizers, so only paths that share a minimizer with a different path need to be exploded into edges.
2. Joins compact repeated paths and edges into *unitigs*, across every node that the same walks enter and leave.
3. Each unitig is hashed once at its source, regardless of its number of copies, and a copy is removed only if its
   words have the same SHA-256. Fingerprints only generate candidates, so a fingerprint collision never removes text.
"""

import hashlib
import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, struct

from presslake.llm.arrays import (
    get_lengths,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    build_struct_array,
)
from presslake.llm.batches import map_column, map_rows
from presslake.llm.frames import join_lookup, deduplicate_by_id, with_struct_fields
from presslake.llm.words import TokenizedBatch
from presslake.operators.rows import (
    SALT,
    explode_salts,
    salted,
    collect_salts,
    unique_column_name,
    with_group_aggregates,
)
from presslake.session import spilled, materialize

WINDOW_SIZE = 50

_POSITION_SCHEMA = "doc_id long, start int, edges int"
_COPY_COLUMNS = (
    "doc_id",
    "start",
    "edges",
    "source.doc_id AS source_id",
    "source.start AS source_start",
)
_SPANS_SCHEMA = "array<struct<start: int, length: int, digest: binary>>"
_SPAN_REMOVAL_SCHEMA = "kept_text string, n_words long, n_removed long"
_WORD_AND_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_paths_by_minimizer(texts: pa.Array, ids: pa.Array, window: int) -> dict:
    """Split each walk where the minimizer (a window's smallest n-gram fingerprint, n = ceil(window / 3)) changes."""
    rolling_hash = TokenizedBatch(texts).runs
    ngram_size = -(-window // 3)
    window_counts = np.maximum(rolling_hash.counts - window + 1, 0)
    rows = get_parent_indices(window_counts)
    starts = concat_ranges(rolling_hash.offsets[:-1], window_counts)
    minimizers = _sliding_minimum(
        rolling_hash.at(
            np.arange(rolling_hash.offsets[-1] - ngram_size + 1), ngram_size
        ),
        window - ngram_size + 1,
    )[starts]
    path_offsets = np.flatnonzero(mark_run_starts(rows, minimizers))
    rows, starts, edge_counts = (
        rows[path_offsets],
        starts[path_offsets],
        np.diff(path_offsets, append=len(starts)),
    )
    return {
        "doc_id": ids.take(rows),
        "start": starts - rolling_hash.offsets[rows],
        "edges": edge_counts,
        "fingerprint": rolling_hash.at(starts, edge_counts + window - 1),
        "minimizer": minimizers[path_offsets],
    }


def _extract_edges(
    texts: pa.Array, ids: pa.Array, paths: pa.ListArray, window: int
) -> dict:
    rolling_hash = TokenizedBatch(texts).runs
    path_starts, edge_counts = (field.to_numpy() for field in paths.flatten().flatten())
    rows = np.repeat(get_parent_indices(get_lengths(paths)), edge_counts)
    starts = concat_ranges(path_starts, edge_counts)
    return {
        "doc_id": ids.take(rows),
        "start": starts,
        "fingerprint": rolling_hash.at(rolling_hash.offsets[rows] + starts, window),
    }


def _with_source(df: DataFrame, how: str) -> DataFrame:
    """Add the ``source`` position of each fingerprint that occurs in multiple documents."""
    aggregates = {
        "source": F.min(struct("doc_id", "start")),
        "last_id": F.max("doc_id"),
    }
    return with_group_aggregates(
        df, ["fingerprint"], "doc_id", "source.doc_id < last_id", how, **aggregates
    ).drop("last_id")


def _group_positions_by_document(positions: DataFrame, texts: DataFrame) -> DataFrame:
    positions_by_doc = positions.groupBy("doc_id").agg(
        expr("collect_list(struct(start, edges)) AS places")
    )
    return texts.join(positions_by_doc, "doc_id").select("text", "doc_id", "places")


def _copies(texts: DataFrame, window: int) -> DataFrame:
    """Return all copies as ``(doc_id, start, edges, source_id, source_start)``, with each edge in exactly one row."""
    paths = map_rows(
        partial(_split_paths_by_minimizer, window=window),
        f"{_POSITION_SCHEMA}, fingerprint long, minimizer long",
        texts,
    )
    with spilled(paths) as paths, spilled(
        _with_source(paths, "left").drop("fingerprint")
    ) as paths_with_source:
        path_copies = materialize(
            paths_with_source.filter("source.doc_id < doc_id").selectExpr(
                *_COPY_COLUMNS
            )
        )
        original_paths = paths_with_source.filter(
            "(source.doc_id < doc_id) IS NOT TRUE"
        )
        aggregates = {"first_id": F.min("doc_id"), "last_id": F.max("doc_id")}
        candidate_paths = with_group_aggregates(
            original_paths, ["minimizer"], "doc_id", "first_id < last_id", **aggregates
        )
        candidate_paths = materialize(
            candidate_paths.select("doc_id", "start", "edges")
        )
    schema = "doc_id long, start int, fingerprint long"
    edges = map_rows(
        partial(_extract_edges, window=window),
        schema,
        _group_positions_by_document(candidate_paths, texts),
    )
    edge_copies = (
        _with_source(edges, "inner")
        .filter("source.doc_id < doc_id")
        .withColumn("edges", lit(1))
    )
    return path_copies.union(edge_copies.selectExpr(*_COPY_COLUMNS))


def _build_unitigs(copies: DataFrame) -> DataFrame:
    """Return each unitig's source ``(doc_id, start, edges)`` and the edge count of its first segment, ``head_edges``.

    A node is identified by its source position. It is non-branching if the same walks enter it through one segment
    and leave it through another. A walk is identified by its document and its offset relative to the source.
    """
    walks_hash = expr("bit_xor(xxhash64(doc_id, start - source_start)) AS walks")
    segments = copies.groupBy("source_id", "source_start", "edges").agg(
        walks_hash, collect_salts()
    )
    outgoing = segments.withColumnsRenamed(
        {"source_start": "node", "edges": "head_edges"}
    )
    incoming = segments.selectExpr(
        "source_id", "walks", "source_start + edges AS node", "_salts <> 0 AS entered"
    )
    nodes = outgoing.join(incoming, ["source_id", "walks", "node"], "full")
    # For a given set of walks, the unmatched nodes alternate between a unitig's start and its end.
    endpoints = nodes.filter("head_edges IS NULL OR entered IS NULL")
    edge_count = lead("node").over(
        Window.partitionBy("source_id", "walks").orderBy("node")
    ) - col("node")
    unitigs = endpoints.withColumn("edges", edge_count).filter("head_edges IS NOT NULL")
    return unitigs.withColumnsRenamed({"source_id": "doc_id", "node": "start"}).drop(
        "walks", "entered"
    )


def _hash_words(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def _compute_source_digests(
    texts: pa.Array, ids: pa.Array, unitigs: pa.ListArray, window: int
) -> dict:
    flat_unitigs = unitigs.flatten()
    rows = get_parent_indices(get_lengths(unitigs))
    starts = flat_unitigs.field("start").to_numpy()
    lengths = flat_unitigs.field("edges").to_numpy() + window - 1
    words = [text.split() for text in texts.cast(pa.binary()).to_pylist()]
    spans = zip(rows.tolist(), starts.tolist(), lengths.tolist())
    return {
        "source_id": ids.take(rows),
        "source_start": starts,
        "edges": flat_unitigs.field("head_edges"),
        "_salts": flat_unitigs.field("_salts"),
        "length": lengths,
        "digest": [
            _hash_words(words[row][start : start + length])
            for row, start, length in spans
        ],
    }


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each unitig copy ``(doc_id, start)`` with its ``length`` in words and the ``digest`` of its source."""
    copies = salted(_copies(texts, window), "doc_id")
    unitigs_by_doc = (
        _build_unitigs(copies)
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(* EXCEPT (doc_id))) AS unitigs"))
    )
    unitigs = map_rows(
        partial(_compute_source_digests, window=window),
        "source_id long, source_start int, edges int, _salts long, length int, digest binary",
        texts.join(unitigs_by_doc, "doc_id").select("text", "doc_id", "unitigs"),
    )
    return copies.join(
        explode_salts(unitigs), ["source_id", "source_start", "edges", SALT]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    candidates = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in spans.flatten().flatten()
        )
    )
    kept_texts = []
    word_counts = []
    removed_counts = []
    for text, span_count in zip(
        texts.cast(pa.binary()).to_pylist(), get_lengths(spans).tolist()
    ):
        words = (text or b"").split()
        keep_mask = bytearray(b"\1") * len(words)
        for _ in range(span_count):
            start, length, digest = next(candidates)
            if _hash_words(words[start : start + length]) == digest:
                keep_mask[start : start + length] = bytes(length)
        removed_count = keep_mask.count(0)
        kept_texts.append(
            b"".join(
                compress(_WORD_AND_WHITESPACE_PATTERN.findall(text), keep_mask)
            ).rstrip()
            if removed_count
            else text
        )
        word_counts.append(len(words))
        removed_counts.append(removed_count)
    kept_text_array = pa.array(kept_texts, pa.binary()).view(pa.string())
    return build_struct_array(
        kept_text=kept_text_array, n_words=word_counts, n_removed=removed_counts
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove windows that also occur in a lower-ID document, adding ``kept_text``, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace, and windows are matched on the original text, before any removal.
    Repeats within a single document are kept. Remaining words keep the whitespace that follows them, and a text
    with nothing to remove, such as a null, empty or short one, is returned unchanged. Text length is unlimited.

    IDs must be integers. Rows are deduplicated by ID, keeping the one whose text sorts first. Rows with a null ID
    can't be ordered, so their text is left unchanged and never causes removals from other rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    unique_docs = deduplicate_by_id(docs, id_column, text_column)
    # All three joins with the texts use the ID as the join key, so the texts are shuffled only once.
    texts = unique_docs.select(text_column, col(id_column).cast("long")).toDF(
        "text", "doc_id"
    )
    spans = (
        _find_repeated_spans(texts, window)
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(start, length, digest)) AS spans"))
    )
    temp_column = unique_column_name(docs, "proposal")
    candidates = texts.join(spans, "doc_id", "left").select(
        "doc_id", struct("text", "spans").alias(temp_column)
    )
    null_id_docs = docs.filter(col(id_column).isNull()).withColumn(
        temp_column, struct(text_column, lit(None).cast(_SPANS_SCHEMA))
    )
    # Join the other columns before removing spans, because Spark loses track of the partitioning after that step.
    joined = join_lookup(unique_docs, col(id_column), candidates).union(null_id_docs)
    return with_struct_fields(
        joined,
        map_column(
            _remove_spans,
            _SPAN_REMOVAL_SCHEMA,
            f"{temp_column}.text",
            f"{temp_column}.spans",
        ),
    ).drop(temp_column)
