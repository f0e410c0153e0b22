"""Pack documents into fixed-length training sequences without truncation.

Implements best-fit decreasing as in Ding et al., "Fewer truncations improve language modeling" (2024). Only
documents longer than a sequence are split, into *segments* that record their source document and offset. Segments
are hash-partitioned into shards of bounded size, and each task packs and writes one shard:

* ``<file>.npy``: the token id matrix, one padded sequence per row, ready for ``numpy.load(mmap_mode="r")``;
* ``<file>.npz``: the segment index. ``row_offsets`` maps each row to its segments. For each segment,
  ``position_resets`` is its start column, ``segment_ends`` is the cumulative row length up to and including it,
  ``doc_ids`` and ``has_doc_id`` identify its document, and ``doc_offsets`` is its token offset in that document.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from presslake.llm.arrays import (
    get_string_buffers,
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    build_string_array,
)
from presslake.llm.batches import ddl_to_arrow_schema, map_rows
from presslake.llm.bpe import Codec
from presslake.llm.frames import get_shuffle_partitions
from presslake.sources.blobs import unique_attempt_name, create_blob, open_blob
from presslake.sources.files import Location, escape_glob

_MANIFEST_SCHEMA = (
    "shard int, file string, n_sequences long, n_segments long, n_tokens long"
)
_SEQUENCE_SCHEMA = """shard int, sequence_no int, n_tokens int, input_ids array<int>, position_ids array<int>,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""
# Only used to size shards. A text never has more tokens than bytes, so shards exceed their target by at most this factor.
_BYTES_PER_TOKEN = 3
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. ``end_token`` is appended to every document and is also used for padding."""

    sequence_length: int = 2048
    shard_tokens: int = 1 << 23
    end_token: str = "<|endoftext|>"


class FreeSpaceIndex:
    """Partially filled sequences bucketed by free space, with a segment tree over the non-empty buckets."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        tree, node = self._most, self._leaves + free_space
        tree[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            tree[node] = tree[2 * node + 1] or tree[2 * node]

    def put(self, sequence: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` tokens and return it with its free space, or None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        sequence = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence, free_space


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in input order and return each segment's sequence index and start column."""
    space_index = FreeSpaceIndex(capacity)
    placements = []
    n_sequences = 0
    for length in lengths:
        sequence, free_space = space_index.take(length) or (n_sequences, capacity)
        n_sequences += sequence == n_sequences
        placements.append((sequence, capacity - free_space))
        if free_space > length:
            space_index.put(sequence, free_space - length)
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _token_id_dtype(codec: Codec) -> np.dtype:
    return np.dtype("<u2" if codec.vocabulary_size <= 1 << 16 else "<u4")


def _deduplicate_with_counts(texts: DataFrame) -> DataFrame:
    """Return distinct rows with a ``copies`` count. Avoids shuffling text in the common case of unique ids."""
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts.withColumn("copies", lit(1).cast("long"))
    return texts.groupBy("text", "doc_id").agg(count("*").alias("copies"))


def _tokenize_into_segments(
    texts: pa.Array,
    doc_ids: pa.Array,
    copies: pa.Array,
    codec: Codec,
    packing: PackingConfig,
) -> dict:
    encoded = codec.encode_batch(texts)
    token_ids = encoded.values.to_numpy().astype(_token_id_dtype(codec))
    token_ids = np.insert(
        token_ids, encoded.offsets.to_numpy()[1:], codec.special_ids[packing.end_token]
    )
    doc_lengths = get_lengths(encoded) + 1
    segment_counts = -(-doc_lengths // packing.sequence_length)
    rows = get_parent_indices(segment_counts)
    doc_offsets = concat_ranges(0, segment_counts) * packing.sequence_length
    boundaries = np.append(
        lengths_to_offsets(doc_lengths)[rows] + doc_offsets, len(token_ids)
    )
    segments = build_string_array(
        token_ids.view(np.uint8), boundaries * token_ids.itemsize
    )
    return {
        "doc_id": doc_ids.take(rows),
        "doc_offset": doc_offsets,
        "ids": segments,
        "copies": copies.take(rows),
    }


def _assign_shards(segments: DataFrame, n_shards: int) -> DataFrame:
    """Hash each segment to a ``shard`` and distribute its remaining ``copies`` round-robin over the following shards."""
    return segments.withColumn(
        "turn", expr(f"explode(sequence(0, least(copies, {n_shards}) - 1))")
    ).selectExpr(
        "* EXCEPT (copies, turn)",
        "length(ids) AS n_bytes",
        f"(copies - turn - 1) DIV {n_shards} + 1 AS copies",
        f"int((pmod(xxhash64(doc_id, doc_offset, ids), {n_shards}) + turn) % {n_shards}) AS shard",
    )


def _write_shard(
    segments: pa.Table, folder: str, codec: Codec, packing: PackingConfig
) -> pa.Table:
    dtype = _token_id_dtype(codec)
    shard = segments["shard"][0].as_py()
    tiebreakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    segments = segments.sort_by([("n_bytes", "descending"), *tiebreakers])
    segments = segments.take(get_parent_indices(segments["copies"].to_numpy()))
    content, offsets = get_string_buffers(segments["ids"].combine_chunks())
    token_ids = content.view(dtype)
    starts = offsets // dtype.itemsize
    lengths = np.diff(offsets) // dtype.itemsize
    rows, columns = pack_best_fit(lengths.tolist(), packing.sequence_length)
    matrix = np.full(
        (rows.max() + 1, packing.sequence_length),
        codec.special_ids[packing.end_token],
        dtype,
    )
    for row, column, start, length in zip(
        rows.tolist(), columns.tolist(), starts.tolist(), lengths.tolist()
    ):
        matrix[row, column : column + length] = token_ids[start : start + length]

    packed_order = np.lexsort([columns, rows])
    index_buffer = io.BytesIO()
    np.savez(
        index_buffer,
        row_offsets=lengths_to_offsets(np.bincount(rows)),
        position_resets=columns[packed_order].astype(np.int32),
        segment_ends=(columns + lengths)[packed_order].astype(np.int32),
        doc_ids=segments["doc_id"].fill_null(0).to_numpy()[packed_order],
        has_doc_id=segments["doc_id"].is_valid().to_numpy()[packed_order],
        doc_offsets=segments["doc_offset"].to_numpy()[packed_order],
    )
    name = unique_attempt_name(f"shard-{shard:06d}")
    with create_blob(f"{folder}/{name}.npy") as matrix_file, create_blob(
        f"{folder}/{name}.npz"
    ) as index_file:
        np.save(matrix_file, matrix)
        index_file.write(index_buffer.getbuffer())
    counts = {
        "n_sequences": len(matrix),
        "n_segments": len(lengths),
        "n_tokens": len(token_ids),
    }
    return pa.Table.from_pylist([{"shard": np.int32(shard), "file": name, **counts}])


def read_manifest(folder: Location) -> DataFrame:
    """Read each ``shard``'s ``file`` name (without extension), ``n_sequences``, ``n_segments`` and ``n_tokens``."""
    return folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob((folder / "manifest").path)
    )


def write_packed(
    docs: DataFrame,
    codec: Codec,
    folder: Location,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize, pack and write all documents, and return the manifest. ``folder`` must not already contain one.

    Every token is written exactly once. A null or empty text produces only the end token, and an empty input produces
    no shards. Every row is treated as a document, including duplicates and rows with a null id. Identical rows are
    encoded once and distributed across shards. Segments of equal length are ordered by id, so the file contents are
    deterministic and independent of the input partitioning.
    """
    if packing.sequence_length < 1 or packing.end_token not in codec.special_ids:
        raise ValueError(
            f"{packing} needs a positive length and one of the tokens {list(codec.special_ids)}"
        )
    texts = docs.select(text_column, col(id_column).cast("long")).toDF("text", "doc_id")
    total_bytes = texts.selectExpr(
        "nvl(sum(octet_length(text)), 0) + count(*)"
    ).first()[0]
    n_shards = total_bytes // (_BYTES_PER_TOKEN * packing.shard_tokens) + 1
    tokenize = partial(_tokenize_into_segments, codec=codec, packing=packing)
    sharded = _assign_shards(
        map_rows(
            tokenize,
            "doc_id long, doc_offset long, ids binary, copies long",
            _deduplicate_with_counts(texts),
        ),
        n_shards,
    )
    write = partial(_write_shard, folder=folder.uri, codec=codec, packing=packing)
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    by_shard.applyInArrow(
        lambda segments: write(segments), _MANIFEST_SCHEMA
    ).write.parquet((folder / "manifest").path)
    return read_manifest(folder)


def _sequences(shard: int, path: str) -> Iterator[dict]:
    with open_blob(f"{path}.npy") as matrix_file, open_blob(
        f"{path}.npz"
    ) as index_file:
        matrix = np.load(matrix_file)
        index = dict(np.load(index_file))
    batch_size = max(1, _TOKENS_PER_BATCH // matrix.shape[1])
    for start in range(0, len(matrix), batch_size):
        token_ids, offsets = (
            matrix[start : start + batch_size],
            index["row_offsets"][start : start + batch_size + 1],
        )
        segments = {
            name: values[offsets[0] : offsets[-1]] for name, values in index.items()
        }
        segment_counts = np.diff(offsets)
        widths = np.full(len(token_ids), token_ids.shape[1])
        n_tokens = index["segment_ends"][offsets[1:] - 1]
        positions = np.zeros(token_ids.shape, np.int32)
        positions[np.arange(token_ids.shape[1]) < n_tokens[:, None]] = concat_ranges(
            0, segments["segment_ends"] - segments["position_resets"]
        )
        yield {
            "shard": np.full(len(token_ids), shard),
            "sequence_no": np.arange(start, start + len(token_ids)),
            "n_tokens": n_tokens,
            "input_ids": build_list_array(widths, token_ids.ravel().astype(np.int32)),
            "position_ids": build_list_array(widths, positions.ravel()),
            "cu_seqlens": build_list_array(
                segment_counts + 1,
                np.insert(segments["segment_ends"], offsets[:-1] - offsets[0], 0),
            ),
            "doc_ids": build_list_array(
                segment_counts,
                pa.array(segments["doc_ids"], mask=~segments["has_doc_id"]),
            ),
            "doc_offsets": build_list_array(segment_counts, segments["doc_offsets"]),
        }


def read_packed(folder: Location) -> DataFrame:
    """Read the packed shards as one training-ready row per sequence.

    ``cu_seqlens`` holds the segment boundaries from 0 to ``n_tokens``. ``doc_ids`` and ``doc_offsets`` identify each
    segment's source. ``position_ids`` reset to 0 at the start of each segment and are 0 for padding.
    """
    uri = folder.uri
    schema = ddl_to_arrow_schema(_SEQUENCE_SCHEMA)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for columns in _sequences(entry["shard"], f"{uri}/{entry['file']}"):
                yield pa.record_batch(columns, schema)

    manifest = read_manifest(folder).select("shard", "file")
    return manifest.repartitionById(
        get_shuffle_partitions(manifest), "shard"
    ).mapInArrow(read_shards, _SEQUENCE_SCHEMA)
