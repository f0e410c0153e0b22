"""Format conversations as token IDs with a loss mask, assembled at the token level instead of from a rendered string.

Each turn is ``<turn> role <text> content </turn>``. Role and content are encoded separately, so no token spans a
boundary, and the three markers use reserved IDs that input text cannot produce. Markers that appear in the content
are escaped with a backslash, so the decoded conversation is as unambiguous as its token IDs.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby, pairwise, starmap
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.llm import bpe
from presslake.llm.arrays import concat_lists, get_lengths, build_list_array, lengths_to_offsets, build_struct_array
from presslake.llm.batches import ddl_to_arrow_schema, batch_by_size, map_column, slices
from presslake.llm.frames import join_lookup, get_shuffle_partitions, with_struct_fields
from presslake.session import materialize

_PARTS_SCHEMA = "conv_id long, block long, part int, is_whole boolean, input_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = "formatted string, turns array<struct<role: string, text: string>>, loss_text string"
_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long"""


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for turn markers, loss masking and splitting long conversations.

    The loss includes the content of ``loss_roles`` turns, plus their end marker if ``loss_on_turn_end`` is set.

    A conversation produces one row unless it is very long. Every ``block_turns`` turn numbers form a block, which
    is processed independently. A block is split into parts, each ending with the turn that reaches ``part_characters``.
    """

    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    block_turns: int = 256
    part_characters: int = 1 << 19


@dataclass(frozen=True)
class ChatFormat:
    """A chat template paired with a lossless tokenizer."""

    template: ChatTemplate
    codec: bpe.Codec

    @classmethod
    def load(cls, spark: SparkSession, path: str, template: ChatTemplate = ChatTemplate()) -> Self:
        if not bpe.is_lossless(path):
            raise ValueError(f"{path} does not decode to the text that it encodes")
        if any(len(marker) < 2 or "\\" in marker for marker in template.markers):
            raise ValueError("a marker has at least two characters and no backslash")
        return cls(template, bpe.make_codec(spark, path))

    @cached_property
    def _control_ids(self) -> dict[str, int]:
        """Map special tokens and markers to IDs. Markers the tokenizer lacks get new IDs after its vocabulary."""
        missing = [marker for marker in dict.fromkeys(self.template.markers) if marker not in self.codec.special_ids]
        return {**self.codec.special_ids, **{marker: self.codec.vocabulary_size + i for i, marker in enumerate(missing)}}

    @cached_property
    def reserved_ids(self) -> list[int]:
        return [self._control_ids[marker] for marker in self.template.markers]

    @cached_property
    def _to_escape(self) -> re.Pattern:
        first_char_patterns = (f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in self._control_ids)
        return re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each marker or special token."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, r"(?s)\\(.)", r"\1")

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token IDs and loss mask for each ``(role, text)`` turn."""
        segments = self.codec.encode_batch(pa.array(map(self.escape, chain.from_iterable(turns)), pa.string()))
        # Each turn has five segments: marker, role, marker, content, marker.
        lengths = np.ones((len(turns), 5), np.int64)
        lengths[:, 1::2] = get_lengths(segments).reshape(-1, 2)
        starts = lengths_to_offsets(lengths)[:-1].reshape(lengths.shape)
        ids = np.full(lengths.sum(), -1, np.int32)
        ids[starts[:, ::2]] = self.reserved_ids
        ids[ids < 0] = segments.flatten().to_numpy()

        loss_starts = starts[[role in self.template.loss_roles for role, _ in turns]]
        deltas = np.zeros(len(ids) + 1, np.int8)
        deltas[loss_starts[:, 3]] += 1
        deltas[loss_starts[:, 4] + self.template.loss_on_turn_end] -= 1
        return build_list_array(lengths.sum(axis=1), ids), build_list_array(lengths.sum(axis=1), np.cumsum(deltas[:-1]) > 0)

    def disassemble(self, input_ids: pa.ListArray, loss_masks: pa.ListArray) -> pa.StructArray:
        ids, row_offsets = input_ids.flatten().to_numpy(), lengths_to_offsets(get_lengths(input_ids))

        def group_by_row(positions: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
            return build_list_array(np.diff(np.searchsorted(positions, row_offsets)), values)

        is_marker = np.isin(ids, self.reserved_ids)
        marker_idx = np.flatnonzero(is_marker)
        markers = pa.array(self.template.markers).take(pc.index_in(ids[marker_idx], pa.array(self.reserved_ids, pa.int32())))
        segments = self.codec.decode_batch(build_list_array(np.diff(marker_idx, append=len(ids)) - 1, ids[~is_marker]))
        unescaped = self.unescape(segments)
        loss_idx = np.flatnonzero(loss_masks.flatten().to_numpy(zero_copy_only=False))
        return build_struct_array(
            formatted=pc.binary_join(group_by_row(marker_idx, pc.binary_join_element_wise(markers, segments, "")), ""),
            turns=group_by_row(marker_idx[::3], build_struct_array(role=unescaped[::3], text=unescaped[1::3])),
            loss_text=self.unescape(self.codec.decode_batch(group_by_row(loss_idx, ids[loss_idx]))),
        )


def _size(turn: tuple[str, str]) -> int:
    return len(turn[0]) + len(turn[1]) + 1


def _split_into_parts(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple]:
    """Group sorted ``(text, role, conv_id, block, n_blocks)`` rows into ``(conv_id, block, part, is_whole, turns)``."""
    batch_slices = (columns for batch in batches for columns in slices(batch.columns))
    rows = (row for columns in batch_slices for row in zip(*(column.to_pylist() for column in columns)))
    for (conv_id, block, n_blocks), block_rows in groupby(rows, itemgetter(2, 3, 4)):
        turns = ((role or "", text or "") for text, role, *_ in block_rows)
        for part_idx, (part, next_part) in enumerate(pairwise(chain(batch_by_size(turns, _size, limit), [None]))):
            yield conv_id, block, part_idx, n_blocks == 1 and part_idx == 0 and next_part is None, part


def _with_block_counts(df: DataFrame) -> DataFrame:
    """Add ``n_blocks``, the conversation's block count. The few multi-block ones are found without reading text."""
    join_key = F.struct("conv_id").alias("key")
    counts_df = df.select("conv_id", "block").distinct().groupBy("conv_id").agg(F.count("*").alias("n_blocks"))
    multi_block_df = materialize(counts_df.where("n_blocks > 1").select(join_key, "n_blocks"))
    return join_lookup(df, join_key, multi_block_df, spread_by="turn").fillna({"n_blocks": 1})


def format_conversations(turns_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Tokenize ``(conv_id, turn, role, text)`` rows into ``(conv_id, block, part, is_whole, input_ids, loss_mask)``.

    ``is_whole`` is true if the conversation has a single part. Duplicate rows are kept as separate turns, and text is
    never truncated. A null role or text is treated as empty. Null turn numbers sort last, in a null block, and ties
    are broken by role and text. Rows with a null ``conv_id`` form one conversation.
    """
    template, schema = chat.template, ddl_to_arrow_schema(_PARTS_SCHEMA)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_size(_split_into_parts(batches, template.part_characters), lambda part: sum(map(_size, part[-1]))):
            *keys, part_turns = zip(*batch)
            encoded = chat.assemble(list(chain.from_iterable(part_turns)))
            yield pa.record_batch([*keys, *(concat_lists(lists, list(map(len, part_turns))) for lists in encoded)], schema)

    block = F.floor(F.col("turn") / template.block_turns).alias("block")
    df = _with_block_counts(turns_df.select("text", "role", F.col("conv_id").cast("long"), block, "turn"))
    sort_keys = "conv_id", "block", "turn", F.expr("nvl(role, '')"), "text"
    sorted_df = df.repartition(get_shuffle_partitions(df), "conv_id", "block").sortWithinPartitions(*sort_keys)
    return sorted_df.select("text", "role", "conv_id", "block", "n_blocks").mapInArrow(assemble, _PARTS_SCHEMA)


def decode_conversations(parts_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Decode token IDs and loss masks, adding the ``formatted`` text, unescaped ``turns`` and ``loss_text``."""
    return with_struct_fields(parts_df, map_column(chat.disassemble, _DECODED_SCHEMA, "input_ids", "loss_mask"))


def compute_conversation_digests(parts_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Compute sizes and SHA-256 digests of each decoded conversation, to audit a formatted table against its source.

    ``turns_sha256`` covers the newline-terminated role and text of every turn, and ``loss_sha256`` covers all text
    included in the loss. Single-part conversations are hashed before the shuffle. Hashing is sequential, so
    multi-part conversations are decoded before the shuffle and their text is then streamed through a single task.
    """
    schema = ddl_to_arrow_schema(_DIGESTS_SCHEMA)

    def hash_conversation(conv_id: int | None, parts: Iterator[tuple]) -> tuple:
        turns_hash, loss_hash, totals = hashlib.sha256(), hashlib.sha256(), np.zeros(4, np.int64)
        for _, is_whole, n_turns, turns, loss_chars, loss, *sizes in parts:
            if is_whole:
                return conv_id, n_turns, turns, loss_chars, loss, *sizes
            turns_hash.update(turns.encode())
            loss_hash.update(loss.encode())
            totals += n_turns, loss_chars, *sizes
        return conv_id, totals[0], turns_hash.hexdigest(), totals[1], loss_hash.hexdigest(), *totals[2:]

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for batch in batched(starmap(hash_conversation, groupby(rows, itemgetter(0))), 4096):
            yield pa.record_batch(list(zip(*batch)), schema)

    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    summaries_df = decode_conversations(parts_df, chat).selectExpr(
        "block",
        "part",
        "conv_id",
        "is_whole",
        "size(turns) AS n_turns",
        f"if(is_whole, sha2({transcript_sql}, 256), {transcript_sql}) AS turns",
        "length(loss_text) AS loss_chars",
        "if(is_whole, sha2(loss_text, 256), loss_text) AS loss",
        "length(formatted) AS formatted_chars",
        "size(input_ids) AS n_tokens",
    )
    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("block"), "part")
    return sorted_df.drop("block", "part").mapInArrow(compute_digests, _DIGESTS_SCHEMA)
