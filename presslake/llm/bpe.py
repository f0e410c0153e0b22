"""Byte-pair encoding (BPE) and decoding with a precompiled lexicon of frequent words.

Spark counts words across the corpus. The most frequent are encoded once and compiled, with their token IDs, into a
minimal transducer. The transducer and tokenizer tables are stored in one file, which each executor fetches once and
its Python workers share through memory mapping. Other words are encoded on the fly, so the lexicon affects only
performance: token IDs always match those of the tokenizers library with no special tokens added.
"""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from presslake.llm.arrays import (
    get_string_buffers,
    concat_lists,
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    scatter_parts,
    build_string_array,
    build_struct_array,
)
from presslake.llm.batches import map_column, map_rows
from presslake.llm.merges import MAX_SHORT_WORD_LENGTH, MergeTable
from presslake.llm.pretokens import BYTE_TO_UNICODE, Pretokenizer, bytes_spelled
from presslake.llm.transducer import Transducer
from presslake.session import spilled, create_temp_dir
from presslake.sources.blobs import unique_attempt_name

LEXICON_WORDS = 1 << 17

_MERGE_TABLES = ("byte_ids", "last_byte_ids", "pairs", "merged_ids")


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_settings(path: str) -> dict:
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    model = settings["model"]
    pretokenizer = settings.get("pre_tokenizer") or {}
    unsupported_flags = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in settings["added_tokens"]:
        unsupported_flags += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    steps = [
        pretokenizer.get("pretokenizers", [pretokenizer])[-1],
        settings.get("decoder") or {"type": "ByteLevel"},
    ]
    if (
        model.get("type") != "BPE"
        or any(unsupported_flags)
        or any(step.get("type") != "ByteLevel" for step in steps)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return settings


def is_lossless(path: str) -> bool:
    """Check whether the tokenizer at ``path`` preserves text exactly in an encode/decode round trip."""
    settings = _read_settings(path)
    preserves_text = (
        not settings.get("normalizer")
        and settings["pre_tokenizer"].get("add_prefix_space") is False
    )
    return preserves_text and bool(settings.get("decoder"))


def _drop_model_settings(settings: dict) -> dict:
    return {name: value for name, value in settings.items() if name != "model"}


def _build_merge_tables(settings: dict) -> dict[str, np.ndarray]:
    model = settings["model"]
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {
        vocab[left] << 32 | vocab[right]: vocab[left + right] for left, right in pairs
    }
    to_bytes = bytes_spelled if settings.get("decoder") else str.encode
    tokens = {token_id: to_bytes(token) for token, token_id in vocab.items()}
    tokens |= {
        token["id"]: token["content"].encode() for token in settings["added_tokens"]
    }
    token_bytes, token_offsets = get_string_buffers(
        pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)])
    )
    return {
        "byte_ids": np.array([vocab[byte] for byte in BYTE_TO_UNICODE], np.int32),
        "last_byte_ids": np.array(
            [vocab[byte + suffix] for byte in BYTE_TO_UNICODE], np.int32
        ),
        "pairs": np.array(list(merges), np.int64),
        "merged_ids": np.array(list(merges.values()), np.int32),
        "token_bytes": token_bytes,
        "token_offsets": token_offsets,
        "settings": np.frombuffer(
            json.dumps(_drop_model_settings(settings)).encode(), np.uint8
        ),
    }


def compile_lexicon(path: str, words: pa.Array) -> bytes:
    """Compile a lexicon of ``words`` for the tokenizer at ``path``, serialized as an Arrow file of named arrays."""
    settings = _read_settings(path)
    tables = _build_merge_tables(settings)
    lexicon = dict(
        zip(
            words.to_pylist(),
            MergeTable(*map(tables.get, _MERGE_TABLES)).encode(words).to_pylist(),
        )
    )
    lexicon |= {
        token["content"].encode(): [token["id"]] for token in settings["added_tokens"]
    }
    tables |= Transducer.compile(lexicon)._asdict()
    batch = pa.record_batch(
        {
            name: build_list_array([len(values)], values)
            for name, values in tables.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """Batch encoder and decoder backed by a memory-mapped lexicon file."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        tables: Mapping[str, np.ndarray] = {
            name: batch[name].values.to_numpy() for name in batch.column_names
        }
        settings = json.loads(tables["settings"].tobytes())
        self.transducer = Transducer(*map(tables.get, Transducer._fields))
        self._merges = MergeTable(*map(tables.get, _MERGE_TABLES))
        self._pretokenizer = Pretokenizer(settings)
        self._tokens = build_string_array(
            tables["token_bytes"], tables["token_offsets"]
        )
        self._separator = b"" if settings.get("decoder") else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_indices = self._pretokenizer.words(texts)
        is_cached, cached_ids = self.transducer.translate(words)
        uncached_ids = self._merges.encode(words.filter(~is_cached))
        ids = scatter_parts(
            (np.flatnonzero(is_cached), cached_ids),
            (np.flatnonzero(~is_cached), uncached_ids),
        )
        return concat_lists(ids.take(word_indices.flatten()), get_lengths(word_indices))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        texts = pc.binary_join(
            build_list_array(get_lengths(ids), self._tokens.take(ids.flatten())),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


@dataclass(frozen=True)
class Codec:
    """Column functions for encoding and decoding, backed by a lexicon file distributed to the executors.

    Each row is processed independently, so duplicates, ties and other columns do not affect the result. Text is
    never truncated, and null is treated as empty.
    """

    file_name: str
    vocabulary_size: int
    special_ids: Mapping[str, int]

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(SparkFiles.get(self.file_name))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        return self._lexicon.encode(texts)

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        return self._lexicon.decode(ids)

    def _decode_known(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < self.vocabulary_size)
        counts = np.diff(
            lengths_to_offsets(is_known)[lengths_to_offsets(get_lengths(ids))]
        )
        return self.decode_batch(build_list_array(counts, flat_ids[is_known]))

    def _round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_batch(texts)
        id_bytes = build_string_array(
            ids.values.to_numpy().astype("<u4").view(np.uint8),
            4 * ids.offsets.to_numpy(),
        )
        return build_struct_array(
            n_tokens=get_lengths(ids), id_bytes=id_bytes, decoded=self.decode_batch(ids)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs. Special tokens that appear in the text are mapped to their IDs."""
        return map_column(self.encode_batch, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, including special tokens. Tokenizers without a decoder join tokens with spaces.

        Nulls and out-of-vocabulary IDs, such as a label of -100 or a chat marker, are skipped.
        """
        return map_column(self._decode_known, "string", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning ``n_tokens``, ``id_bytes`` (little-endian uint32) and ``decoded``."""
        return map_column(
            self._round_trip, "n_tokens long, id_bytes binary, decoded string", text
        )


def _count_words(texts: pa.Array, settings: dict) -> dict:
    words, word_indices = Pretokenizer(settings).words(texts)
    counts = np.bincount(word_indices.values.to_numpy(), minlength=len(words))
    is_short = get_lengths(words) <= MAX_SHORT_WORD_LENGTH
    return {"word": words.filter(is_short), "uses": counts[is_short]}


def get_frequent_words(
    docs: DataFrame, path: str, limit: int = LEXICON_WORDS, text_column: str = "text"
) -> pa.Array:
    """Return up to ``limit`` of the most frequent short words. Ties are included or excluded together."""
    count_words = partial(
        _count_words, settings=_drop_model_settings(_read_settings(path))
    )
    counts = map_rows(
        count_words, "word binary, uses long", docs.select(text_column)
    ).groupBy("word")
    with spilled(counts.agg(F.sum("uses").alias("uses")).filter("uses > 1")) as counts:
        # Safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct frequencies.
        histogram = (
            counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
        )
        cutoff = (
            histogram["uses"]
            .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > limit]
            .max(initial=0)
        )
        return (
            counts.filter(col("uses") > int(cutoff))
            .select("word")
            .toArrow()["word"]
            .combine_chunks()
        )


def make_codec(
    spark: SparkSession, path: str, words: pa.Array = pa.array([], pa.binary())
) -> Codec:
    """Create a codec with ``words`` in its lexicon. Only the driver reads the tokenizer file at ``path``."""
    lexicon = create_temp_dir(spark) / f"{unique_attempt_name('lexicon')}.arrow"
    lexicon.write_bytes(compile_lexicon(path, words))
    spark.sparkContext.addFile(lexicon.uri)
    settings = _read_settings(path)
    special_ids = {token["content"]: token["id"] for token in settings["added_tokens"]}
    return Codec(
        lexicon.name,
        max([*settings["model"]["vocab"].values(), *special_ids.values()]) + 1,
        special_ids,
    )


def fit_codec(
    docs: DataFrame,
    path: str,
    lexicon_words: int = LEXICON_WORDS,
    text_column: str = "text",
) -> Codec:
    """Create a codec for the tokenizer at ``path``, with a lexicon of the most frequent words in ``docs``."""
    return make_codec(
        docs.sparkSession,
        path,
        get_frequent_words(docs, path, lexicon_words, text_column),
    )
