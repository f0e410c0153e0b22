"""Normalize and pre-tokenize texts into the words that a byte-level BPE tokenizer encodes independently."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from presslake.llm.arrays import (
    get_string_buffers,
    concat_lists,
    get_lengths,
    build_list_array,
    scatter_parts,
    build_string_array,
)
from presslake.llm.words import TokenizedBatch

# A byte-level vocabulary maps these bytes to their own code points, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)
BYTE_TO_UNICODE = [
    chr(code) for code in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
]

# Settings for tokenizers that lowercase, drop whitespace and split letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_NO_REGEX = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_WORD_STEPS = _WORD_NORMALIZERS, [_WORD_SPLIT, _BYTE_LEVEL_NO_REGEX]
# Settings for lossless tokenizers that attach a space to the following word.
_BYTE_LEVEL_WITH_REGEX = {**_BYTE_LEVEL_NO_REGEX, "use_regex": True}

# Latin-1 letters followed by punctuation, which normalize and split the same way in every Unicode version.
_SIMPLE_CHUNK_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]*[[:punct:]]*$"


def bytes_spelled(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, which is always a word boundary."""
    content, offsets = get_string_buffers(texts)
    is_visible = np.pad((content > ord(" ")) & (content <= ord("~")), 1)
    is_boundary = np.append(
        (content == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = build_string_array(content, boundaries).dictionary_encode()
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace, discarding the separators."""
    words = TokenizedBatch(texts)
    return words.vocabulary, words.codes, words.counts


def _as_single_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return texts, np.arange(len(texts)), np.ones(len(texts), np.int64)


class Pretokenizer:
    """Applies a tokenizer file's added tokens, normalizer and pre-tokenizer. Each added token is a separate word.

    Anything that could depend on Unicode tables is delegated to the tokenizers library. When whitespace is a known
    word boundary, the library processes each distinct chunk once per batch, and simple chunks bypass it entirely.
    """

    def __init__(self, settings: dict):
        steps = {name: settings.get(name) for name in ("normalizer", "pre_tokenizer")}
        tokenizer = Tokenizer.from_str(
            json.dumps({**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._lower = pc.utf8_lower if tokenizer.normalizer else lambda chunks: chunks
        # Each chunking function returns the batch's distinct chunks, every chunk's dictionary index, and counts per text.
        self._cut, self._words_of = _as_single_chunks, self._by_library
        if not any(
            pc.match_substring_regex(
                pa.array(added_tokens, pa.string()),
                rf"{_SIMPLE_CHUNK_PATTERN}|[[:space:]]",
            ).to_pylist()
        ):
            normalizer = steps["normalizer"] or {}
            pre_tokenizer = steps["pre_tokenizer"]
            if not normalizer and pre_tokenizer == _BYTE_LEVEL_WITH_REGEX:
                self._cut, self._words_of = _split_before_spaces, self._of_chunks
            elif (
                normalizer.get("normalizers"),
                pre_tokenizer.get("pretokenizers"),
            ) == _WORD_STEPS:
                self._cut, self._words_of = _split_on_whitespace, self._of_chunks

    def words(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the distinct words as bytes, and each text as a list of indices into that array."""
        chunks, chunk_indices, counts = self._cut(texts)
        words = self._words_of(chunks)
        encoded = words.flatten().dictionary_encode()
        return encoded.dictionary, concat_lists(
            build_list_array(get_lengths(words), encoded.indices).take(chunk_indices),
            counts,
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        def pretokenize(text: str) -> list[bytes]:
            words = []
            for index, part in enumerate(self._added.split(text)):
                if index % 2:
                    words.append(part.encode())
                elif part:
                    words += [
                        bytes_spelled(word)
                        for word, _ in self._split(self._normalize(part))
                    ]
            return words

        return pa.array(
            [pretokenize(text or "") for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _of_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        simple_chunks = self._lower(chunks.filter(is_simple))
        content, offsets = get_string_buffers(simple_chunks)
        word_lengths = get_lengths(
            pc.ascii_rtrim(simple_chunks, f" {string.punctuation}")
        )
        needs_split = (word_lengths > 0) & (word_lengths < np.diff(offsets))
        boundaries = np.sort(
            np.concatenate([offsets, (offsets[:-1] + word_lengths)[needs_split]])
        )
        return scatter_parts(
            (
                np.flatnonzero(is_simple),
                build_list_array(
                    1 + needs_split, build_string_array(content, boundaries)
                ),
            ),
            (np.flatnonzero(~is_simple), self._by_library(chunks.filter(~is_simple))),
        )
