import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from presslake.llm import bpe, queries
from presslake.llm.transducer import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's THEY'RE 'tis ''s .'ll 3.14 x2 a-b (c), ÀÉÎ ÿ ß × ÷ é ́x ǅ ΟΔΟΣ 한국어 中文\x85\x1c᠎",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| <|<|endoftext|>|> </w> word</w>",
    "a" * 5000 + " " + "ab" * 40 + " " + "!" * 49 + " " + "thequickbrownfox" * 3,
    generate_text("long", 30_000),
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(bpe.tokenizer_path(name))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def named_lexicon(request, tmp_path_factory) -> tuple[str, bpe.Lexicon]:
    path = tmp_path_factory.mktemp("lexicon") / "lexicon.arrow"
    path.write_bytes(
        bpe.compile_lexicon(
            bpe.tokenizer_path(request.param), pa.array([b"one", b"a", b" a", b"'s"])
        )
    )
    return request.param, bpe.Lexicon(str(path))


def assert_matches_reference(
    name: str, lexicon: bpe.Lexicon, texts: list[str | None]
) -> None:
    encoded = lexicon.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_with_reference(name, text) for text in texts]
    assert lexicon.decode(encoded).to_pylist() == [
        library(name).decode(ids, False) for ids in encoded.to_pylist()
    ]


def test_edge_case_texts_match_reference(named_lexicon):
    assert_matches_reference(*named_lexicon, TEXTS)
    assert_matches_reference(*named_lexicon, [None])


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinrst THE'.,!<|>éÞ1\n"), min_size=1, max_size=8))
def test_arbitrary_text_matches_reference(named_lexicon, texts):
    assert_matches_reference(*named_lexicon, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(" \n\t\xa0\x85\x1c\u2003as'.é1中"), min_size=1, max_size=8))
def test_whitespace_sequences_match_reference(named_lexicon, texts):
    assert_matches_reference(*named_lexicon, texts)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.lists(st.text("abé")),
)
def test_transducer_accepts_exactly_the_lexicon_words(lexicon, other_words):
    input_words = [*lexicon, *other_words]
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    is_known, ids = transducer.translate(pa.array(input_words, pa.string()))
    assert is_known.tolist() == [word in lexicon for word in input_words]
    assert ids.to_pylist() == [lexicon[word] for word in input_words if word in lexicon]


def test_transducer_shares_suffix_states():
    stems = [b"walk", b"talk", b"balk"]
    suffixes = [b"", b"ed", b"ing"]
    lexicon = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    # Expected states: initial; after the first letter, a, l and k; after e, i and n; before the end marker; final.
    assert Transducer.compile(lexicon).state_count == 10


def test_frequent_words_excludes_ties_split_by_limit(spark):
    docs_df = table(
        spark, [(1, "The cat, the dog; THE end"), (2, "the cat dog once"), (3, None)]
    )
    path = bpe.tokenizer_path(queries.WORD_TOKENIZER)
    assert bpe.get_frequent_words(docs_df, path, limit=2).to_pylist() == [b"the"]
    assert sorted(bpe.get_frequent_words(docs_df, path, limit=3).to_pylist()) == [
        b"cat",
        b"dog",
        b"the",
    ]


def test_codec_encodes_and_decodes_every_row(spark):
    name = queries.WORD_TOKENIZER
    docs_df = with_clashing_columns(
        table(spark, [*enumerate(TEXTS), (None, "twice"), (None, "twice")])
    )
    codec = bpe.fit_codec(docs_df, bpe.tokenizer_path(name))
    result_df = docs_df.withColumn("ids", codec.encode("text")).withColumn(
        "decoded", codec.decode("ids")
    )
    rows = collect_rows(result_df)
    assert [row["ids"] for row in rows] == [
        encode_with_reference(name, text) for text in [*TEXTS, "twice", "twice"]
    ]
    assert all(
        row["decoded"] == library(name).decode(row["ids"], False) for row in rows
    )
    assert_columns_preserved(result_df, rows)


def test_rejects_unsupported_tokenizer(tmp_path):
    (tmp_path / "words.json").write_text(
        '{"model": {"type": "WordLevel"}, "added_tokens": []}'
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.compile_lexicon(str(tmp_path / "words.json"), pa.array([], pa.binary()))


def test_sample_documents_match_reference(spark, sample_dir):
    def build_expected_row(doc: dict) -> dict:
        ids = encode_with_reference(queries.WORD_TOKENIZER, doc["text"])
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library(queries.WORD_TOKENIZER).decode(ids, False).encode()
            ).hexdigest(),
        }

    result_df = queries.token_round_trip(spark, sample_dir)
    assert_same_rows(
        collect_rows(result_df),
        map(build_expected_row, read_sample_rows(sample_dir, "documents")),
    )


def test_decode_skips_null_and_unknown_ids(spark):
    path = bpe.tokenizer_path(queries.BYTE_TOKENIZER)
    codec, (first_id, second_id) = (
        bpe.make_codec(spark, path),
        Tokenizer.from_file(path).encode("two words").ids,
    )
    id_lists = [
        [-100, first_id, None, codec.vocabulary_size, second_id],
        None,
        [],
        [None],
        [first_id],
    ]
    decoded_df = table(
        spark, enumerate(id_lists), "doc_id long, ids array<long>"
    ).withColumn("text", codec.decode("ids"))
    assert collect_sorted_values(decoded_df, "doc_id", "text") == list(
        enumerate(["two words", "", "", "", "two"])
    )
