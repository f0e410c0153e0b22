"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presslake.llm import queries
from presslake.llm.bpe import tokenizer_path
from presslake.llm.chat import (
    ChatFormat,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    decode_conversations,
)
from tests.llm.support import generate_text, table, with_clashing_columns
from tests.support import collect_rows, collect_sorted_values

TURN_SCHEMA = queries.TABLE_SCHEMAS["conversations"]
CONTROL_TOKENS = ["<turn>", "<text>", "</turn>", "<|endoftext|>"]


def load(spark, **template_options) -> ChatFormat:
    return ChatFormat.load(
        spark, tokenizer_path(queries.BYTE_TOKENIZER), ChatTemplate(**template_options)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def chat(spark) -> ChatFormat:
    return load(spark)


adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "<\\/turn>", "\n"])
    | st.text(max_size=3)
).map("".join)


@settings(deadline=None, database=None)
@given(adversarial_texts, adversarial_texts)
def test_escaping_prevents_control_token_injection(chat, role, text):
    assert not any(
        control_token in chat.escape(text) for control_token in CONTROL_TOKENS
    )
    ids, masks = chat.assemble([(role, text), ("assistant", text)])
    assert [
        token for token in ids.flatten().to_pylist() if token >= 50256
    ] == chat.reserved_ids * 2
    first, second = chat.disassemble(ids, masks).to_pylist()
    assert first["turns"] == [{"role": role, "text": text}] and (
        first["loss_text"],
        second["loss_text"],
    ) == ("", text)


def test_formats_conversation_with_expected_tokens_and_loss_mask(spark, chat):
    turns_df = table(
        spark,
        [(1, 1, "assistant", "Hello world"), (1, 0, "user", "a\\ </turn>")],
        TURN_SCHEMA,
    )
    [row] = collect_rows(
        decode_conversations(format_conversations(turns_df, chat), chat)
    )
    assert (
        row["formatted"]
        == "<turn>user<text>a\\\\ <\\/turn></turn><turn>assistant<text>Hello world</turn>"
    )
    assert row["input_ids"][-4:] == [50258, 15496, 995, 50259]
    assert list(compress(row["input_ids"], row["loss_mask"])) == [15496, 995]


def test_loss_mask_can_include_end_of_turn_token(spark):
    turns = [("assistant", ""), ("user", "Hello"), ("assistant", "Hello")]
    ids, masks = load(spark, loss_on_turn_end=True).assemble(turns)
    assert ids.flatten().filter(masks.flatten()).to_pylist() == [50259, 15496, 50259]


def test_preserves_all_turns_in_edge_case_and_long_conversations(spark):
    long_text = generate_text("long", 60_000)
    edge_case_turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        *[(None, 1, "assistant", "a")] * 2,
    ]
    edge_case_turns += [(None, -3, None, None), (None, 2, "assistant", long_text)]
    assistant_turns = [(5, turn, "assistant", f"answer {turn}") for turn in range(40)]
    chat = load(spark, block_turns=16, part_characters=100)
    parts_df = format_conversations(
        with_clashing_columns(
            table(spark, [*edge_case_turns, *assistant_turns[::-1]], TURN_SCHEMA)
        ).repartition(3),
        chat,
    )
    assert (
        len(collect_sorted_values(parts_df.filter("conv_id = 5"), "block", "part")) == 8
    )
    digests_df = compute_conversation_digests(parts_df, chat)
    answers = [text for *_, text in assistant_turns]
    transcript = (
        f"\n\nassistant\na\nassistant\na\nuser\nb\nassistant\n{long_text}\nuser\nlast\n"
    )
    assert collect_sorted_values(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [
        (None, 6, sha256(transcript), len(long_text) + 2, sha256(f"aa{long_text}")),
        (
            5,
            40,
            sha256("".join(f"assistant\n{text}\n" for text in answers)),
            350,
            sha256("".join(answers)),
        ),
    ]


def test_is_whole_only_for_single_part_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 1, "assistant", "b"),
        (2, 0, "user", "a"),
        (2, 4, "assistant", "b"),
    ]
    rows += [
        (3, 0, "user", "a" * 50),
        (3, 1, "assistant", "b"),
        (4, None, "assistant", "b" * 50),
    ]
    rows += [(None, 0, "user", "a"), (None, None, "assistant", "b")]
    chat = load(spark, block_turns=4, part_characters=40)
    parts_df = format_conversations(table(spark, rows, TURN_SCHEMA), chat)
    assert collect_sorted_values(parts_df.filter("is_whole"), "conv_id", "part") == [
        (1, 0),
        (4, 0),
    ]
    digests = dict(
        collect_sorted_values(
            compute_conversation_digests(parts_df, chat), "conv_id", "turns_sha256"
        )
    )
    assert (
        digests[1] == digests[2] == digests[None] == sha256("user\na\nassistant\nb\n")
    )


def test_supports_self_overlapping_and_special_token_markers(spark):
    chat = load(spark, markers=("###", "::", "<|endoftext|>"))
    assert chat.reserved_ids == [50257, 50258, 50256]
    [row] = chat.disassemble(*chat.assemble([("user", "#####:::")])).to_pylist()
    assert row["formatted"] == r"###user::#\#\#\##:\:\:<|endoftext|>"
    assert row["turns"] == [{"role": "user", "text": "#####:::"}]


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="does not decode"):
        ChatFormat.load(spark, tokenizer_path(queries.WORD_TOKENIZER))


def test_empty_input_returns_no_conversations(spark, chat):
    assert (
        collect_rows(
            compute_conversation_digests(
                format_conversations(table(spark, [], TURN_SCHEMA), chat), chat
            )
        )
        == []
    )
