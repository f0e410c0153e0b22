import random

import pytest

from presslake.llm import repeated_spans
from presslake.llm import words as word_arrays
from presslake.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support import collect_rows, collect_sorted_values


def brute_force_deduplicate_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, list[bytes]]:
    seen_ngrams, retained_tokens = set(), {}
    for doc_id in sorted(texts):
        tokens = (texts[doc_id] or "").encode().split()
        ngrams = [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        retained_tokens[doc_id] = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        seen_ngrams.update(ngrams)
    return retained_tokens


def generate_overlapping_texts(
    count: int, window: int, vocab_size: int
) -> dict[int, str]:
    """Generate texts that mix new words with spans copied from earlier texts, keyed by random document IDs."""
    rng = random.Random(window)
    texts = [words("first", 6 * window, vocab_size)]
    for doc_index in range(count):
        tokens = []
        for span_index in range(rng.randrange(1, 5)):
            source_tokens = rng.choice(texts)
            start = rng.randrange(len(source_tokens))
            tokens += source_tokens[start : start + rng.randrange(1, 4 * window)]
            tokens += words(f"{doc_index} {span_index}", rng.randrange(3), vocab_size)
        texts.append(tokens)
    return dict(
        zip(rng.sample(range(-(10**15), 10**15), len(texts)), map(" ".join, texts))
    )


@pytest.mark.parametrize("window, vocabulary", [(50, 50_000), (9, 3), (1, 400)])
def test_span_removal_matches_brute_force(spark, many_tasks, window, vocabulary):
    edge_cases = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x " * 49, "x " * 50, "x " * 400]
    texts = generate_overlapping_texts(300, window, vocabulary) | dict(
        enumerate(edge_cases)
    )
    expected = brute_force_deduplicate_spans(texts, window)
    rows = collect_rows(
        remove_repeated_spans(table(spark, texts.items()).repartition(3), window)
    )
    assert {
        row["doc_id"]: (row["kept_text"] or "").encode().split() for row in rows
    } == expected
    assert all(
        row["n_words"] - row["n_removed"] == len(expected[row["doc_id"]])
        for row in rows
    )
    assert sum(0 < row["n_removed"] < row["n_words"] for row in rows) > 20


def test_handles_edge_case_rows(spark):
    passage = generate_text("passage", 50)
    long_text = generate_text("long", 400_000)
    first_text = f" {passage}\n{passage} "
    rows = [
        (1, first_text),
        (1, first_text),
        (1, "zzz"),
        (1, None),
        (2, f"Head.\n\n{passage}\tTail,\nend.\n"),
        (3, None),
    ]
    rows += [(None, passage), (None, passage), (4, long_text), (5, f"{long_text} more")]
    result_df = remove_repeated_spans(with_clashing_columns(table(spark, rows)))
    result_rows = collect_rows(result_df)
    assert sorted(
        (row["doc_id"] or 0, row["kept_text"], row["n_removed"]) for row in result_rows
    ) == [
        (0, passage, 0),
        (0, passage, 0),
        (1, first_text, 0),
        (2, "Head.\n\nTail,\nend.", 50),
        (3, None, 0),
        (4, long_text, 0),
        (5, "more", 400_000),
    ]
    assert_columns_preserved(result_df, result_rows, replaced=["n_words"])


def test_duplicate_spans_are_compacted_into_few_unitigs(spark):
    source_tokens = words("source", 3000)
    excerpts = [
        source_tokens,
        source_tokens[100:900],
        source_tokens[100:900],
        source_tokens[1000:2000],
        source_tokens[1400:1600],
    ]
    rows = [(" ".join(excerpt), doc_id) for doc_id, excerpt in enumerate(excerpts)]
    spans_df = repeated_spans._find_repeated_spans(
        table(spark, rows, "text string, doc_id long"), 50
    )
    spans = collect_sorted_values(spans_df, "doc_id", "start", "length")
    # Each copy merges with another once and diverges once, and its unitigs cover each of its edges exactly once.
    for doc_id in range(1, len(excerpts)):
        doc_spans = [
            (start, length)
            for span_doc_id, start, length in spans
            if span_doc_id == doc_id
        ]
        edges = [
            edge
            for start, length in doc_spans
            for edge in range(start, start + length - 49)
        ]
        assert len(doc_spans) <= 3 and edges == list(range(len(excerpts[doc_id]) - 49))


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(word_arrays, "xxh3_64_intdigest", len)
    docs_df = table(
        spark, [(1, "aa b ccc dd e"), (2, "xx y zzz ww v"), (3, "aa b ccc dd e")]
    )
    assert collect_sorted_values(
        repeated_spans._copies(docs_df.select("text", "doc_id"), 5), "doc_id"
    ) == [2, 3]
    assert collect_sorted_values(
        remove_repeated_spans(docs_df, 5), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0), (3, 5)]
