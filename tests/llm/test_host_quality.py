import numpy as np
import pytest

from presslake.llm.frames import extract_host
from presslake.llm.host_quality import (
    fit_beta_prior,
    evaluate_document_quality,
    compute_text_counts,
)
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
HOST_STATS_SCHEMA = "n_documents long, n_failed long"


def test_text_counts_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n\t": (0, 0, 0, 0, 0),
        "é😀 <b> $5": (2, 8, 3, 0, 0),
        "a\nb\na\n\n\na \na": (5, 5, 0, 2, 0),
        "a b c d e x a b c d e y": (12, 12, 0, 0, 10),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e": (5, 5, 0, 0, 0),
        "ab#\n" * 600_000: (600_000, 1_800_000, 600_000, 599_999, 600_000),
    }
    result_rows = collect_rows(
        table(spark, enumerate(cases))
        .coalesce(1)
        .select(compute_text_counts("text").alias("counts"))
    )
    assert [tuple(row["counts"].values()) for row in result_rows] == list(
        cases.values()
    )


def test_rejects_low_quality_host_only_with_enough_documents(spark, either_join):
    def make_host_rows(source: str | None, n_good: int, n_bad: int) -> list[tuple]:
        return [
            (
                None if i % 3 else 7,
                generate_text(i, 30) if i < n_good else "short",
                source,
            )
            for i in range(n_good + n_bad)
        ]

    rows = [
        row
        for i in range(30)
        for row in make_host_rows(f"good{i}.example", 19 - i % 3, 1 + i % 3)
    ]
    rows += make_host_rows("https://WWW.spam.example/a", 10, 40) + make_host_rows(
        "spam.example", 10, 40
    )
    rows += make_host_rows("small.example", 1, 2) + make_host_rows(None, 1, 20)
    result_df = evaluate_document_quality(
        with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))
    )
    result_rows = collect_rows(result_df)
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row["base_failed"] == (row["text"] == "short")
        assert row["kept"] == (
            row["text"] != "short" and "spam" not in (row["source"] or "")
        )
    failure_rates = {row["source"]: row["host_failure_rate"] for row in result_rows}
    assert (
        failure_rates[None] is None
        and 0.1 < failure_rates["small.example"] < 0.5
        and 0.7 < failure_rates["spam.example"] < 0.8
    )
    assert_columns_preserved(result_df, result_rows, replaced=["n_words", "kept"])


def test_quality_thresholds_are_inclusive(spark):
    repeated_text = "a b c d e " * 2
    texts = [
        generate_text(1, 10),
        generate_text(2, 9),
        repeated_text + generate_text(3, 40),
        repeated_text + generate_text(4, 39),
    ]
    result_rows = collect_rows(
        evaluate_document_quality(
            table(
                spark,
                [(doc_id, text, "one") for doc_id, text in enumerate(texts)],
                DOCUMENT_SCHEMA,
            )
        )
    )
    assert [(row["host_failure_rate"], row["kept"]) for row in result_rows] == [
        (0.5, True),
        (0.5, False),
    ] * 2


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(table(spark, host_stats, HOST_STATS_SCHEMA)) == pytest.approx(
        (2, 8), rel=0.1
    )
    assert fit_beta_prior(table(spark, [(5, 0), (9, 0)], HOST_STATS_SCHEMA)) == (0, 2)
    assert fit_beta_prior(table(spark, [], HOST_STATS_SCHEMA)) == (1, 1)


def test_extracts_normalized_host_from_url(spark):
    # The username and password are dummy test values.
    urls = ["HTTP://me:x@WWW.A.example.:80/p?q=@", "src1", "//[::1]:8/", "/p", None]
    host_rows = collect_rows(
        table(spark, enumerate(urls)).select(extract_host("text").alias("host"))
    )
    assert [row["host"] for row in host_rows] == [
        "a.example",
        "src1",
        "[::1]",
        None,
        None,
    ]
