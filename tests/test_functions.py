"""Unit tests for column expressions. All input texts, including malformed ones, are synthetic."""

import time

import pytest
from pyspark.sql.functions import col, expr, isnotnull, lit

from presslake.functions import analysis, dates, entities, identifiers, markup, text
from presslake.functions.charsets import decode_page
from presslake.functions.json_values import parse_strict
from presslake.functions.values import distinct_ignoring_case
from presslake.lexicon import Lexicon
from presslake.operators.enrichment import (
    with_analysis_text,
    with_mentions,
    with_quality,
    with_sentiment_and_importance,
)
from presslake.operators.events import with_parsed_event, with_event_fields
from presslake.operators.extraction import extract_articles
from presslake.schemas import BINARY, INT, STRING, STRING_ARRAY, record
from presslake.sources.inputs import TABLES
from tests.support import create_df, collect_rows, utc


@pytest.fixture
def check(spark):
    def assert_results(expression, cases, input_type=STRING):
        inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        df = create_df(
            spark, [{"value": value} for value in inputs], record(value=input_type)
        )
        results = [
            row["result"]
            for row in collect_rows(df.select(expression(col("value")).alias("result")))
        ]
        assert list(zip(inputs, results)) == list(zip(inputs, expected))

    return assert_results


def test_published_dates_are_normalized_to_utc_timestamps(check):
    check(
        dates.published_stamp,
        {
            "Fri, 08 May 2026 15:20:20 +0000": "2026-05-08T15:20:20Z",
            "Mon, 8 may 2026 9:05 EST": "2026-05-08T14:05:00Z",
            "31 December 99 23:59:59 -0030 (made up)": "2000-01-01T00:29:59Z",
            "2026-05-08": "2026-05-08T00:00:00Z",
            "2026-05-08 15:20-0330": "2026-05-08T18:50:00Z",
            "2026-05-08T15:20:20.999999999+23:59": "2026-05-07T15:21:20Z",
            "20260508T152020Z": "2026-05-08T15:20:20Z",
            "1969-12-31T23:59:59.9Z": "1969-12-31T23:59:59Z",
            "0001-01-01T00:00:00Z": "0001-01-01T00:00:00Z",
        },
    )


def test_unparseable_and_invalid_dates_are_null(check):
    unparseable = [
        None,
        "",
        "2026",
        "2026-05",
        "08/05/2026",
        "2 hours ago",
        "2026-05-08\n",
        "8 Mai 2026 10:00",
    ]
    invalid = [
        "2025-02-29",
        "31 Apr 2026 10:00 GMT",
        "2026-05-08T10:60",
        "2026-05-08T10:00+24:00",
    ]
    out_of_range = ["0000-12-31", "0001-01-01T00:00+01:00", "9999-12-31T23:59-01:00"]
    check(dates.published_stamp, dict.fromkeys(unparseable + invalid + out_of_range))


def test_parse_iso_preserves_microseconds_and_parse_stamp_is_strict(check):
    check(
        dates.parse_iso,
        {"2026-05-08T15:20:20.25+01:00": utc("2026-05-08T14:20:20.250000")},
    )
    check(
        dates.parse_stamp,
        {
            "2026-05-08T15:20:20Z": utc("2026-05-08T15:20:20"),
            "2026-05-08T15:20:20": None,
            "2026-05-08": None,
        },
    )


def test_clean_text_decodes_html_entities_once(check):
    check(
        text.clean_text,
        {
            None: "",
            " a\u00a0\n b ": "a b",
            "&amp;amp; &#xE9; &zzq;": "&amp; é &zzq;",
            "&nbsp;": "",
        },
    )


def test_summary_is_limited_to_two_sentences_and_500_characters(check):
    check(
        text.summary,
        {
            "Up 3.5%. Why? No idea.": "Up 3.5%. Why?",
            "One. Two": "One. Two",
            "😀" * 501: "😀" * 500,
        },
    )


def test_excerpt_truncates_at_sentence_or_word_boundary(check):
    cases = {
        "exactly twenty chars": "exactly twenty chars",
        "Eleven char. Then more": "Eleven char.",
        "Ten charac. Then some more": "Ten charac. Then...",
        "x" * 21: "x" * 20 + "...",
    }
    check(lambda value: text.excerpt(value, 20), cases)
    check(lambda value: text.excerpt(value, 0), {"x" * 5000: "x" * 5000})


def test_reading_time_rounds_half_to_even(check):
    check(text.reading_minutes, {0: 0, 1: 1, 329: 1, 330: 2, 550: 2, 551: 3}, INT)


def test_array_deduplication_is_case_insensitive(check):
    check(
        distinct_ignoring_case,
        [(["b", "É", "B", "a", "é"], ["b", "É", "a"]), ([], [])],
        STRING_ARRAY,
    )


def test_tags_rank_by_count_then_by_first_appearance(check):
    check(
        lambda value: analysis.rank_tags(value)["word"],
        {"zinc with gold oil pétrole gold": ["gold", "zinc", "pétrole"]},
    )


def test_topic_ties_are_broken_by_lexicon_order(check):
    cases = {
        "bank oil": "Oil Market",
        "bank loan oil oil": "Banking",
        "said": "Technology",
        "": "Business",
    }
    check(lambda value: analysis.classify_topic(value)["topic"], cases)


def test_extracts_companies_and_people(check):
    check(
        entities.companies,
        {
            "The Big Old Red River Bank Group fell": ["Big Old Red River Bank"],
            "AT&T Inc, Bank, éAcme Corp and Acme Corps": ["AT&T Inc"],
            "Acme\nCorporation": ["Acme\nCorporation"],
        },
    )
    check(
        entities.people,
        {"Jane Ann Doe Smith, Saudi Arabia, Old Banker, Jo Doé": ["Jane Ann Doe"]},
    )


def test_custom_lexicon_overrides_default_word_lists(spark):
    lexicon = Lexicon(
        positive=["hausse"],
        negative=[],
        countries=["Guinea", "Guinea Bissau", "Bissau", "Chad"],
    )
    texts = with_analysis_text(
        create_df(
            spark,
            [{"title": "Hausse in Guinea Bissau, fall in Chadwick"}],
            TABLES["article_texts"],
        )
    )
    [row] = collect_rows(
        with_mentions(with_sentiment_and_importance(texts, lexicon), lexicon)
    )
    assert (row["sentiment"], row["countries_mentioned"]) == (
        "positive",
        ["Bissau", "Guinea", "Guinea Bissau"],
    )


def test_dotted_capital_i_is_not_a_word_boundary(spark):
    texts = with_analysis_text(
        create_df(spark, [{"title": "ALİUS İeuro, İTALY"}], TABLES["article_texts"])
    )
    [row] = collect_rows(with_mentions(texts))
    assert (row["countries_mentioned"], row["currencies_mentioned"]) == (["Italy"], [])


def test_oversized_character_references_do_not_raise(check):
    # Synthetic numeric character references.
    oversized, zero_padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}233;"
    check(
        text.clean_text,
        {f"a{oversized}b{zero_padded}": "a\ufffdbé", f"&#{'0' * 5000}": "\ufffd"},
    )
    check(
        markup.anchors,
        {
            f"<a href='{zero_padded}'>{oversized}</a>": [
                {"href": "é", "anchor_text": "\ufffd"}
            ]
        },
    )


def test_json_ld_must_be_valid_json_and_may_be_double_escaped(spark):
    def build_page_fetch(words_literal: str) -> dict:
        json_ld = f'{{"@type": "Article", "headline": "A &amp;amp; B", "author": "C &amp;amp; D", "words": {words_literal}}}'
        return {
            "body": f'<script type="application/ld+json">{json_ld}</script><h1>Heading</h1>'.encode()
        }

    articles = collect_rows(
        extract_articles(
            create_df(
                spark,
                [build_page_fetch("1"), build_page_fetch("NaN")],
                TABLES["page_fetches"],
            )
        )
    )
    assert [(row["title"], row["author"]) for row in articles] == [
        ("A & B", "C &amp; D"),
        ("Heading", ""),
    ]


def test_quality_scores(spark):
    schema = record(
        title=STRING, url=STRING, publication_timestamp=STRING, content=STRING
    )
    cases = [
        (334, None),
        (497, None),
        (0, "date"),
        (97, "date"),
        (459, "date"),
        (9000, "date"),
    ]
    rows = [
        {"title": "t", "url": "u", "publication_timestamp": date, "content": "x" * size}
        for size, date in cases
    ]
    scored_rows = collect_rows(
        with_quality(create_df(spark, rows, schema), fetch_failed=expr("content = ''"))
    )
    assert [row["quality_score"] for row in scored_rows] == [
        0.57,
        0.61,
        0.36,
        0.63,
        0.72,
        1.0,
    ]
    assert scored_rows[2]["missing_fields"] == ["content", "fetch_error"]


def test_article_id_digest_length_is_configurable(check):
    def make_id_expression(digest_length):
        return lambda source: identifiers.article_id(
            source, lit("abc"), lit("2026-05-07T23:59:59Z"), digest_length
        )

    check(make_id_expression(6), {"L'Écho & Co.": "l_cho_co_20260507_a9993e"})
    check(make_id_expression(12), {"Wire": "wire_20260507_a9993e364706"})


def test_decode_page_falls_back_when_declared_charset_is_wrong(check):
    cases = {
        "é".encode(): "é",
        "é€".encode("cp1252"): "é€",
        b"\x81\xe9": "\x81é",
        "Ã©".encode(): "Ã©",
    }
    check(lambda body: decode_page(body, lit("utf-8"))["page_text"], cases, BINARY)


def test_json_must_be_exactly_one_value(check):
    valid = ["{}", " [1] ", "null", '"a"', "1e3"]
    invalid = [
        None,
        "",
        "{}{}",
        "{} x",
        "1,2",
        "1,2]",
        "[1",
        "{'a': 1}",
        '{"a": 1,}',
        "NaN",
        '"a',
    ]
    check(
        lambda value: isnotnull(parse_strict(value)),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    line = """{"metadata": 5, "quality": {"is_valid": "true", "content_length": 1.5, "quality_score": 1},
               "article": {"title": "first", "title": "last", "url": 7, "tags": ["a", 1]}}"""
    expected = {
        "source": None,
        "is_valid": None,
        "content_length": None,
        "quality_score": 1.0,
        "title": "last",
        "url": None,
        "tags": ["a", None],
    }
    parsed = with_parsed_event(
        create_df(spark, [{"line": line}], record(line=STRING)), col("line")
    )
    assert collect_rows(with_event_fields(parsed, *expected).select(*expected)) == [
        expected
    ]
