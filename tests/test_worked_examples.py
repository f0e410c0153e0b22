"""Tests for marts, trends and monitoring reports using small tables with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from presslake.plans.warehouse import upsert_runs
from presslake.queries import archive, monitoring
from presslake.schemas import GOLD_DELIVERY_SCHEMA
from presslake.sources.warehouse import Warehouse
from tests.support import create_df, utc, collect_sorted_values, write_tables


def collect_all_values(df) -> list[tuple]:
    return collect_sorted_values(df, *df.columns)


def february_date(day: int) -> date:
    return date(2026, 2, day)


@pytest.fixture(scope="module")
def articles_dir(tmp_path_factory) -> str:
    """Write sample articles. February 2 and 9 are Mondays. The last row has a duplicate ID and must be ignored."""
    rows = [
        ("a", 2, "A", "Oil", 1.0, 0.75, ["x", "x"], ["Acme"]),
        ("b", 2, "B", "Oil", 0.0, 0.25, ["x"], ["Acme", " "]),
        ("c", 8, "A", "Oil", None, 1.0, [], ["Acme"]),
        ("d", 9, "A", "Oil", -0.5, 1.0, ["x", "y"], ["Acme"]),
        ("e", 9, None, None, 0.5, 0.0, ["y", "x"], ["Acme"]),
        ("a", 9, "B", "Oil", -1.0, 1.0, ["y"], ["Other"]),
    ]
    columns = (
        "source",
        "topic",
        "sentiment_score",
        "importance_score",
        "tags",
        "companies_mentioned",
    )
    articles = [
        {
            "article_id": article_id,
            "line_no": line_no,
            "scraping_timestamp": f"{february_date(day)}T23:59:59Z",
        }
        | dict(zip(columns, values))
        for line_no, (article_id, day, *values) in enumerate(rows)
    ]
    return write_tables(tmp_path_factory.mktemp("articles"), silver_articles=articles)


def test_topic_trends(spark, articles_dir):
    assert collect_all_values(archive.daily_topic_trends(spark, articles_dir)) == [
        (february_date(2), "Oil", 2, 1.0, 0.5, 2, True),
        (february_date(8), "Oil", 1, 1.0, None, 3, True),
        (february_date(9), "Oil", 1, 0.5, -0.5, 2, True),
        (february_date(9), "unknown", 1, 0.5, 0.5, 1, False),
    ]


def test_trending_tags(spark, articles_dir):
    assert collect_all_values(archive.trending_tags(spark, articles_dir)) == [
        (february_date(2), 1, "x", 2, 0, 2.0),
        (february_date(9), 1, "y", 2, 0, 2.0),
        (february_date(9), 2, "x", 2, 2, 14 / 9),
    ]


def test_company_sentiment_series_and_source_bias(spark, articles_dir):
    assert collect_all_values(
        archive.company_sentiment_series(spark, articles_dir)
    ) == [
        ("Acme", february_date(2), 3, 2, 0.75, None),
        ("Acme", february_date(9), 2, 1, -0.5, 0.75),
    ]
    assert collect_all_values(archive.source_tone_bias(spark, articles_dir)) == [
        ("A", 2, 0.25, 1, 1.0),
        ("B", 1, 0.0, 1, -1.0),
        ("unknown", 1, 0.5, 0, None),
    ]


def test_marts(spark, folder):
    def build_counts(**counts_by_value: int) -> list[dict]:
        return [
            {"value": value, "count": count} for value, count in counts_by_value.items()
        ]

    latest_valid_snapshot = {
        "record_count": 3,
        "articles_by_source": build_counts(A=2, B=1),
        "articles_by_topic": [
            *build_counts(Oil=1, unknown=1),
            {"value": None, "count": 1},
        ],
        "top_companies": build_counts(Acme=2),
        "average_sentiment_by_source": [
            {"source": "A", "average_sentiment_score": 0.12345, "article_count": 2}
        ],
    }
    deliveries = [
        {
            "delivery_id": 1,
            "generated_at": "2026-02-01T10:00:00Z",
            "top_tags": build_counts(replaced=1),
        },
        {
            "delivery_id": 2,
            "generated_at": "2026-02-01T11:00:00+01:00",
            **latest_valid_snapshot,
        },
        {"delivery_id": 3, "generated_at": "2026-02-01T10:00:00Z", "record_count": -1},
        {
            "delivery_id": 4,
            "generated_at": "2026-01-01",
            "articles_by_sentiment": build_counts(neutral=4),
        },
    ]
    warehouse = Warehouse(folder)
    upsert_runs(create_df(spark, deliveries, GOLD_DELIVERY_SCHEMA), warehouse)
    generated_at = utc("2026-02-01T10:00")
    one_third = Decimal("0.3333")
    two_thirds = Decimal("0.6667")
    expected = {
        "mart_source_performance": [
            (generated_at, "A", 2, Decimal("0.1235"), two_thirds),
            (generated_at, "B", 1, None, one_third),
        ],
        "mart_topic_distribution": [
            (generated_at, "Oil", 1, one_third),
            (generated_at, "unknown", 2, two_thirds),
        ],
        "mart_sentiment_mix": [(utc("2026-01-01"), "neutral", 4, None)],
        "mart_entity_leaderboard": [(generated_at, "company", "Acme", 2)],
    }
    assert {
        name: collect_all_values(warehouse.view(name)) for name in expected
    } == expected
    assert collect_sorted_values(
        warehouse.view("vw_latest_gold_run"), "delivery_id", "engine"
    ) == [(2, "unknown")]


def test_monitoring_reports(spark, tmp_path):
    timestamp = utc("2026-02-01T23:59:59")
    fetch_results = [
        (b"", "ignored"),
        (None, "timeout"),
        (None, "403"),
        (None, ""),
        (None, None),
    ]
    messages = [(7, b"{}"), (7, b"{}"), (7, b"{}"), (9, None)]
    data_dir = write_tables(
        tmp_path,
        index_fetches=[{"source": "A", "polled_at": timestamp, "kind": "feed"}],
        page_fetches=[
            {"source": "A", "fetched_at": timestamp, "body": body, "fetch_error": error}
            for body, error in fetch_results
        ],
        news_messages=[
            {
                "topic": "t",
                "partition_no": 0,
                "offset_no": offset,
                "message_value": payload,
            }
            for offset, payload in messages
        ],
        article_texts=[
            {"title": title, "editor_tone": "positive"}
            for title in ("gains", "rally", "surge", "loss")
        ],
    )
    assert collect_all_values(monitoring.source_fetch_health(spark, data_dir)) == [
        ("A", february_date(1), "feed", 1, 1, None),
        ("A", february_date(1), "page", 5, 4, "403"),
    ]
    assert collect_all_values(monitoring.topic_partition_flow(spark, data_dir)) == [
        ("t", 0, 7, 9, None, 2, 2, 1)
    ]
    assert collect_all_values(monitoring.word_list_agreement(spark, data_dir)) == [
        ("tone", "positive", "negative", 1, 0.25),
        ("tone", "positive", "positive", 3, 0.75),
    ]
