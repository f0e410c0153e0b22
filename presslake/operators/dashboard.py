"""Compute dashboard metrics for any number of snapshots at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import contains, explode, lower, struct

from presslake.functions.text import join_text
from presslake.functions.values import let, text_array
from presslake.operators.checks import (
    CHECK_STATUS_FIELDS,
    sum_counts_sql,
    with_checks,
    with_summary,
)
from presslake.operators.rows import explode_with_position
from presslake.schemas import COUNT_SECTIONS, GOLD_SCHEMA, LONG, STRING, record

CHECK_SUMMARY_SCHEMA = record(
    total_checks=LONG,
    passed_checks=LONG,
    failed_errors=LONG,
    failed_warnings=LONG,
    status=STRING,
)
MAX_PASSED_CHECKS_SHOWN = 6


def documents(snapshots: DataFrame) -> DataFrame:
    """Build the dashboard payload for each delivery: the snapshot, its checks and their summary."""
    return with_summary(with_checks(snapshots)).select(
        "delivery_id",
        struct(*GOLD_SCHEMA.names).alias("gold"),
        struct("checks", struct(*CHECK_SUMMARY_SCHEMA.names).alias("summary")).alias(
            "quality"
        ),
    )


def compute_kpis(snapshots: DataFrame) -> DataFrame:
    """Compute the headline KPIs for each snapshot."""
    return with_summary(
        with_checks(snapshots, fields=["status", "severity"])
    ).selectExpr(
        "delivery_id",
        "coalesce(record_count, 0) AS record_count",
        """try_cast(floor(try_cast(coalesce(average_quality_score, 0) AS DECIMAL(33, 19)) * 100 + 0.5)
                    AS BIGINT) AS quality_percent""",
        "coalesce(array_size(articles_by_source), 0) AS source_count",
        "coalesce(nullif(get(articles_by_topic, 0).value, ''), 'n/a') AS top_topic",
        "passed_checks",
        "total_checks",
        "failed_errors + failed_warnings AS failed_checks",
    )


def build_chart_bars(snapshots: DataFrame) -> DataFrame:
    """Build each chart's bars, scaled to its largest count. A minimum width of 2 percent keeps small bars visible."""
    sections = snapshots.unpivot(
        ["delivery_id"], list(COUNT_SECTIONS), "section", "entries"
    ).selectExpr(
        "*",
        f"{sum_counts_sql('entries.count')} AS section_total",
        "greatest(array_max(entries.count), 1) AS longest",
    )
    return explode_with_position(
        sections, ["delivery_id", "section", "section_total", "longest"], "entries"
    ).selectExpr(
        "delivery_id",
        "section",
        "position",
        "value",
        "coalesce(count, 0) AS article_count",
        "section_total",
        "greatest(100D * count / longest, 2D) AS width_percent",
    )


def build_donut_slices(snapshots: DataFrame) -> DataFrame:
    """Compute the start and end percentage of each slice in the sentiment donut chart."""
    totals_df = snapshots.selectExpr(
        "*",
        "articles_by_sentiment.count AS counts",
        f"coalesce(nullif({sum_counts_sql('articles_by_sentiment.count')}, 0), 1) AS whole",
    )
    return explode_with_position(
        totals_df, ["delivery_id", "counts", "whole"], "articles_by_sentiment"
    ).selectExpr(
        "delivery_id",
        "position",
        "value AS sentiment",
        "coalesce(count, 0) AS article_count",
        f"100D * {sum_counts_sql('slice(counts, 1, position - 1)')} / whole AS start_percent",
        f"100D * {sum_counts_sql('slice(counts, 1, position)')} / whole AS end_percent",
    )


def select_display_checks(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's failed checks, or its first few checks if none failed."""
    display_checks_sql = f"""if(array_contains(checks.status, 'failed'),
                   filter(checks, c -> c.status = 'failed'),
                   slice(checks, 1, {MAX_PASSED_CHECKS_SHOWN}))"""
    return with_checks(snapshots, fields=CHECK_STATUS_FIELDS).selectExpr(
        "delivery_id", f"inline({display_checks_sql})"
    )


def get_source_scores(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's average sentiment per source, rounded to three decimal places."""
    return explode_with_position(
        snapshots, ["delivery_id"], "average_sentiment_by_source"
    ).selectExpr(
        "delivery_id",
        "position",
        "coalesce(source, '') AS source",
        "coalesce(article_count, 0) AS article_count",
        "round(coalesce(average_sentiment_score, 0), 3) AS score",
    )


def search(articles: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` and article whose source, topic, sentiment or title contains it, ignoring case."""
    terms = text_array(dict.fromkeys(query.strip().lower() for query in queries))
    searchable_text = lower(join_text("source", "topic", "sentiment", "title"))
    matched_terms = let(
        searchable_text, lambda text: F.filter(terms, lambda term: contains(text, term))
    )
    return articles.select(explode(matched_terms).alias("term"), "*")
