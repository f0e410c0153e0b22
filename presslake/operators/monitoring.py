"""Operational reports for the collector: fetch failures, topic partition statistics and lexicon accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from presslake.functions.analysis import classify_topic
from presslake.functions.dates import to_utc_date
from presslake.lexicon import FINANCE, Lexicon
from presslake.operators.enrichment import (
    with_analysis_text,
    with_sentiment_and_importance,
)
from presslake.operators.events import decode_messages


def summarize_fetch_health(
    index_fetches: DataFrame, page_fetches: DataFrame
) -> DataFrame:
    """Count fetches and failures per source, UTC day and document kind, and report the most common error.

    Feeds, listings and sitemaps record no error message, so ``top_error`` is only set for pages.
    """
    failed_sql = "body IS NULL AS failed"
    fetches = page_fetches.selectExpr(
        "source", "fetched_at", "'page' AS kind", failed_sql, "fetch_error"
    ).unionByName(
        index_fetches.selectExpr(
            "source", "polled_at AS fetched_at", "kind", failed_sql
        ),
        allowMissingColumns=True,
    )
    error = expr("if(failed, nullif(fetch_error, ''), NULL) AS error")
    per_error = fetches.groupBy(
        "source", to_utc_date("fetched_at").alias("day"), "kind", error
    ).agg(expr("count(*) AS fetches"), expr("count_if(failed) AS failures"))
    return per_error.groupBy("source", "day", "kind").agg(
        expr("sum(fetches) AS fetch_count"),
        expr("sum(failures) AS failed_count"),
        expr(
            "min_by(error, struct(-failures, error)) FILTER (WHERE error IS NOT NULL) AS top_error"
        ),
    )


def summarize_topic_partitions(deliveries: DataFrame) -> DataFrame:
    """Report each topic partition's offset range and its counts of distinct, redelivered and undecodable messages."""
    messages = (
        decode_messages(deliveries)
        .groupBy("topic", "partition_no", "offset_no", "sent_at", "reason")
        .agg(expr("count(*) - 1 AS repeats"))
    )
    return messages.groupBy("topic", "partition_no").agg(
        expr("min(offset_no) AS first_offset"),
        expr("max(offset_no) AS last_offset"),
        expr("max(sent_at) AS last_sent_at"),
        expr("count(*) AS message_count"),
        expr("sum(repeats) AS redelivery_count"),
        expr("count(reason) AS undecodable_count"),
    )


def compute_label_agreement(texts: DataFrame, lexicon: Lexicon = FINANCE) -> DataFrame:
    """Build a confusion matrix of editor labels against lexicon-based labels, for both topic and tone."""
    labelled = with_analysis_text(
        texts.filter("editor_topic IS NOT NULL OR editor_tone IS NOT NULL")
    )
    predictions = with_sentiment_and_importance(labelled, lexicon).withColumn(
        "topic", classify_topic(col("lowered"), lexicon)["topic"]
    )
    label_pairs = predictions.selectExpr(
        "stack(2, 'topic', editor_topic, topic, 'tone', editor_tone, sentiment) AS (aspect, editor_label, rule_label)"
    )
    counts = (
        label_pairs.filter("editor_label IS NOT NULL")
        .groupBy(label_pairs.columns)
        .agg(expr("count(*) AS article_count"))
    )
    share_sql = "article_count / sum(article_count) OVER (PARTITION BY aspect, editor_label) AS share_of_label"
    return counts.selectExpr("*", share_sql)
