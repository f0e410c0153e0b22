"""Monitoring reports for the collector and the message topic."""

from pyspark.sql import DataFrame, SparkSession

from presslake.operators import monitoring
from presslake.sources.inputs import read_repartitioned, read_table


def source_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily fetches and failures by source and document type, to detect sources blocking the collector."""
    tables = (
        read_table(spark, data_dir, name) for name in ("index_fetches", "page_fetches")
    )
    return monitoring.summarize_fetch_health(*tables)


def topic_partition_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic partition's offset range and counts of messages, redeliveries and undecodable messages."""
    return monitoring.summarize_topic_partitions(
        read_repartitioned(spark, data_dir, "news_messages")
    )


def word_list_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon-based topic and tone labels with editor labels."""
    return monitoring.compute_label_agreement(
        read_repartitioned(spark, data_dir, "article_texts")
    )
