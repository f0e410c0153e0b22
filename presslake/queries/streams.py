"""Streaming jobs, each run to completion over the recorded messages of the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.operators.events import with_parsed_event, with_event_fields
from presslake.queries.common import table_location
from presslake.session import create_temp_dir
from presslake.sources.topics import FolderTopic
from presslake.streaming import live
from presslake.streaming.bronze import BronzeWriter


def _topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(table_location(spark, data_dir, "news_messages"))


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, kind: type[live.LiveTable]
) -> DataFrame:
    table = kind(create_temp_dir(spark))
    table.run(_topic(spark, data_dir))
    return table.read()


def messages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into bronze and read back all ingested messages."""
    writer = BronzeWriter(create_temp_dir(spark), _topic(spark, data_dir))
    writer.run()
    bronze_df = with_event_fields(
        with_parsed_event(writer.landed(), col("event_json")), "article_id"
    )
    return bronze_df.select(
        "partition_no", "offset_no", "article_id", "event_json", "landing_hour"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undecodable messages with their partition, offset and failure reason."""
    return _run_stream_to_completion(spark, data_dir, live.DeadLetterTable).selectExpr(
        "partition_no",
        "offset_no",
        "sent_at",
        "message_key",
        "reason",
        "bigint(length(message_value)) AS byte_count",
    )


def stream_first_seen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest event and the message count for each URL on the topic."""
    return _run_stream_to_completion(spark, data_dir, live.UrlRegistry)


def stream_silver_and_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver and gold directly from the topic and return the top gold metric counts."""
    return _run_stream_to_completion(spark, data_dir, live.LiveGold)


def stream_topic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news volume and sentiment per topic in hourly windows, including late events."""
    return _run_stream_to_completion(spark, data_dir, live.TopicWindows)


def stream_company_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of coverage per company, including late events."""
    return _run_stream_to_completion(spark, data_dir, live.CompanyBursts)
