"""Queries that run the collectors and the scheduled pipeline on fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from presslake.operators.collection import build_failed_fetch_records
from presslake.plans import collect
from presslake.plans.hourly import HourlyPipeline
from presslake.queries.common import table_location
from presslake.queries.discovery import poll_candidates
from presslake.session import create_temp_dir
from presslake.sources.inputs import read_catalogue, read_table
from presslake.sources.json_files import read_events
from presslake.sources.seen import SeenUrlStore
from presslake.sources.topics import FolderTopic
from presslake.streaming.collector import Collector


def _export_and_read_back(events: DataFrame) -> DataFrame:
    return read_events(
        collect.export_run(events, create_temp_dir(events.sparkSession)),
        schema=events.schema,
    )


def collect_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one event per candidate per poll as JSON Lines and return the main event fields."""
    return _export_and_read_back(collect.collect_events(spark, data_dir)).select(
        "source",
        "polled_at",
        "article.url",
        "metadata.article_id",
        "article.title",
        "article.subtitle",
        "article.author",
        "article.publication_timestamp",
        "article.category",
        "article.content",
        "article.tags",
        "analytics.sentiment",
        "analytics.topic",
        "entities.companies_mentioned",
        "quality.is_valid",
        "quality.quality_score",
    )


def enrich_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one event per archived article as JSON Lines and return the full events."""
    return _export_and_read_back(collect.enrich_archive(spark, data_dir))


def collect_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all polls through the collector and return one logged event per previously unseen URL."""
    work_dir = create_temp_dir(spark)
    collector = Collector(data_dir, work_dir / "collector")
    collector.run(FolderTopic(work_dir / "topic"))
    return collector.emitted().select(
        "url",
        "source",
        "polled_at",
        "position",
        "metadata.article_id",
        "metadata.ingestion_mode",
        "article.title",
        "article.publication_timestamp",
        "analytics.sentiment",
        "analytics.topic",
        "quality.is_valid",
        "quality.quality_score",
    )


def failed_fetch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a placeholder record for each candidate whose page could not be fetched."""
    candidates = poll_candidates(spark, data_dir)
    pages = read_table(spark, data_dir, "page_fetches")
    return build_failed_fetch_records(
        candidates, pages, read_catalogue(spark, data_dir)
    ).select(
        "source",
        "polled_at",
        "url",
        "title",
        "publication_timestamp",
        "author",
        "language",
        "reading_time_minutes",
        "is_valid",
        "missing_fields",
        "quality_score",
    )


def seen_urls_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all attempted URLs into the seen URLs and save the result as the collector's new state."""
    state = SeenUrlStore(
        create_temp_dir(spark), initial=table_location(spark, data_dir, "seen_urls")
    )
    return collect.merge_seen_urls(state, read_table(spark, data_dir, "page_fetches"))


def scheduled_end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on an empty lake and return the metric counts loaded into the warehouse."""
    pipeline = HourlyPipeline(data_dir, create_temp_dir(spark))
    pipeline.run(retry_delay=0)
    counts = pipeline.warehouse.table("dw_metric_counts").join(
        pipeline.warehouse.view("vw_latest_gold_run"), "run_id"
    )
    return counts.select("metric_name", "value", "article_count", "record_count")
