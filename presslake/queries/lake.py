"""Jobs and audits for the bronze, silver and gold layers."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from presslake.operators import gold, governance
from presslake.operators.events import parse_typed_events
from presslake.plans.bronze import audit_lines, replay, sweep_expired
from presslake.plans.collect import export_and_verify
from presslake.plans.gold import backfill_history, build_gold
from presslake.plans.publish import LAYERS, publish_layer, summarize_published_units
from presslake.plans.silver import (
    audit_silver,
    build_silver,
    compact_silver,
    merge_into_silver,
)
from presslake.queries.common import read_articles, table_location
from presslake.schemas import GOLD_SCHEMA, LONG, MESSAGE_SCHEMA, STRING, record
from presslake.session import create_temp_dir
from presslake.sources.inputs import read_repartitioned, read_table
from presslake.sources.lake import read_documents
from presslake.sources.topics import RAW_TOPIC, FolderTopic

SWEEP_TIME = datetime(2026, 3, 1, tzinfo=UTC)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each article's first valid event to a silver run and return its rows."""
    return build_silver(
        table_location(spark, data_dir, "bronze_lines"), create_temp_dir(spark)
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert articles that are not yet in silver and return all articles with their ``origin``."""
    history = table_location(spark, data_dir, "silver_articles")
    added = merge_into_silver(
        table_location(spark, data_dir, "bronze_lines"),
        create_temp_dir(spark),
        history=history,
    )
    columns = "source url title publication_timestamp sentiment sentiment_score is_valid bronze_object".split()
    existing = read_articles(spark, data_dir).selectExpr(
        "article_id", "'existing' AS origin", *columns
    )
    return existing.union(added.selectExpr("article_id", "'added'", *columns))


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all silver runs into one table and return each article's retained row and whether it changed later."""
    return compact_silver(
        read_table(spark, data_dir, "silver_articles"), create_temp_dir(spark)
    ).select(
        "article_id",
        "silver_object",
        "line_no",
        "source",
        "url",
        "title",
        "sentiment",
        "quality_score",
        "version_count",
        "changed",
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold snapshot of all silver runs and return the stored document as one row."""
    document = build_gold(
        table_location(spark, data_dir, "silver_articles"), create_temp_dir(spark)
    )
    return read_documents(document).select(*GOLD_SCHEMA.names)


def gold_metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all values of each of the nine metrics."""
    return gold.rank_counts(gold.count_metric_values(read_articles(spark, data_dir)))


def gold_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top article counts as of the end of each scraping day and return the written table."""
    return backfill_history(
        table_location(spark, data_dir, "silver_articles"), create_temp_dir(spark)
    )


def bronze_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines excluded from silver and return line counts per object and outcome."""
    return audit_lines(
        table_location(spark, data_dir, "bronze_lines"), create_temp_dir(spark)
    )


def bronze_retention_sweep(
    spark: SparkSession, data_dir: str, sweep_time: datetime = SWEEP_TIME
) -> DataFrame:
    """Copy the lines still within their retention period and return the retention outcome for each object."""
    output = create_temp_dir(spark) / "bronze_lines.parquet"
    return sweep_expired(
        table_location(spark, data_dir, "bronze_lines"), output, sweep_time
    )


def replay_bronze_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze events to a file-backed topic and return the messages with their source object and line number."""
    topic = FolderTopic(create_temp_dir(spark))
    replay(table_location(spark, data_dir, "bronze_lines"), topic)
    messages = topic.messages(record(MESSAGE_SCHEMA, object_name=STRING, line_no=LONG))
    return messages.select(
        "object_name", "line_no", "topic", "message_key", "message_value"
    )


def batch_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as JSON arrays and as JSON Lines, then read both back and return their control totals."""
    return export_and_verify(
        parse_typed_events(read_repartitioned(spark, data_dir, "bronze_lines")),
        create_temp_dir(spark),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's occurrences in the raw topic, bronze and silver."""
    return governance.reconcile_layers(
        read_repartitioned(spark, data_dir, "news_messages").filter(
            col("topic") == RAW_TOPIC
        ),
        read_repartitioned(spark, data_dir, "bronze_lines"),
        read_table(spark, data_dir, "silver_articles"),
    )


def article_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that are dropped because their short article ID collides with that of an earlier URL."""
    return governance.find_id_collisions(read_table(spark, data_dir, "silver_articles"))


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article completeness by source and ingestion mode, with subtotals."""
    return governance.build_quality_scorecard(read_articles(spark, data_dir))


def silver_governance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each article's completeness, validity and lineage, and return the stored audit results."""
    return audit_silver(
        table_location(spark, data_dir, "silver_articles"), create_temp_dir(spark)
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw events' groups and fields by JSON type, and whether each matches the declared schema."""
    return governance.detect_schema_drift(
        read_repartitioned(spark, data_dir, "bronze_lines")
    )


def lake_to_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three layers without file renames, then read each unit back and return its control totals."""
    store, summaries = create_temp_dir(spark), []
    for name, table in {
        "bronze": "bronze_lines",
        "silver": "silver_articles",
        "gold": "gold_snapshots",
    }.items():
        publish_layer(
            LAYERS[name], table_location(spark, data_dir, table), store / name
        )
        summaries.append(
            summarize_published_units(LAYERS[name], store / name).select(
                lit(name).alias("layer"), "*"
            )
        )
    return reduce(DataFrame.union, summaries)
