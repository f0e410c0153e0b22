"""Batch collection jobs that convert fetched pages or archived texts into event files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, to_json

from presslake.operators.collection import (
    enrich_recurring_candidates,
    build_poll_events,
    get_latest_candidate_fetches,
    with_page_bodies,
)
from presslake.operators.discovery import POLL_LIMIT, document_links, poll_candidates
from presslake.operators.enrichment import EventOptions, build_archive_events
from presslake.operators.events import compute_control_totals
from presslake.operators.rows import with_row_number
from presslake.session import checkpoint_reliably, small_python_batches
from presslake.sources.files import Location, escape_glob
from presslake.sources.inputs import read_catalogue, read_repartitioned, read_table
from presslake.sources.json_files import (
    MICROSECOND_TIMESTAMP_FORMAT,
    publish_json,
    read_events,
    format_file_timestamp,
)
from presslake.sources.seen import SeenUrlStore


def discover_candidates(
    spark: SparkSession, data_dir: str, poll_limit: int = POLL_LIMIT
) -> DataFrame:
    """Return the candidate articles to fetch for each poll in ``data_dir``."""
    fetches = read_repartitioned(spark, data_dir, "index_fetches")
    sources = read_catalogue(spark, data_dir)
    with small_python_batches(spark):
        documents = checkpoint_reliably(document_links(fetches, sources, poll_limit))
    return poll_candidates(documents, poll_limit)


def collect_events(
    spark: SparkSession,
    data_dir: str,
    poll_limit: int = POLL_LIMIT,
    options: EventOptions = EventOptions(),
) -> DataFrame:
    """Build one event per candidate article for each poll in ``data_dir``."""
    sources = read_catalogue(spark, data_dir)
    candidates = checkpoint_reliably(discover_candidates(spark, data_dir, poll_limit))
    fetches = read_table(spark, data_dir, "page_fetches")
    latest_fetches = get_latest_candidate_fetches(
        candidates, fetches.filter("body IS NOT NULL").select("url", "fetch_id")
    )
    pages = with_page_bodies(checkpoint_reliably(latest_fetches), fetches)
    return build_poll_events(
        enrich_recurring_candidates(candidates, pages, sources, options), options
    )


def enrich_archive(
    spark: SparkSession, data_dir: str, options: EventOptions = EventOptions()
) -> DataFrame:
    """Build an event for each previously extracted article in ``data_dir``."""
    return build_archive_events(
        read_repartitioned(spark, data_dir, "article_texts"),
        read_catalogue(spark, data_dir),
        options,
    )


def export_run(
    events: DataFrame, output: Location, file_format: str = "jsonl"
) -> Location:
    """Write events to a timestamped run under ``output``, preserving columns outside the event field groups."""
    json_rows = events.select(
        to_json(
            struct("*"),
            {
                "ignoreNullFields": "false",
                "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
            },
        )
    )
    with small_python_batches(events.sparkSession):
        return publish_json(
            json_rows,
            output / f"events_{format_file_timestamp(datetime.now(UTC))}",
            file_format,
        )


def export_and_verify(events: DataFrame, output: Location) -> DataFrame:
    """Export events as JSONL and JSON, read both back, and return the control totals for each format."""
    jsonl_run = export_run(events, output / "jsonl")
    json_run = publish_json(
        events.sparkSession.read.text(escape_glob(jsonl_run.path)),
        output / "json/events",
        "json",
    )

    def read_export(run: Location, file_format: str) -> DataFrame:
        return read_events(run, file_format).withColumn("file_format", lit(file_format))

    return compute_control_totals(
        read_export(jsonl_run, "jsonl").union(read_export(json_run, "json")),
        "file_format",
    )


def merge_seen_urls(store: SeenUrlStore, attempts: DataFrame) -> DataFrame:
    """Overwrite ``store`` with the sorted, deduplicated union of its URLs and those in ``attempts``.

    Returns the merged URLs with an ``is_new`` flag and their ``position`` in the saved order.
    """
    flagged_urls = (
        store.read()
        .selectExpr("url", "false AS is_new")
        .union(attempts.selectExpr("url", "true"))
    )
    merged = with_row_number(
        flagged_urls.groupBy("url").agg(expr("every(is_new) AS is_new")), ["url"]
    )
    store.replace(merged)
    return merged
