"""Command-line interface: ``python -m presslake <job> ...``. Paths can be any Hadoop-compatible URI."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from presslake.functions.identifiers import DIGEST_LENGTH
from presslake.functions.text import CONTENT_LIMIT
from presslake.lexicon import Lexicon
from presslake.operators.dashboard import search
from presslake.operators.discovery import POLL_LIMIT
from presslake.operators.enrichment import EventOptions
from presslake.operators.gold import TOP_LIMIT
from presslake.operators.governance import detect_schema_drift
from presslake.operators.marts import VIEWS
from presslake.operators.silver import deduplicate_articles
from presslake.plans import bronze, collect, gold, silver
from presslake.plans.hourly import RETRY_DELAY_SECONDS, STAGES, HourlyPipeline
from presslake.plans.models import LABEL_COLUMNS, EditorLabelClassifier
from presslake.plans.publish import LAYERS, publish_layer
from presslake.plans.warehouse import export_dashboard, load_gold
from presslake.queries.catalogue import QUERIES
from presslake.session import build_session
from presslake.sources.files import Location
from presslake.sources.inputs import BYTES_PER_BATCH, read_repartitioned, read_table
from presslake.sources.json_files import FILE_FORMATS
from presslake.sources.lake import read_bronze, read_silver, read_snapshots
from presslake.sources.topics import RAW_TOPIC, FolderTopic, KafkaTopic, Topic
from presslake.sources.versions import VersionStore
from presslake.sources.warehouse import Warehouse
from presslake.streaming import live
from presslake.streaming.bronze import FLUSH_SECONDS, BronzeWriter
from presslake.streaming.collector import POLL_SECONDS, STREAM_POLL_LIMIT, Collector

type Arguments = argparse.Namespace
type Option = tuple[str, dict]
type Job = Callable[[SparkSession, Arguments], int | None]

_JOB_REGISTRY: dict[str, tuple[Job, tuple[Option, ...]]] = {}

_LIVE_TABLES = {
    "quarantine": live.DeadLetterTable,
    "urls": live.UrlRegistry,
    "topic-windows": live.TopicWindows,
    "company-bursts": live.CompanyBursts,
    "gold": live.LiveGold,
}


def _register_job(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOB_REGISTRY[name] = job, options
        return job

    return register


def _option(flag: str, description: str, **settings: object) -> Option:
    return flag, {"help": description, **settings}


def _path(flag: str, description: str) -> Option:
    return _option(flag, description, required=True)


def _int_option(flag: str, description: str, default: int) -> Option:
    return _option(
        flag, f"{description} (default: {default})", type=int, default=default
    )


_DATA_OPTION = _path("--data", "folder of the input tables")
_BRONZE_INPUT_OPTION = _path(
    "--input", "folder of bronze .jsonl objects, or a .parquet table of their lines"
)
_SILVER_INPUT_OPTION = _path(
    "--input", "folder of silver runs, or a .parquet table of their rows"
)
_GOLD_INPUT_OPTION = _path(
    "--input", "gold JSON document, folder of them, or a .parquet table of deliveries"
)
_OUTPUT_OPTION = _path("--output", "where to write")
_WAREHOUSE_OPTION = _path("--warehouse", "folder of the warehouse")
_TOP_LIMIT_OPTION = _int_option("--top-limit", "entries in each list", TOP_LIMIT)
_ROWS_OPTION = _int_option("--rows", "rows to print", 20)
_FORMAT_OPTION = _option(
    "--format", "JSON Lines or JSON arrays", choices=FILE_FORMATS, default="jsonl"
)
_ONCE_OPTION = _option("--once", "drain what is there and stop", action="store_true")
_JOURNAL_OPTION = _option(
    "--journal", "record what each snapshot does to the warehouse", action="store_true"
)
_EVENT_OPTIONS = (
    _int_option(
        "--content-limit", "characters of content to store; 0 keeps all", CONTENT_LIMIT
    ),
    _int_option(
        "--digest-length",
        "hex digits of the URL digest in an article id",
        DIGEST_LENGTH,
    ),
    _option(
        "--lexicon",
        "local JSON file of word lists to use instead of the built-in ones",
        type=Path,
    ),
)
_TOPIC_OPTIONS = (
    _option(
        "--topic", f"name of the event topic (default: {RAW_TOPIC})", default=RAW_TOPIC
    ),
    _option("--kafka", "bootstrap servers, if the topic is on Kafka"),
    _option("--topic-folder", "folder or .parquet table of messages, if it is not"),
    _int_option(
        "--bytes-per-batch",
        "most bytes of a topic folder to read at a time",
        BYTES_PER_BATCH,
    ),
)


def _topic(
    spark: SparkSession,
    args: Arguments,
    default_folder: str | None = None,
    **kafka_settings: object,
) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, **kafka_settings)
    if folder := args.topic_folder or default_folder:
        return FolderTopic(Location(spark, folder), args.topic, args.bytes_per_batch)
    raise SystemExit("give --kafka or --topic-folder")


def _build_event_options(args: Arguments, ingestion_mode: str) -> EventOptions:
    word_lists = json.loads(args.lexicon.read_bytes()) if args.lexicon else {}
    return EventOptions(
        ingestion_mode, args.content_limit, args.digest_length, Lexicon(**word_lists)
    )


def _get_io_locations(
    spark: SparkSession, args: Arguments
) -> tuple[Location, Location]:
    return Location(spark, args.input), Location(spark, args.output)


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=60)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@_register_job(
    "run",
    _DATA_OPTION,
    _path("--lake", "folder of all zones, the warehouse and the dashboard export"),
    _option(
        "--stage",
        "run only this stage; may be repeated",
        choices=STAGES,
        action="append",
    ),
    _int_option("--poll-limit", "articles per source and poll", STREAM_POLL_LIMIT),
    _int_option(
        "--retry-delay",
        "seconds before a failed stage's one retry",
        RETRY_DELAY_SECONDS,
    ),
    _TOP_LIMIT_OPTION,
    _JOURNAL_OPTION,
    *_EVENT_OPTIONS,
    *_TOPIC_OPTIONS,
)
def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the five pipeline stages, from collection to the warehouse load."""
    topic = _topic(spark, args, default_folder=f"{args.lake}/topic")
    options = _build_event_options(args, "streaming")
    lake = Location(spark, args.lake)
    pipeline = HourlyPipeline(
        args.data, lake, topic, args.poll_limit, args.top_limit, options, args.journal
    )
    pipeline.run(args.stage or STAGES, args.retry_delay)


@_register_job(
    "collect",
    _DATA_OPTION,
    _OUTPUT_OPTION,
    _FORMAT_OPTION,
    _int_option("--poll-limit", "articles per source and poll", POLL_LIMIT),
    *_EVENT_OPTIONS,
)
def _run_collect(spark: SparkSession, args: Arguments) -> None:
    """Write an event for each article discovered by polling."""
    events_df = collect.collect_events(
        spark, args.data, args.poll_limit, _build_event_options(args, "batch")
    )
    print(collect.export_run(events_df, Location(spark, args.output), args.format))


@_register_job("enrich", _DATA_OPTION, _OUTPUT_OPTION, _FORMAT_OPTION, *_EVENT_OPTIONS)
def _run_enrich(spark: SparkSession, args: Arguments) -> None:
    """Write an event for each article in an archive of extracted texts."""
    events_df = collect.enrich_archive(
        spark, args.data, _build_event_options(args, "batch")
    )
    print(collect.export_run(events_df, Location(spark, args.output), args.format))


@_register_job(
    "collect-stream",
    _DATA_OPTION,
    _path(
        "--state", "folder of the event log, the seen URLs and the stream's progress"
    ),
    _option("--already-seen", "JSON list or .parquet table of URLs never to emit"),
    _int_option("--poll-limit", "articles per source and poll", STREAM_POLL_LIMIT),
    _int_option("--every", "seconds between looks for new polls", POLL_SECONDS),
    _int_option(
        "--poll-bytes",
        "most bytes of polls to read at a time; 0 if a poll may span files",
        BYTES_PER_BATCH,
    ),
    _ONCE_OPTION,
    *_EVENT_OPTIONS,
    *_TOPIC_OPTIONS,
)
def _run_collect_stream(spark: SparkSession, args: Arguments) -> None:
    """Publish one event to the topic for each newly discovered URL."""
    already_seen = args.already_seen and Location(spark, args.already_seen)
    options = _build_event_options(args, "streaming")
    state = Location(spark, args.state)
    collector = Collector(
        args.data, state, args.poll_limit, options, already_seen, args.poll_bytes
    )
    collector.run(
        _topic(spark, args), None if args.once else args.every
    ).awaitTermination()


@_register_job(
    "merge-seen", _DATA_OPTION, _path("--state", "the streaming collector's folder")
)
def _run_merge_seen(spark: SparkSession, args: Arguments) -> None:
    """Mark all previously requested page URLs as seen."""
    state = Collector(args.data, Location(spark, args.state)).seen
    merged_df = collect.merge_seen_urls(
        state, read_table(spark, args.data, "page_fetches")
    )
    print(merged_df.filter("is_new").count(), "URLs added")


@_register_job(
    "bronze",
    _OUTPUT_OPTION,
    _int_option(
        "--batch-size",
        "waiting Kafka messages that start a flush",
        KafkaTopic.batch_size,
    ),
    _int_option("--flush-seconds", "longest wait before a flush", FLUSH_SECONDS),
    _option(
        "--object-size",
        "most messages in one object (default: as many as fit its bytes)",
        type=int,
    ),
    _option(
        "--start-at",
        "where a new Kafka stream begins",
        choices=("earliest", "latest"),
        default="earliest",
    ),
    _ONCE_OPTION,
    *_TOPIC_OPTIONS,
)
def _run_bronze(spark: SparkSession, args: Arguments) -> None:
    """Ingest the topic into bronze as JSON Lines, partitioned by hour."""
    topic = _topic(
        spark,
        args,
        starting_offsets=args.start_at,
        batch_size=args.batch_size,
        flush_seconds=args.flush_seconds,
    )
    # The Kafka source delays a batch until it reaches the size or time threshold, so use a zero trigger interval.
    trigger_seconds = None if args.once else 0 if args.kafka else args.flush_seconds
    BronzeWriter(Location(spark, args.output), topic, args.object_size).run(
        trigger_seconds
    ).awaitTermination()


@_register_job(
    "silver",
    _BRONZE_INPUT_OPTION,
    _OUTPUT_OPTION,
    _option(
        "--include-invalid",
        "keep events that the collector marked invalid",
        action="store_true",
    ),
    _option(
        "--incremental",
        "read only new objects and add only unknown articles",
        action="store_true",
    ),
)
def _run_silver(spark: SparkSession, args: Arguments) -> None:
    """Flatten and deduplicate bronze into a new silver run."""
    job = silver.merge_into_silver if args.incremental else silver.build_silver
    print(
        job(*_get_io_locations(spark, args), args.include_invalid).count(),
        "articles written",
    )


@_register_job("compact", _SILVER_INPUT_OPTION, _OUTPUT_OPTION)
def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact all silver runs into one table, keeping the earliest version of each article."""
    source, output = _get_io_locations(spark, args)
    print(
        silver.compact_silver(read_silver(source), output).count(), "articles written"
    )


@_register_job("gold", _SILVER_INPUT_OPTION, _OUTPUT_OPTION, _TOP_LIMIT_OPTION)
def _run_gold(spark: SparkSession, args: Arguments) -> None:
    """Aggregate all silver runs into a new gold snapshot."""
    print(gold.build_gold(*_get_io_locations(spark, args), args.top_limit))


@_register_job("backfill", _SILVER_INPUT_OPTION, _OUTPUT_OPTION, _TOP_LIMIT_OPTION)
def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the daily history of gold counts."""
    gold.backfill_history(*_get_io_locations(spark, args), args.top_limit)


@_register_job(
    "warehouse",
    _GOLD_INPUT_OPTION,
    _OUTPUT_OPTION,
    _JOURNAL_OPTION,
    _option("--jdbc-url", "also mirror everything to this database"),
    _ROWS_OPTION,
)
def _run_warehouse_load(spark: SparkSession, args: Arguments) -> int:
    """Load gold snapshots into the warehouse. If any are rejected, list them and exit with status 1."""
    source, output = _get_io_locations(spark, args)
    warehouse = Warehouse(output)
    rejected_df = load_gold(source, warehouse, args.journal)
    if args.jdbc_url:
        warehouse.copy_to_database(args.jdbc_url)
    if rejected_df.isEmpty():
        return 0
    _show(rejected_df, args)
    return 1


@_register_job(
    "dashboard",
    _GOLD_INPUT_OPTION,
    _path("--output", "a .json file for the last snapshot, or a folder for all"),
    _ROWS_OPTION,
)
def _run_dashboard_export(spark: SparkSession, args: Arguments) -> None:
    """Validate gold snapshots and export them for the dashboard without accessing the warehouse."""
    source, output = _get_io_locations(spark, args)
    _show(export_dashboard(read_snapshots(source), output), args)


@_register_job(
    "view", _option("name", "the view", choices=VIEWS), _WAREHOUSE_OPTION, _ROWS_OPTION
)
def _show_view(spark: SparkSession, args: Arguments) -> None:
    """Print a warehouse view."""
    _show(Warehouse(Location(spark, args.warehouse)).view(args.name), args)


@_register_job(
    "sql", _option("statement", "a Spark SQL query"), _WAREHOUSE_OPTION, _ROWS_OPTION
)
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the warehouse's tables and views and print the result."""
    Warehouse(Location(spark, args.warehouse)).open_views()
    _show(spark.sql(args.statement), args)


@_register_job("journal", _WAREHOUSE_OPTION, _ROWS_OPTION)
def _show_journal(spark: SparkSession, args: Arguments) -> None:
    """Print the latest entries in the warehouse's load journal."""
    _show(
        Warehouse(Location(spark, args.warehouse))
        .journal()
        .orderBy("delivery_id", ascending=False),
        args,
    )


@_register_job(
    "publish",
    _path("--store", "bucket or folder to publish to"),
    *(
        _option(f"--{name}", f"the {name} zone or its .parquet table")
        for name in LAYERS
    ),
    *(
        _option(
            f"--{name}-prefix",
            f"where in the store it goes (default: {name})",
            default=name,
        )
        for name in LAYERS
    ),
)
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish lake layers to an object store without rename support. Other jobs can read them as input."""
    for name, layer in LAYERS.items():
        if source := getattr(args, name):
            publish_layer(
                layer,
                Location(spark, source),
                Location(spark, args.store) / getattr(args, f"{name}_prefix"),
            )


@_register_job(
    "replaced",
    _path("--table", "folder of a warehouse, or of a compacted or live table"),
)
def _list_replaced_versions(spark: SparkSession, args: Arguments) -> None:
    """List a table's superseded versions, which can be deleted once their readers have finished."""
    for version in VersionStore(Location(spark, args.table)).replaced():
        print(version)


@_register_job(
    "search",
    _option("terms", "texts to look for, in any case", nargs="+"),
    _SILVER_INPUT_OPTION,
    _ROWS_OPTION,
)
def _run_search(spark: SparkSession, args: Arguments) -> None:
    """Print the articles whose source, topic, sentiment or title contains any of the search terms."""
    matches_df = search(
        deduplicate_articles(read_silver(Location(spark, args.input))), args.terms
    )
    _show(
        matches_df.select("term", "source", "topic", "sentiment", "title", "url"), args
    )


@_register_job(
    "audit",
    _BRONZE_INPUT_OPTION,
    _path("--output", "folder of the table of rejected lines"),
    _ROWS_OPTION,
)
def _run_bronze_audit(spark: SparkSession, args: Arguments) -> None:
    """Audit every bronze line and quarantine those excluded from silver."""
    _show(
        bronze.audit_lines(*_get_io_locations(spark, args))
        .groupBy("outcome")
        .sum("line_count"),
        args,
    )


@_register_job(
    "audit-silver",
    _SILVER_INPUT_OPTION,
    _path("--output", "folder of the table of verdicts"),
    _ROWS_OPTION,
)
def _run_silver_audit(spark: SparkSession, args: Arguments) -> None:
    """Check every silver article's completeness, validity and lineage, and store the results."""
    _show(
        silver.audit_silver(*_get_io_locations(spark, args))
        .groupBy("status", "failed_checks")
        .count(),
        args,
    )


@_register_job("drift", _BRONZE_INPUT_OPTION, _ROWS_OPTION)
def _show_schema_drift(spark: SparkSession, args: Arguments) -> None:
    """Print the raw event fields that silver would drop because they are unknown or have the wrong type."""
    drift_df = detect_schema_drift(read_bronze(Location(spark, args.input))).filter(
        "status IN ('unknown', 'wrong_type')"
    )
    _show(drift_df.orderBy("event_count", ascending=False), args)


@_register_job(
    "sweep",
    _BRONZE_INPUT_OPTION,
    _path("--output", "a new .parquet table for the surviving lines"),
    _option("--at", "ISO-8601 time of the sweep (default: now)", type=_parse_timestamp),
    _ROWS_OPTION,
)
def _run_retention_sweep(spark: SparkSession, args: Arguments) -> None:
    """Copy the bronze lines still within their retention period and list the affected objects."""
    _show(
        bronze.sweep_expired(
            *_get_io_locations(spark, args), args.at or datetime.now(UTC)
        ).filter("action <> 'keep'"),
        args,
    )


@_register_job("replay", _BRONZE_INPUT_OPTION, *_TOPIC_OPTIONS)
def _run_replay(spark: SparkSession, args: Arguments) -> None:
    """Replay the events stored in bronze to the topic."""
    print(
        bronze.replay(Location(spark, args.input), _topic(spark, args)),
        "lines not sent",
    )


@_register_job(
    "live",
    _option("table", "the table to keep", choices=_LIVE_TABLES),
    _OUTPUT_OPTION,
    _int_option("--every", "seconds between batches", FLUSH_SECONDS),
    _ONCE_OPTION,
    _ROWS_OPTION,
    *_TOPIC_OPTIONS,
)
def _run_live_table(spark: SparkSession, args: Arguments) -> None:
    """Stream updates from the topic into a live table."""
    table = _LIVE_TABLES[args.table](Location(spark, args.output))
    table.run(_topic(spark, args), None if args.once else args.every).awaitTermination()
    _show(table.read(), args)


@_register_job(
    "train",
    _option("label", "the editors' label to learn", choices=LABEL_COLUMNS),
    _DATA_OPTION,
    _OUTPUT_OPTION,
    _ROWS_OPTION,
)
def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a classifier, and print its evaluation metrics on the holdout set."""
    model = EditorLabelClassifier(Location(spark, args.output))
    model.train_and_score(
        read_repartitioned(spark, args.data, "article_texts"), args.label
    )
    _show(model.report.read(), args)


@_register_job(
    "score",
    _path("--model", "folder of a saved classifier"),
    _DATA_OPTION,
    _path("--output", "a new Parquet folder"),
)
def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Write the predicted label and class probabilities for each text."""
    texts_df = read_repartitioned(spark, args.data, "article_texts")
    EditorLabelClassifier(Location(spark, args.model)).score(texts_df).write.parquet(
        args.output
    )


@_register_job(
    "query",
    _option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME"),
    _DATA_OPTION,
    _option(
        "--output",
        "write the whole result to this new Parquet folder instead of printing some rows",
    ),
    _ROWS_OPTION,
)
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df, args)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="presslake", description="Jobs of the financial news lakehouse."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL (default: that of spark-submit, else all local cores)",
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting; may be repeated",
        metavar="KEY=VALUE",
        action="append",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOB_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("presslake").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf or [])
    return (
        args.job(
            SparkSession.getActiveSession() or build_session(args.master, spark_conf),
            args,
        )
        or 0
    )
