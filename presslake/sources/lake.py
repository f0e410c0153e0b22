"""Readers and writers for the bronze, silver and gold zones. Runs are partitioned by UTC hour (``YYYY/MM/DD/HH``).

Every reader also accepts an export of its zone: a ``.parquet`` table, or a layer published to an object store.
"""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_string,
    from_json,
    inline,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from presslake.functions.dates import parse_stamp
from presslake.functions.json_values import (
    parse_strict,
    is_json_object,
    parse_error_reason_sql,
)
from presslake.operators.events import IS_FINISHED_OBJECT
from presslake.operators.rows import (
    broadcast_or_salted_join,
    with_row_number,
    salted_join,
)
from presslake.schemas import (
    BRONZE_LINE_SCHEMA,
    GOLD_SCHEMA,
    GOLD_DELIVERY_SCHEMA,
    SILVER_SCHEMA,
    SILVER_ROW_SCHEMA,
)
from presslake.sources.files import Location
from presslake.sources.inputs import is_table, repartition_if_small
from presslake.sources.json_files import (
    read_jsonl_lines,
    assign_line_numbers,
    format_file_timestamp,
    write_document,
)
from presslake.sources.object_store import PublishedTable
from presslake.sources.runs import read_committed_files, read_files_recursive
from presslake.sources.versions import VERSION_NUMBER, VersionStore

log = logging.getLogger(__name__)

LATEST_SNAPSHOT_FILE = "latest.json"
# Partition directories of a silver run: valid articles, and the source positions of malformed JSON lines.
KEPT = "outcome=kept"
UNPARSED = "outcome=unparsed"

_ENVELOPE_PREFIX_PATTERN = r'\A\{"partition_no":(-?\d+),"offset_no":(-?\d+),"event":'


def run_location(
    zone: Location, prefix: str, run_time: datetime, tag: str = ""
) -> Location:
    """Return the output location for a run at ``run_time``. Without a ``tag``, a random suffix makes it unique."""
    name = f"{prefix}_{format_file_timestamp(run_time)}_{tag or uuid.uuid4().hex[:8]}"
    return zone / f"{run_time.astimezone(UTC):%Y/%m/%d/%H}/{name}"


def is_table_export(zone: Location) -> bool:
    return is_table(zone.path) or not zone.is_file() and PublishedTable(zone).exists()


def _read_export(zone: Location, schema: StructType) -> DataFrame:
    if is_table(zone.path):
        return zone.spark.read.schema(schema).parquet(zone.path)
    return PublishedTable(zone).read(schema)


def format_bronze_line() -> Column:
    """Wrap a decodable message's raw JSON payload in a single-line envelope with its partition and offset.

    Line breaks in valid JSON can only be whitespace between tokens, so replacing them does not change any value.
    """
    payload = expr(r"replace(replace(string(message_value), '\n', ' '), '\r', ' ')")
    prefix = format_string(
        '{"partition_no":%d,"offset_no":%d,"event":', "partition_no", "offset_no"
    )
    return concat(prefix, payload, lit("}"))


def unwrap_envelopes(lines: DataFrame) -> DataFrame:
    """Replace each ``line`` with its event and store the envelope prefix in ``head``. Bare events are unchanged."""
    line = col("line")
    prefix = when(
        line.startswith('{"partition_no":'),
        regexp_extract(line, _ENVELOPE_PREFIX_PATTERN, 0),
    ).otherwise("")
    event_sql = "if(head = '', line, substring(line, length(head) + 1, length(line) - length(head) - 1))"
    return lines.withColumn("head", prefix).withColumn("line", expr(event_sql))


def read_bronze_messages(zone: Location) -> DataFrame:
    """Read the partition, offset, event JSON and landing hour of each message in the bronze zone."""
    lines = read_jsonl_lines(zone).selectExpr(
        "value AS line", "_metadata.file_path AS path"
    )
    landing_hour = regexp_replace(
        "path", r".*/(\d{4})/(\d\d)/(\d\d)/(\d\d)/.*", "$1-$2-$3T$4:00:00Z"
    )
    return unwrap_envelopes(lines).select(
        regexp_extract("head", _ENVELOPE_PREFIX_PATTERN, 1)
        .try_cast("int")
        .alias("partition_no"),
        regexp_extract("head", _ENVELOPE_PREFIX_PATTERN, 2)
        .try_cast("bigint")
        .alias("offset_no"),
        col("line").alias("event_json"),
        parse_stamp(landing_hour).alias("landing_hour"),
    )


def _require_bronze_data(zone: Location) -> None:
    if not zone.exists():
        raise FileNotFoundError(f"no bronze data at {zone}")


def list_bronze_objects(zone: Location) -> DataFrame:
    """List the ``object_name`` of each committed bronze object without opening the objects."""
    _require_bronze_data(zone)
    if is_table_export(zone):
        return (
            _read_export(zone, BRONZE_LINE_SCHEMA)
            .filter(IS_FINISHED_OBJECT)
            .select("object_name")
            .distinct()
        )
    return read_committed_files(zone, "jsonl").selectExpr(
        "_metadata.file_path AS object_name"
    )


def read_raw_bronze(zone: Location, objects: DataFrame | None = None) -> DataFrame:
    """Read raw, numbered bronze lines, optionally limited to a materialized subset of ``list_bronze_objects``."""
    _require_bronze_data(zone)
    if is_table_export(zone):
        lines = _read_export(zone, BRONZE_LINE_SCHEMA)
        return repartition_if_small(
            (
                lines
                if objects is None
                else broadcast_or_salted_join(lines, objects, "object_name", "line_no")
            ),
            zone,
        )
    raw_lines = read_jsonl_lines(zone)
    if objects is not None:
        # Object names sort chronologically, so a range filter prunes nearly all other files without an explicit list.
        min_name, max_name = objects.selectExpr(
            "min(object_name)", "max(object_name)"
        ).first()
        raw_lines = raw_lines.filter(
            col("_metadata.file_path").between(lit(min_name), lit(max_name))
        )
    return assign_line_numbers(raw_lines, objects)


def read_bronze(zone: Location, objects: DataFrame | None = None) -> DataFrame:
    """Read bronze lines with ``read_raw_bronze`` and strip their envelopes."""
    return unwrap_envelopes(read_raw_bronze(zone, objects)).drop("head")


def read_silver(zone: Location) -> DataFrame:
    """Read all silver runs, in Parquet or JSON Lines, with each row's source file and line number.

    If the zone has a compacted table, its rows take precedence over both older and newer rows for the same articles.
    """
    if is_table_export(zone):
        return _read_export(zone, SILVER_ROW_SCHEMA)
    rows = (
        read_committed_files(zone, "parquet", "parquet", schema=SILVER_ROW_SCHEMA)
        .filter(
            f"{VERSION_NUMBER} = '' AND NOT contains(_metadata.file_path, '/{UNPARSED}/')"
        )
        .selectExpr(
            *SILVER_SCHEMA.names,
            "coalesce(silver_object, _metadata.file_path) AS silver_object",
            "coalesce(line_no, _metadata.row_index + 1) AS line_no",
        )
    )
    if not read_files_recursive(zone, "jsonl").isEmpty():
        parsed = assign_line_numbers(read_jsonl_lines(zone)).withColumn(
            "row", from_json("line", SILVER_SCHEMA)
        )
        rows = rows.union(parsed.select("row.*", "object_name", "line_no"))
    if not (versions := VersionStore(zone).live()):
        return rows
    compacted = VersionStore(zone).read_parquet(SILVER_ROW_SCHEMA, live=versions)
    return compacted.unionByName(
        salted_join(
            rows, compacted.select("article_id"), "article_id", "line_no", "anti"
        )
    )


def write_snapshot(snapshot: DataFrame, zone: Location, run_time: datetime) -> Location:
    """Write a snapshot to the gold zone's history, then to ``LATEST_SNAPSHOT_FILE``. Return the history file."""
    history_file = Location(zone.spark, f"{run_location(zone, 'gold', run_time)}.json")
    document = to_json(
        struct(*GOLD_SCHEMA.names), {"ignoreNullFields": "false", "pretty": "true"}
    )
    write_document(snapshot.select(document), history_file, zone / LATEST_SNAPSHOT_FILE)
    return history_file


def read_documents(location: Location) -> DataFrame:
    """Read one gold JSON document, or all under a directory except the ``LATEST_SNAPSHOT_FILE`` copy.

    Each row includes its ``path``. ``delivered_at`` is the file's modification time, and ``delivery_id`` is assigned
    in that order. If a document is not a valid JSON object, ``flaw`` holds the error reason.
    """
    files = read_files_recursive(location, "json", "text", wholetext=True)
    columns = (
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS delivered_at",
    )
    if location.is_file():
        files = files.selectExpr(*columns, "1L AS delivery_id")
    else:
        history = files.filter(
            col("_metadata.file_name") != LATEST_SNAPSHOT_FILE
        ).selectExpr(*columns)
        files = with_row_number(history, ["delivered_at", "path"], "delivery_id")
    error_reason = when(
        isnull(parse_strict("value")), expr(parse_error_reason_sql("value"))
    )
    error_reason = error_reason.when(~is_json_object("value"), "not_object").alias(
        "flaw"
    )
    return files.select(
        "delivery_id",
        "delivered_at",
        inline(array(from_json("value", GOLD_SCHEMA))),
        "path",
        error_reason,
    )


def read_snapshots(location: Location) -> DataFrame:
    """Read gold snapshots from an export or via ``read_documents``, skipping invalid documents with a warning."""
    if is_table_export(location):
        return _read_export(location, GOLD_DELIVERY_SCHEMA)
    documents = read_documents(location)
    invalid_count, example_path = (
        documents.filter("flaw IS NOT NULL").selectExpr("count(*)", "min(path)").first()
    )
    if invalid_count:
        log.warning(
            "skipped %d files that hold no gold snapshot, such as %s",
            invalid_count,
            example_path,
        )
    return documents.filter("flaw IS NULL").select(*GOLD_DELIVERY_SCHEMA.names)
