"""Readers and writers for JSON Lines files, JSON array files and single JSON documents."""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from presslake.operators.rows import is_broadcastable
from presslake.schemas import EVENT_SCHEMA
from presslake.session import checkpoint_reliably, materialize
from presslake.sources.files import Location
from presslake.sources.runs import read_committed_files, new_run

FILE_FORMATS = ("jsonl", "json")
# A JSON array file is not splittable, so roll over to a new file at about this size.
ARRAY_FILE_BYTES = 8 << 20
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Only the CSV writer supports a custom file extension. These control characters never appear unescaped in JSON, so
# using them as the separator and quote writes each string verbatim.
_RAW_TEXT_CSV_OPTIONS = {
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "compression": "none",
}


def format_file_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in UTC for use in file names that sort chronologically."""
    return f"{timestamp.astimezone(UTC):%Y%m%dT%H%M%SZ_%f}"


def _write_parts(
    texts: DataFrame, folder: Location, extension: str, per_file: int | None
) -> None:
    texts.write.options(
        **_RAW_TEXT_CSV_OPTIONS, extension=extension, maxRecordsPerFile=per_file or 0
    ).csv(folder.path)


def write_lines(
    texts: DataFrame, folder: Location, lines_per_file: int | None = None
) -> None:
    """Write a column of single-line JSON strings to a new directory as ``.jsonl`` part files, named in row order."""
    _write_parts(texts, folder, "jsonl", lines_per_file)


def write_arrays(
    texts: DataFrame, folder: Location, file_bytes: int = ARRAY_FILE_BYTES
) -> None:
    """Write a column of single-line JSON strings to a new directory as ``.json`` files, one array per file."""

    def to_json_array_batch(elements: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"value": [f"[{','.join(elements)}]"]})

    def chunk_into_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        elements, buffered_size = [], 0
        for element in (
            text for batch in batches for text in batch.column(0).to_pylist()
        ):
            elements.append(element)
            buffered_size += len(element)
            if buffered_size >= file_bytes:
                yield to_json_array_batch(elements)
                elements, buffered_size = [], 0
        if elements:
            yield to_json_array_batch(elements)

    _write_parts(
        texts.mapInArrow(chunk_into_arrays, "value string"), folder, "json", per_file=1
    )


def write_document(document: DataFrame, *targets: Location) -> None:
    """Write the single JSON string in ``document`` to each file in ``targets``, in order."""
    if not (row := document.first()):
        raise ValueError(f"there is no document to write to {targets[0]}")
    for target in targets:
        target.replace_content(f"{row[0]}\n".encode())


def read_jsonl_lines(folder: Location) -> DataFrame:
    """Read committed ``.jsonl`` files under ``folder``, one ``value`` per line. Large files are split across tasks."""
    return read_committed_files(folder, "jsonl", "text", lineSep="\n")


def assign_line_numbers(
    raw_lines: DataFrame, objects: DataFrame | None = None
) -> DataFrame:
    """Convert ``read_jsonl_lines`` output to ``object_name``, a 1-based ``line_no`` and ``line``.

    If ``objects`` is given, only lines from those objects are returned. Each task numbers the lines in its own
    blocks, and only the per-block counts are shuffled to compute each block's offset.
    """
    lines = materialize(
        raw_lines.selectExpr(
            "_metadata.file_path AS object_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            r"if(endswith(value, '\r'), trim(TRAILING '\r' FROM value), value) AS line",
        )
    )
    block_stats = lines.groupBy("object_name", "block").agg(
        expr("max(serial) AS last"), expr("count(*) AS size")
    )
    if objects is not None:
        block_stats = block_stats.join(objects, "object_name", "semi")
    running_count = F.sum("size").over(
        Window.partitionBy("object_name").orderBy("block")
    )
    offsets = checkpoint_reliably(
        block_stats.select(
            "object_name", "block", (running_count - col("last")).alias("shift")
        )
    )
    lines_with_offsets = lines.join(
        broadcast(offsets) if is_broadcastable(offsets) else offsets,
        ["object_name", "block"],
    )
    return lines_with_offsets.selectExpr(
        "object_name", "serial + shift AS line_no", "line"
    )


def publish_json(
    texts: DataFrame, target: Location, file_format: str = "jsonl"
) -> Location:
    """Commit a column of JSON strings as a run of JSON Lines (``jsonl``) or JSON array (``json``) files."""
    with new_run(target) as run_dir:
        {"jsonl": write_lines, "json": write_arrays}[file_format](texts, run_dir)
    return run_dir


def read_events(
    folder: Location, file_format: str = "jsonl", schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return read_committed_files(
        folder, file_format, "json", schema=schema, multiLine=file_format == "json"
    )
