"""Read and write WARC files as a table of chunks, with one row per record ID and chunk number.

Payloads are split into chunks before the shuffle and streamed through the writer and reader one chunk at a time,
with a running digest. A record can therefore be far larger than a task's memory or Spark's maximum value size.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, struct

from presslake.llm import warc_format
from presslake.llm.batches import ddl_to_arrow_schema, batch_by_size, slices
from presslake.llm.frames import deduplicate_by_id, get_shuffle_partitions
from presslake.operators.rows import with_group_aggregates
from presslake.session import spilled
from presslake.sources.blobs import unique_attempt_name, create_blob, open_blob
from presslake.sources.files import Location, escape_glob

CHUNK_BYTES = 64 << 10
CHUNK_SCHEMA = """record_id string, chunk_no long, chunk_offset long, data binary, running_digest string, status string,
    record_type string, target_uri string, page_id long, refers_to string, refers_to_page_id long,
    payload_bytes long, payload_digest string"""

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
# Characters allowed in a URI besides the unreserved set. Escaping the rest keeps line breaks out of headers.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_CHUNK_OVERHEAD = 512


@dataclass(frozen=True)
class ArchiveConfig:
    """WARC writer settings. A file is rolled over after the record that brings it to at least ``file_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. ``captured_at`` defaults to the current time.
    """

    min_revisit_bytes: int = 0
    chunk_bytes: int = CHUNK_BYTES
    file_bytes: int = 1 << 30
    compression_level: int = 4
    captured_at: datetime | None = None


def _record_id(key: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}:{digest}').urn}>"


def _target_uri(url: str | None, key: str) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else f"urn:page:{key}"


def _fields(key: str, header: dict, date: str) -> dict:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(key, header["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(header["url"], key),
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(bytes.fromhex(header['sha1']))}",
        "Page-ID": header["page_id"],
    }
    if (response := header["response"]) and response["key"] != key:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response["key"], header["sha1"]),
            "WARC-Refers-To-Target-URI": _target_uri(response["url"], response["key"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": response["page_id"],
        }
    return fields


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archiving: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    """Write ``(data, key, header)`` rows to WARC files. Each record's header row must be followed by its chunks."""
    batch_slices = (
        batch_slice for batch in batches for batch_slice in slices(batch.columns)
    )
    records = groupby(
        (
            row
            for batch_slice in batch_slices
            for row in zip(*(column.to_pylist() for column in batch_slice))
        ),
        itemgetter(1),
    )
    for first_record in records:
        file_name = f"{unique_attempt_name(f'pages-{TaskContext.get().partitionId():06d}')}.warc.gz"
        with create_blob(f"{folder}/{file_name}") as out:
            for record_count, (key, rows) in enumerate(
                chain([first_record], records), 1
            ):
                _, _, header = next(rows)
                fields, chunks = _fields(key, header, date), map(itemgetter(0), rows)
                warc_format.write_record(
                    out, fields, header["size"], chunks, archiving.compression_level
                )
                if (file_size := out.tell()) >= archiving.file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [record_count], "n_bytes": [file_size]}
        )


def _prepare_payloads(pages: DataFrame) -> DataFrame:
    """Return ``(key, page_id, url, payload)`` rows, deduplicated by key."""
    null_id_pages = pages.filter("page_id IS NULL").distinct()
    key_expr = "nvl(string(page_id), sha2(to_json(struct(url, html)), 256)) AS key"
    unique_pages = deduplicate_by_id(pages, "page_id", "html").union(null_id_pages)
    return unique_pages.selectExpr(
        key_expr, "page_id", "url", "nvl(binary(html), X'') AS payload"
    )


def read_manifest(folder: Location) -> DataFrame:
    """Read a folder's manifest, which lists each archive ``file`` with its ``n_records`` and ``n_bytes``."""
    return folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob((folder / "manifest").path)
    )


def write_archives(
    pages: DataFrame,
    folder: Location,
    archiving: ArchiveConfig = ArchiveConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files in ``folder`` and return the manifest, which must not exist yet.

    Among pages with identical payloads, the largest ID becomes the response record and the rest become revisit
    records. Null HTML is written as an empty payload, payloads are never truncated, and a page without a URL gets
    ``urn:page:<id>``. Rows are deduplicated by ID, keeping the one whose HTML sorts first. Rows with a null ID are
    deduplicated by URL and HTML and written without a page ID. An empty table produces no archive files.
    """
    pages = pages.select(col(id_column).cast("long"), url_column, html_column)
    payloads = _prepare_payloads(pages.toDF("page_id", "url", "html"))
    starts_expr = f"sequence(1, greatest(length(payload), 1), {archiving.chunk_bytes})"
    chunks_expr = f"transform({starts_expr}, start -> substring(payload, start, {archiving.chunk_bytes}))"
    chunks = payloads.selectExpr(
        "key", f"posexplode({chunks_expr}) AS (chunk_no, data)"
    )
    # WARC headers use SHA-1, but it has known collisions, so deduplicate on SHA-256.
    metadata_exprs = (
        "length(payload) AS size",
        "sha1(payload) AS sha1",
        "unhex(sha2(payload, 256)) AS content",
    )
    date = (
        (archiving.captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with spilled(
        payloads.selectExpr("key", "page_id", "url", *metadata_exprs)
    ) as metadata:
        aggregates = {
            "response": F.max(struct("page_id", "key", "url")),
            "copies": count_if(col("size") >= archiving.min_revisit_bytes),
        }
        headers = with_group_aggregates(
            metadata, ["content"], "key", "copies > 1", "left", **aggregates
        ).selectExpr(
            "key",
            "-1 AS chunk_no",
            "struct(page_id, url, size, sha1, response) AS header",
        )
        rows = chunks.unionByName(headers, allowMissingColumns=True).repartition("key")
        sorted_rows = rows.sortWithinPartitions("key", "chunk_no").select(
            "data", "key", "header"
        )
        write_partition = partial(
            _write_files, folder=folder.uri, date=date, archiving=archiving
        )
        sorted_rows.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            (folder / "manifest").path
        )
    return read_manifest(folder)


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read plain or gzipped archives into ``CHUNK_SCHEMA`` rows, taking their URIs from the first column of ``files``.

    See ``warc_format.Chunk`` for the columns. Every record has at least one chunk. A truncated file yields the
    available data, with status ``truncated`` if it ends mid-record.
    """
    schema = ddl_to_arrow_schema(CHUNK_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (
            uri for batch in batches for uri in batch[0].drop_null().to_pylist()
        ):
            with open_blob(uri) as file:
                chunks = warc_format.read_chunks(file, chunk_bytes)
                for rows in batch_by_size(
                    chunks, lambda chunk: len(chunk.data) + _CHUNK_OVERHEAD
                ):
                    yield pa.record_batch(list(zip(*rows)), schema)

    return (
        files.select(files[0])
        .repartition(get_shuffle_partitions(files))
        .mapInArrow(read_files, CHUNK_SCHEMA)
    )


def read_archives(folder: Location, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives written by ``write_archives`` as chunks."""
    return read_chunks(
        read_manifest(folder).select(concat(lit(f"{folder.uri}/"), "file")), chunk_bytes
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Summarize each record from its last chunk. Size and digest come from the data read, or a revisit's headers."""
    return chunks.filter("status IS NOT NULL").selectExpr(
        "page_id",
        "if(record_type = 'revisit', payload_bytes, chunk_offset + length(data)) AS payload_bytes",
        "if(record_type = 'revisit', payload_digest, running_digest) AS payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
        "record_id",
        "target_uri",
        "chunk_no + 1 AS n_chunks",
        "status",
    )
