import base64
import gzip
import hashlib
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from presslake.llm import queries, warc, warc_format
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_values

PAGE_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def summary(page_id: int | None, html: str, refers_to: int | None = None) -> tuple:
    return (
        page_id,
        len(html.encode()),
        digest(html.encode()),
        "revisit" if refers_to else "response",
        refers_to,
    )


def build_resource_record(payload: bytes, declared_digest: str) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nWARC-Payload-Digest: sha1:{declared_digest}\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def parse_chunks(content: bytes) -> list[tuple]:
    return [
        (chunk.data, chunk.status)
        for chunk in warc_format.read_chunks(pa.BufferReader(content), 4)
    ]


def test_edge_case_pages_round_trip_in_chunks(spark, folder):
    # The second page and its URL are synthetic test data that mimic parts of a WARC record.
    long_html = "é😀" + generate_text("long", 3000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (1, "http://a.example/é", long_html),
        (2, "http://a.example/\r\nWARC-Type: x", warc_like_html),
        (3, None, None),
    ]
    rows += [
        (4, "", ""),
        (-5, "u", "same"),
        (7, "u", "zzz"),
        *[(7, "u", "same"), (None, "u", "no id")] * 2,
    ]
    config = warc.ArchiveConfig(chunk_bytes=1000, file_bytes=500)
    manifest = collect_rows(
        warc.write_archives(
            with_clashing_columns(table(spark, rows, PAGE_SCHEMA)), folder, config
        )
    )
    chunks_df = warc.read_archives(folder, chunk_bytes=777)
    assert collect_sorted_values(
        warc.summarize_records(chunks_df), *SUMMARY_COLUMNS
    ) == [
        summary(None, "no id"),
        summary(-5, "same", 7),
        summary(1, long_html),
        summary(2, warc_like_html),
        summary(3, "", 4),
        summary(4, ""),
        summary(7, "same"),
    ]
    payload = b""
    for offset, data, running_digest in collect_sorted_values(
        chunks_df.filter("page_id = 1"), "chunk_offset", "data", "running_digest"
    ):
        assert (
            offset == len(payload)
            and len(data) <= 777
            and running_digest == digest(payload := payload + data)
        )
    assert payload == long_html.encode()
    assert set(collect_sorted_values(chunks_df, "refers_to")) - {None} < set(
        collect_sorted_values(chunks_df, "record_id")
    )
    assert set(collect_sorted_values(chunks_df, "status")) == {None, "ok"}

    assert len(manifest) > 1 and sum(entry["n_records"] for entry in manifest) == 7
    content = b"".join(
        gzip.decompress(Path(folder.path, entry["file"]).read_bytes())
        for entry in manifest
    )
    assert (
        content.startswith(b"WARC/1.1\r\n")
        and content.count(b"\r\n\r\nsame\r\n\r\n") == 1
    )


def test_small_payloads_are_not_deduplicated(spark, folder):
    pages_df = table(
        spark,
        [
            (page_id, "u", html)
            for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
        ],
        PAGE_SCHEMA,
    )
    warc.write_archives(pages_df, folder, warc.ArchiveConfig(min_revisit_bytes=4))
    records_df = warc.summarize_records(warc.read_archives(folder))
    assert collect_sorted_values(records_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reports_corruption_in_external_archives(pack):
    # The digest mismatch and truncation are intentional.
    content = pack(build_resource_record(b"payload!", digest(b"payload!"))) + pack(
        build_resource_record(b"bad", digest(b"good"))
    )
    content += pack(build_resource_record(b"cut short", "")[:-8])
    assert parse_chunks(content) == [
        (b"payl", None),
        (b"oad!", "ok"),
        (b"bad", "digest_mismatch"),
        (b"cut ", None),
        (b"s", "truncated"),
    ]
    assert parse_chunks(pack(b"")) == []
    with pytest.raises(ValueError, match="expected a WARC record"):
        parse_chunks(pack(b"<html>"))


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk_data = bytes(range(256)) * 256
    n_chunks = 1024
    tracemalloc.start()
    try:
        with open(tmp_path / "large.warc.gz", "wb") as out:
            warc_format.write_record(
                out,
                {"WARC-Type": "response"},
                len(chunk_data) * n_chunks,
                [chunk_data] * n_chunks,
                1,
            )
        with pa.OSFile(str(tmp_path / "large.warc.gz")) as file:
            assert (
                sum(
                    chunk.data == chunk_data
                    for chunk in warc_format.read_chunks(file, len(chunk_data))
                )
                == n_chunks
            )
        assert tracemalloc.get_traced_memory()[1] < len(chunk_data) * n_chunks / 16
    finally:
        tracemalloc.stop()


def test_sample_pages_round_trip(spark, sample_dir):
    expected = [
        summary(page["page_id"], page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    ]
    assert (
        collect_sorted_values(
            queries.archive_round_trip(spark, sample_dir), *SUMMARY_COLUMNS
        )
        == expected
    )
