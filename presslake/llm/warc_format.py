"""Read and write WARC 1.1 records (ISO 28500) in chunks, without loading a full payload into memory."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_MAX_LINE_BYTES = 1 << 20


class Chunk(NamedTuple):
    """A payload chunk with the running SHA-1 of the payload up to and including this chunk.

    Only a record's last chunk has a ``status``: ``ok``, ``digest_mismatch`` or ``truncated``. The last three fields
    come from the record's headers. A revisit has one empty chunk, and these fields describe the original response.
    """

    record_id: str
    chunk_no: int
    chunk_offset: int
    data: bytes
    running_digest: str
    status: str | None
    record_type: str | None
    target_uri: str | None
    page_id: int | None
    refers_to: str | None
    refers_to_page_id: int | None
    payload_bytes: int | None
    payload_digest: str | None


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def write_record(
    out: BinaryIO,
    fields: Mapping[str, object],
    size: int,
    chunks: Iterable[bytes],
    level: int,
) -> None:
    """Append a record as one gzip member: a response with a ``size``-byte payload, or a headers-only revisit."""
    is_revisit = fields["WARC-Type"] == "revisit"
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    block_bytes = len(http_headers) + (0 if is_revisit else size)
    block_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": block_bytes,
    }
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    out.write(
        compressor.compress(
            _serialize_headers("WARC/1.1", {**fields, **block_fields}) + http_headers
        )
    )
    for chunk in () if is_revisit else chunks:
        out.write(compressor.compress(chunk))
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. Unlike ``gzip``, it returns all available data from a truncated file."""

    def __init__(self, source: BinaryIO):
        self._source, self._pending = source, b""
        self._member = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            compressed = self._pending or self._source.read(io.DEFAULT_BUFFER_SIZE)
            if self._member.eof:
                self._member = zlib.decompressobj(_GZIP_WINDOW)
            content = self._member.decompress(compressed, len(buffer))
            self._pending = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if content or not compressed:
                buffer[: len(content)] = content
                return len(content)


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read headers up to a blank line or ``max_bytes``. Return the fields by lowercase name and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(min(max_bytes - bytes_read, _MAX_LINE_BYTES)):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            raw_name, _, value = text.partition(":")
            fields[name := raw_name.lower()] = value.strip()
    return fields, bytes_read


def _parse_int64(text: str | None) -> int | None:
    digits = (text or "").removeprefix("-")
    return (
        int(text)
        if digits.isdecimal() and len(digits) < 20 and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    fields, _ = _read_header_fields(stream, 16 * _MAX_LINE_BYTES)
    block_bytes = _parse_int64(fields.get("content-length"))
    record_type = fields.get("warc-type")
    size, http_headers = max(block_bytes or 0, 0), {}
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, header_bytes = _read_header_fields(stream, size)
        size -= header_bytes
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest.upper() if algorithm.lower() == "sha1" else None
    metadata = (
        record_type,
        fields.get("warc-target-uri"),
        _parse_int64(fields.get("page-id")),
        fields.get("warc-refers-to"),
        _parse_int64(fields.get("refers-to-page-id")),
        (
            _parse_int64(http_headers.get("content-length"))
            if record_type == "revisit"
            else size
        ),
        expected_digest,
    )
    hasher = hashlib.sha1()
    chunk_no = 0
    offset = 0
    status = None
    while not status:
        data = stream.read(read_size := min(chunk_bytes, size - offset))
        hasher.update(data)
        running_digest = encode_base32(hasher.digest())
        if len(data) < read_size or block_bytes is None:
            status = "truncated"
        elif offset + read_size == size:
            is_intact = record_type == "revisit" or expected_digest in (
                None,
                running_digest,
                hasher.hexdigest().upper(),
            )
            status = "ok" if is_intact else "digest_mismatch"
        yield Chunk(
            fields.get("warc-record-id"),
            chunk_no,
            offset,
            data,
            running_digest,
            status,
            *metadata,
        )
        chunk_no = chunk_no + 1
        offset = offset + read_size


def read_chunks(file: pa.NativeFile, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in a plain or gzipped archive. Raise on non-blank data between records."""
    is_compressed = file.read(2) == _GZIP_MAGIC
    file.seek(0)
    source = io.BufferedReader(file, 1 << 20)
    stream = io.BufferedReader(_GzipMemberReader(source)) if is_compressed else source
    while line := stream.readline(_MAX_LINE_BYTES):
        if b"WARC/".startswith(line[:5]):
            yield from _read_record_chunks(stream, chunk_bytes)
        elif line.strip():
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
