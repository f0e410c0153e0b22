"""Streaming binary file I/O for Spark tasks on a shared file system.

Each task attempt writes to a unique name and records it in a manifest that Spark commits. Orphan files from failed
or retried tasks appear in no manifest and are never read, so no rename or cleanup is needed.
"""

import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(uri)


def unique_attempt_name(stem: str) -> str:
    return f"{stem}-{uuid.uuid4().hex[:12]}"


def create_blob(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_blob(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
