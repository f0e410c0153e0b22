"""File and directory operations for any file system supported by the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A Hadoop path with the file system operations that jobs need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._class("Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves consistently on every node."""
        return self._system.makeQualified(self._path).toString()

    @property
    def parent(self) -> Self:
        return type(self)(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds, according to the file system's clock."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[Self]:
        """Return the sorted paths matching ``pattern`` under this directory, or an empty list if it is missing."""
        matches = (
            self._system.globStatus(
                self._class("Path")(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return [
            type(self)(self.spark, path)
            for path in sorted(match.getPath().toString() for match in matches)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def touch(self) -> None:
        self._system.create(self._path).close()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def discard(self) -> None:
        """Recursively delete this path. Use only on paths that the current job named and created."""
        self._system.delete(self._path, True)

    def move_to(self, target: Self) -> None:
        """Rename this path to ``target``, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def replace_content(self, content: bytes) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        if self.exists() and not self.is_file():
            raise IsADirectoryError(self.path)
        with staged(self.parent) as staging_path:
            staging_path.write_bytes(content)
            if self.exists():
                staging_path._rename_over(self)
            else:
                staging_path.move_to(self)

    def _rename_over(self, target: Self) -> None:
        rename_enum = self._class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._class("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)


@contextmanager
def staged(folder: Location, prefix: str = "_staging") -> Iterator[Location]:
    """Yield a unique staging path in ``folder``. The default prefix hides it from Spark's readers.

    Publish the output with a single rename. Anything left at the staging path is deleted on exit.
    """
    staging_path = folder / f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        staging_path.discard()


@contextmanager
def published_once(target: Location) -> Iterator[Location]:
    """Yield a staging path and rename it to ``target`` on success, unless an earlier attempt already published."""
    with staged(target.parent) as staging_path:
        yield staging_path
        if not target.exists():
            staging_path.move_to(target)
