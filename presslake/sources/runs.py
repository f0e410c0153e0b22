"""Run directories that are written in place and committed with a marker, since object stores cannot rename them.

A run is the directory ``<name>.<attempt>.run``. It is committed once the sibling file
``<name>.<attempt>.run.committed`` exists. Files outside any run, such as those written by other tools, are always
treated as committed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from presslake.sources.files import Location, escape_glob

_COMMIT_MARKER = "committed"


@contextmanager
def new_run(name: Location) -> Iterator[Location]:
    """Yield a new attempt directory for the run ``name``, and commit it if the block succeeds and writes output."""
    run_dir = Location(name.spark, f"{name}.{uuid.uuid4().hex[:12]}.run")
    try:
        yield run_dir
    except Exception:
        run_dir.discard()
        raise
    if run_dir.exists():
        # The marker must be non-empty because Spark's readers skip empty files.
        Location(name.spark, f"{run_dir}.{_COMMIT_MARKER}").write_bytes(b"\n")


def is_committed(name: Location) -> bool:
    """Return whether any attempt of the run ``name`` has been committed."""
    return any(
        marker.size()
        for marker in name.parent.glob(
            f"{escape_glob(name.name)}.*.run.{_COMMIT_MARKER}"
        )
    )


def read_files_recursive(
    folder: Location, suffix: str, file_format: str = "binaryFile", **options: object
) -> DataFrame:
    """Recursively read all files with ``suffix``, committed or not. Files are listed eagerly and read lazily."""
    reader = folder.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{suffix}"
    )
    return reader.load(escape_glob(folder.path), file_format, **options)


def read_committed_files(
    folder: Location, suffix: str, file_format: str = "binaryFile", **options: object
) -> DataFrame:
    """Like ``read_files_recursive``, but skip files from aborted or in-progress runs without opening them."""
    attempt_col = regexp_extract("_metadata.file_path", r"\.([0-9a-f]{12})\.run[./]", 1)
    # Listing order matters: it ensures every run with a marker is fully listed, and every listed run is checked.
    markers_df = read_files_recursive(folder, _COMMIT_MARKER)
    df = read_files_recursive(folder, suffix, file_format, **options)
    if folder.name.endswith(".run"):
        return df
    uncommitted_df = (
        read_files_recursive(folder, suffix)
        .filter(attempt_col != "")
        .select(attempt_col)
        .subtract(markers_df.select(attempt_col))
    )
    return df.filter(
        ~attempt_col.isin([attempt_id for [attempt_id] in uncommitted_df.collect()])
    )
