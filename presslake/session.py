"""Spark session setup and the shared directory for checkpoints and temporary output."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from presslake.sources.files import Location, escape_glob, staged

_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_CONF = {
    _DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark builds an explain string for every plan and AQE update, even when nothing displays it.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single collector batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With isolation enabled, each stream starts its own Python workers and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation makes plans many times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("presslake").config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the session already sets this option.

    Spark only exposes this as a session config read at execution time, so it must remain set.
    """
    if spark.conf.get(_DUPLICATE_JSON_KEYS_CONF, None) is None:
        spark.conf.set(_DUPLICATE_JSON_KEYS_CONF, "true")


def _is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a single-machine session may leave it unset."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = Location(
            spark, f"file://{tempfile.gettempdir()}/presslake-{uuid.uuid4().hex}"
        )
        temp_dir.make_temporary_folder()
        shared_dir = temp_dir.path
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir


def create_temp_dir(spark: SparkSession) -> Location:
    """Create an empty subdirectory of the shared directory that is deleted when the application exits."""
    temp_dir = Location(spark, get_shared_dir(spark)) / f"presslake-{uuid.uuid4().hex}"
    temp_dir.make_temporary_folder()
    return temp_dir


def checkpoint_reliably(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage. The checkpoint survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` cached while several outputs are written from it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches for Python workers to 512 KiB, unless the session already sets a limit.

    By default a batch holds up to 10,000 rows or 64 MiB. A worker keeps both the current and the previous batch in
    memory, so memory use grows with the input when rows are documents. A row over the limit is still sent whole.
    """
    with session_setting(
        spark,
        _ARROW_BATCH_BYTES_CONF,
        spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) or "512k",
    ):
        yield


def _read_back(frame: DataFrame, table_dir: Location) -> DataFrame:
    # The written table replaces the plan, so clean up shuffle files now instead of waiting for garbage collection.
    with session_setting(
        table_dir.spark,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        frame.write.parquet(table_dir.path)
    return table_dir.spark.read.schema(frame.schema).parquet(
        escape_glob(table_dir.path)
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back. Files are kept until the application exits.

    Unlike a checkpoint, the storage is columnar, so it is compact and supports column pruning downstream.
    """
    return _read_back(frame, create_temp_dir(frame.sparkSession) / "table")


@contextmanager
def spilled(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield ``frame`` backed by a temporary Parquet table in the shared directory, deleted when the block exits.

    This truncates lineage like a checkpoint but leaves no files behind, which long-running streams require.
    """
    spark = frame.sparkSession
    with staged(Location(spark, get_shared_dir(spark)), "presslake") as table_dir:
        yield _read_back(frame, table_dir)
