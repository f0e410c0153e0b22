"""Versioned tables that store each write in a new directory.

Parquet has no transactions, so a job that fails during an overwrite loses the table. Here each write
is staged and then published as a numbered version directory by a rename, which makes the commit atomic.
A table supports only one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, rank
from pyspark.sql.types import StructType

from presslake.sources.files import Location, escape_glob, staged

# Once readers have to merge more versions than this, the writer compacts the small ones.
MAX_LIVE_VERSIONS = 24
# SQL expression that extracts a row's version number from its source file path.
VERSION_NUMBER = (
    "regexp_extract(_metadata.file_path, '.*/([0-9]{10})_(?:part|fold|full)_', 1)"
)

# Maximum number of lookup keys to push down to the Parquet reader, which skips non-matching row groups.
_PUSHED_KEYS = 1000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _parse_version_number(version: Location) -> int:
    return int(version.name.split("_")[0])


class VersionStore:
    """Manages the version directories under ``root``, named by version number and kind.

    ``<number>_part_<tag>`` is an incremental write, ``<number>_full_<tag>`` is a snapshot that supersedes all earlier
    versions, and ``<number>_fold_<first>`` is a compaction that supersedes earlier versions from ``first`` onwards.
    """

    def __init__(self, root: Location):
        self.root = root
        self._published: list[Location] = []

    def _all(self) -> list[Location]:
        return self.root.glob("[0-9]*_{part,fold,full}_*")

    def live(self) -> list[Location]:
        """Return the versions that make up the current table state, oldest first."""
        live = []
        for version in self._all():
            _, kind, tag = version.name.split("_", 2)
            if kind != "part":
                live = [
                    older
                    for older in live
                    if kind == "fold" and _parse_version_number(older) < int(tag)
                ]
            live.append(version)
        return live

    def replaced(self) -> list[Location]:
        """Return the superseded versions, which new readers no longer need."""
        versions = self._all()
        live_names = {version.name for version in self.live()}
        return [version for version in versions if version.name not in live_names]

    def has(self, tag: str) -> bool:
        return bool(self.root.glob(f"[0-9]*_{{part,full}}_{tag}"))

    @contextmanager
    def add(self, tag: str = "", full: bool = False) -> Iterator[Location]:
        """Yield a staging directory and publish it on success. A non-empty ``tag`` is published at most once."""
        with staged(self.root) as staging_dir:
            yield staging_dir
            if not (tag and self.has(tag)):
                self._publish(staging_dir, "full" if full else "part", tag)

    def foldable(self) -> list[Location]:
        """Return the versions to compact, or an empty list if at most ``MAX_LIVE_VERSIONS`` are live.

        Selection extends back from the latest two and stops before a version larger than all later ones combined.
        This limits write amplification: a large base is rewritten only once as much new data has accumulated.
        """
        live = self.live()
        if len(live) <= MAX_LIVE_VERSIONS:
            return []
        sizes = [version.size() for version in live]
        start = len(live) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return live[start:]

    @contextmanager
    def fold(self, versions_to_compact: list[Location]) -> Iterator[Location]:
        """Yield a staging directory for compacting the ``foldable`` versions, which it supersedes on success."""
        with staged(self.root) as staging_dir:
            yield staging_dir
            self._publish(
                staging_dir, "fold", str(_parse_version_number(versions_to_compact[0]))
            )

    def _publish(self, staging_dir: Location, kind: str, tag: str) -> None:
        if kind != "part":
            self._discard_own_replaced()
        version = (
            self.root
            / f"{max(map(_parse_version_number, self._all()), default=0) + 1:010d}_{kind}_{tag}"
        )
        staging_dir.move_to(version)
        self._published.append(version)

    def _discard_own_replaced(self) -> None:
        """Delete superseded versions published by this instance so they do not accumulate in a long-running stream.

        Versions from earlier runs are retained. A superseded version is deleted only at the next compaction or
        overwrite, which gives in-flight readers time to finish.
        """
        live_names = {version.name for version in self.live()}
        for version in [
            version for version in self._published if version.name not in live_names
        ]:
            version.discard()
            self._published.remove(version)

    def read_parquet(
        self, schema: StructType, subdir: str = "", live: list[Location] | None = None
    ) -> DataFrame:
        """Read all rows from the live versions, or from ``subdir`` within each of them."""
        paths = [
            escape_glob((version / subdir).path)
            for version in (self.live() if live is None else live)
        ]
        return (
            self.root.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.root.spark, schema)
        )


class StoredTable:
    """A merge-on-read Parquet table whose write cost is proportional to the incoming rows.

    Without a ``key``, ``write`` appends. With one, it upserts, replacing all earlier rows with matching keys.
    If ``combine`` gives SQL aggregates for the non-key columns, new rows are instead aggregated with earlier
    ones on read, so the write does not need to read existing rows.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        key: Sequence[str] = (),
        combine: Sequence[str] = (),
    ):
        self.versions = VersionStore(root)
        self.schema = schema
        self.key = list(key)
        self.combine = combine

    def combined(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.key).agg(*map(expr, self.combine))
            if self.combine
            else rows
        )

    def _fill(self, folder: Location, rows: DataFrame) -> None:
        rows = rows.select(*self.schema.names)
        # Sort by key so that lookups can skip most Parquet pages.
        (rows.sortWithinPartitions(*self.key) if self.key else rows).write.parquet(
            folder.path
        )

    def write(self, rows: DataFrame, tag: str = "") -> None:
        with self.versions.add(tag) as staging_dir:
            self._fill(staging_dir, self.combined(rows))
        if versions_to_compact := self.versions.foldable():
            with self.versions.fold(versions_to_compact) as staging_dir:
                self._fill(staging_dir, self._merged(versions_to_compact))

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        with self.versions.add(tag, full=True) as staging_dir:
            self._fill(staging_dir, rows)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in the single-column DataFrame ``only``."""
        return self._merged(self.versions.live(), only)

    def _merged(
        self, versions: list[Location], only: DataFrame | None = None
    ) -> DataFrame:
        df = self.versions.read_parquet(self.schema, live=versions)
        may_have_stale_rows = bool(self.key) and not self.combine and len(versions) > 1
        if may_have_stale_rows:
            df = df.withColumn("_version", expr(VERSION_NUMBER))
        if only is not None and versions:
            [key_col] = only.columns
            keys = [key for [key] in only.distinct().take(_PUSHED_KEYS + 1)]
            df = (
                df.filter(col(key_col).isin(keys))
                if len(keys) <= _PUSHED_KEYS
                else df.join(only, key_col, "semi")
            )
        if may_have_stale_rows:
            version_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return (self.combined(df) if len(versions) > 1 else df).select(
            *self.schema.names
        )
