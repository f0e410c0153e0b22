"""URLs already emitted by the streaming collector, stored as JSON string arrays and as Parquet for lookups."""

import hashlib
import logging

from pyspark.sql import DataFrame

from presslake.sources.files import Location, escape_glob
from presslake.sources.inputs import TABLES, is_table
from presslake.sources.json_files import write_arrays
from presslake.sources.versions import StoredTable

log = logging.getLogger(__name__)

URL_LISTS_DIR = "_lists"


def _read_url_lists(location: Location) -> DataFrame:
    """Read URLs from JSON arrays. A file too large for a task fails the job rather than being treated as corrupt."""
    files_df = location.spark.read.text(escape_glob(location.path), wholetext=True)
    return files_df.selectExpr(
        "explode_outer(from_json(value, 'array<string>')) AS url"
    ).filter("url IS NOT NULL")


class SeenUrlStore(StoredTable):
    """URL deduplication state under ``root``, seeded from the read-only JSON arrays or Parquet table at ``initial``.

    Missing state and files without a valid JSON array are treated as empty: at worst, some articles are
    collected again. Each version also stores its URLs as JSON arrays in its ``URL_LISTS_DIR`` subdirectory;
    reading those files in name order preserves row order.
    """

    def __init__(self, root: Location, initial: Location | None = None):
        super().__init__(root, TABLES["seen_urls"])
        self.initial = initial

    def _fill(self, folder: Location, df: DataFrame) -> None:
        df.select("url").sortWithinPartitions("url").write.parquet(folder.path)
        json_urls_df = df.selectExpr("to_json(array(url)) AS listed").selectExpr(
            "substring(listed, 2, length(listed) - 2)"
        )
        write_arrays(json_urls_df, folder / URL_LISTS_DIR)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the seen URLs, or at least those matching ``only``. The result may contain duplicates."""
        if self.initial and self.initial.exists():
            if is_table(self.initial.path):
                return (
                    super()
                    .read(only)
                    .union(
                        self.initial.spark.read.schema(self.schema).parquet(
                            self.initial.path
                        )
                    )
                )
            self._import_lists()
        return super().read(only)

    def _import_lists(self) -> None:
        """Import the initial JSON arrays once, re-importing them only if they change."""
        fingerprint = (
            f"{self.initial.uri} {self.initial.modified_at()} {self.initial.size()}"
        )
        if not self.versions.has(
            tag := f"import-{hashlib.sha1(fingerprint.encode()).hexdigest()[:12]}"
        ):
            self.write(_read_url_lists(self.initial), tag)
            log.info("imported the seen URLs of %s", self.initial)
