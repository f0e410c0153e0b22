"""A data lake layer stored as a table on an object store that supports put, list and get, but not rename.

Spark's built-in writers commit by renaming files, so here each task writes a uniquely named Parquet object directly.
A commit then writes a manifest of those objects, followed by an empty commit marker. Readers use only committed
manifests.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from presslake.sources.blobs import unique_attempt_name, create_blob
from presslake.sources.files import Location, escape_glob
from presslake.sources.versions import create_empty_df

_COMMIT_MARKER = ".done"


class PublishedTable:
    def __init__(self, root: Location):
        self.root = root
        self._lists = root / "_publications"

    def exists(self) -> bool:
        return self._lists.exists()

    def read(self, schema: StructType) -> DataFrame:
        manifests = (
            self._lists / marker.name.removesuffix(_COMMIT_MARKER)
            for marker in self._lists.glob(f"*{_COMMIT_MARKER}")
        )
        object_names = [
            name
            for manifest in manifests
            for name in manifest.read_bytes().decode().split()
        ]
        paths = [escape_glob((self.root / name).path) for name in object_names]
        return (
            self.root.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.root.spark, schema)
        )

    def publish(self, df: DataFrame) -> None:
        """Append rows atomically, writing one object per non-empty partition."""
        root = self.root.uri
        commit_id = unique_attempt_name("publication")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                object_name = f"{commit_id}/{unique_attempt_name('part')}.parquet"
                with create_blob(f"{root}/{object_name}") as sink, pq.ParquetWriter(
                    sink, first_batch.schema
                ) as writer:
                    for batch in chain([first_batch], batches):
                        writer.write_batch(batch)
                yield pa.record_batch({"name": [object_name]})

        # Create the manifest directory first: it tells readers to use manifests rather than scan the root.
        self._lists.make_folder()
        if (
            object_names := df.mapInArrow(write_partition, "name string")
            .toArrow()["name"]
            .to_pylist()
        ):
            (self._lists / commit_id).write_bytes("\n".join(object_names).encode())
            (self._lists / f"{commit_id}{_COMMIT_MARKER}").touch()
