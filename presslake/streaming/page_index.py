"""A file index of fetched pages, so that a stream reads only the files containing the pages it needs."""

from pyspark.sql import DataFrame

from presslake.schemas import LONG, STRING, record
from presslake.sources.files import Location, escape_glob
from presslake.sources.inputs import TABLES, stream_parquet
from presslake.sources.versions import StoredTable, create_empty_df
from presslake.streaming.runner import run_stream


class PageIndex:
    """Index of the ``url``, ``fetch_id`` and ``file`` of every successful fetch in ``pages``, stored in ``folder``."""

    def __init__(self, pages: Location, folder: Location):
        self.pages = pages
        self.folder = folder
        self.table = StoredTable(
            folder / "table", record(url=STRING, fetch_id=LONG, file=STRING)
        )

    def catch_up(self) -> None:
        """Index the page files added since the last checkpoint."""
        fetches_df = stream_parquet(self.pages, TABLES["page_fetches"]).filter(
            "body IS NOT NULL"
        )
        entries_df = fetches_df.selectExpr(
            "url",
            "fetch_id",
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file",
        )
        run_stream(entries_df, self.folder / "checkpoint", self._add)

    def _add(self, entries_df: DataFrame, batch_tag: str) -> None:
        self.table.write(entries_df.sortWithinPartitions("url"), batch_tag)

    def files_of(self, entries_df: DataFrame) -> DataFrame:
        """Read all fetches from the files referenced by the given index entries."""
        spark = self.pages.spark
        schema = TABLES["page_fetches"]
        paths = [
            escape_glob(path)
            for [path] in entries_df.select("file").distinct().collect()
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
