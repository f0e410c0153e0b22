"""Readers for the Parquet input tables, each stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from presslake import schemas
from presslake.schemas import (
    BINARY,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    STRING,
    STRING_ARRAY,
    record,
)
from presslake.sources.files import Location, escape_glob

TABLES = {
    "news_sources": record(
        source=STRING,
        country=STRING,
        language=STRING,
        homepage_url=STRING,
        listing_url=STRING,
        feed_url=STRING,
        extra_listing_urls=STRING_ARRAY,
        extra_feed_urls=STRING_ARRAY,
        default_author=STRING,
        url_rule=STRING,
        sitemap_rule=STRING,
    ),
    "index_fetches": record(
        fetch_id=LONG,
        source=STRING,
        polled_at=TIMESTAMP,
        kind=STRING,
        url=STRING,
        body=STRING,
    ),
    "page_fetches": record(
        fetch_id=LONG,
        source=STRING,
        url=STRING,
        fetched_at=TIMESTAMP,
        header_charset=STRING,
        body=BINARY,
        fetch_error=STRING,
    ),
    "seen_urls": record(url=STRING),
    "article_texts": record(
        text_id=LONG,
        source=STRING,
        url=STRING,
        scraped_at=TIMESTAMP,
        title=STRING,
        subtitle=STRING,
        author=STRING,
        category=STRING,
        published_text=STRING,
        content=STRING,
        fetch_error=STRING,
        editor_topic=STRING,
        editor_tone=STRING,
        editor_false=BOOLEAN,
    ),
    "news_messages": schemas.MESSAGE_SCHEMA,
    "bronze_lines": schemas.BRONZE_LINE_SCHEMA,
    "silver_articles": schemas.SILVER_ROW_SCHEMA,
    "gold_snapshots": schemas.GOLD_DELIVERY_SCHEMA,
}

# Maximum micro-batch size when processing a backlog of files.
BYTES_PER_BATCH = 16 << 30

_BROADCAST_BYTES = 4 << 20
# Spark's minimum split size, although far less compressed text is enough to keep a core busy.
_SMALLEST_SPLIT_BYTES = 4 << 20
_BYTES_WORTH_A_TASK = 128 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether an input path is a Parquet table rather than a lake directory."""
    return str(path).rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def repartition_if_small(rows: DataFrame, location: Location) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are returned unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = location.size()
    num_partitions = min(parallelism, size_bytes // _BYTES_WORTH_A_TASK)
    estimated_splits = size_bytes // _SMALLEST_SPLIT_BYTES + 1
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1.5 * estimated_splits
        else rows
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, name), Location(spark, table_path(data_dir, name))
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source catalogue, from its table or else from a hand-kept list in ``news_sources.json``.

    It is broadcast while it is small, so that a busy source never becomes a hot join key.
    """
    reader = spark.read.schema(TABLES["news_sources"])
    table = Location(spark, table_path(data_dir, "news_sources"))
    json_file = Location(spark, data_dir) / "news_sources.json"
    if table.exists() or not json_file.exists():
        sources = reader.parquet(table.path)
        size_bytes = table.size()
    else:
        sources = reader.json(json_file.path, multiLine=True, mode="FAILFAST")
        size_bytes = json_file.size()
    return broadcast(sources) if size_bytes <= _BROADCAST_BYTES else sources


def stream_parquet(
    location: Location,
    schema: StructType,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files arriving under a directory, oldest first."""
    reader = location.spark.readStream.schema(schema).option(
        "recursiveFileLookup", True
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if location.is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        return reader.parquet(
            f"{escape_glob(location.parent.path)}/{{{escape_glob(location.name)}}}"
        )
    return reader.parquet(location.path)
