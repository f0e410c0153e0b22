"""Event topics backed by Kafka, or by a directory of Parquet files that emulates it."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.types import StructType

from presslake.schemas import INT, LONG, MESSAGE_SCHEMA, record
from presslake.session import cached
from presslake.sources.files import Location, published_once
from presslake.sources.inputs import BYTES_PER_BATCH, stream_parquet
from presslake.sources.runs import read_files_recursive
from presslake.sources.versions import StoredTable

RAW_TOPIC = "news-raw"
# Columns that uniquely identify a message within a topic.
PARTITION_OFFSET_COLUMNS = ["partition_no", "offset_no"]

# Callback that writes a batch under a tag that is stable across retries.
type Store = Callable[[DataFrame, str], None]

# Each row is a bitmap of 64 consecutive offsets in one partition.
_OFFSET_BITMAP_SCHEMA = record(block=LONG, partition_no=INT, bits=LONG)


class Topic(ABC):
    name: str

    @abstractmethod
    def deliveries(self) -> DataFrame:
        """Read the topic as a stream of ``MESSAGE_SCHEMA`` rows, with at-least-once delivery."""

    @abstractmethod
    def each_once(self, write_batch: Store, state_dir: Location) -> Store:
        """Wrap ``write_batch`` with deduplication, so it receives only the first delivery of each message."""

    @abstractmethod
    def create(self) -> None:
        """Ensure the topic is readable, even if nothing is ever published to it."""

    @abstractmethod
    def publish(
        self, messages_df: DataFrame, order_by: Sequence[str], tag: str = ""
    ) -> None:
        """Publish ``message_key`` and ``message_value``, ordered by ``order_by`` within each key.

        ``tag`` identifies the batch, for topics that support idempotent retries.
        """


@dataclass
class FolderTopic(Topic):
    """A topic stored as Parquet files. Offsets increase within each partition but are not contiguous.

    Consumers track every processed offset in a bitmap, so duplicates are detected however late they arrive.
    """

    location: Location
    name: str = RAW_TOPIC
    bytes_per_batch: int = BYTES_PER_BATCH
    partitions: int = 8

    def deliveries(self) -> DataFrame:
        return stream_parquet(
            self.location, MESSAGE_SCHEMA, self.bytes_per_batch
        ).filter(col("topic") == self.name)

    def each_once(self, write_batch: Store, state_dir: Location) -> Store:
        seen_offsets = StoredTable(
            state_dir,
            _OFFSET_BITMAP_SCHEMA,
            ["block", "partition_no"],
            combine=["bit_or(bits) AS bits"],
        )

        def write_deduplicated(batch_df: DataFrame, tag: str) -> None:
            bitmap_exprs = (
                "shiftright(offset_no, 6) AS block",
                "shiftleft(1L, int(offset_no & 63)) AS bits",
            )
            with cached(
                batch_df.dropDuplicates(PARTITION_OFFSET_COLUMNS).selectExpr(
                    "*", *bitmap_exprs
                )
            ) as messages_df:
                bitmaps_df = seen_offsets.read(
                    only=messages_df.select("block")
                ).withColumnRenamed("bits", "earlier_bits")
                new_messages_df = messages_df.join(
                    bitmaps_df, seen_offsets.key, "left"
                ).filter("bits & nvl(earlier_bits, 0) = 0")
                write_batch(new_messages_df.select(*batch_df.columns), tag)
                # Commit offsets last, so a retry after an earlier failure reprocesses the same messages.
                seen_offsets.write(messages_df, tag)

        return write_deduplicated

    def create(self) -> None:
        self.location.make_folder()

    def publish(
        self, messages_df: DataFrame, order_by: Sequence[str], tag: str = ""
    ) -> None:
        offset_file = self.location / "_next_offset"
        start_offset = int(offset_file.read_bytes()) if offset_file.exists() else 0
        records_df = messages_df.orderBy(*order_by).withColumns(
            {
                "offset_no": monotonically_increasing_id() + start_offset,
                "partition_no": pmod(F.hash("message_key"), lit(self.partitions)),
                "topic": lit(self.name),
                "sent_at": current_timestamp(),
            }
        )
        with published_once(
            self.location / f"batch-{tag or uuid.uuid4().hex}"
        ) as batch_dir:
            records_df.select(*MESSAGE_SCHEMA.names, *order_by).write.parquet(
                batch_dir.path
            )
            [max_offset] = (
                read_files_recursive(
                    batch_dir, "parquet", "parquet", schema=MESSAGE_SCHEMA
                )
                .agg(F.max("offset_no"))
                .first()
            )
            offset_file.replace_content(
                str(start_offset if max_offset is None else max_offset + 1).encode()
            )

    def messages(self, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
        """Read all published messages as a batch DataFrame. ``schema`` may include the ordering columns."""
        return read_files_recursive(self.location, "parquet", "parquet", schema=schema)


@dataclass
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka-0-10`` package.

    A micro-batch is triggered when ``batch_size`` messages are available or after ``flush_seconds``. Offsets are
    tracked in the streaming checkpoint rather than in a consumer group.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = RAW_TOPIC
    starting_offsets: str = "earliest"
    batch_size: int = 50
    flush_seconds: int = 10
    max_batch_size: int = 10_000_000

    def deliveries(self) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "minOffsetsPerTrigger": self.batch_size,
            "maxTriggerDelay": f"{self.flush_seconds}s",
            "maxOffsetsPerTrigger": self.max_batch_size,
        }
        return self.spark.readStream.load(format="kafka", **options).selectExpr(
            "offset AS offset_no",
            "partition AS partition_no",
            "topic",
            "timestamp AS sent_at",
            "make_valid_utf8(string(key)) AS message_key",
            "value AS message_value",
        )

    def each_once(self, write_batch: Store, state_dir: Location) -> Store:
        """Return ``write_batch`` unchanged: Spark reads each Kafka offset exactly once, so no state is needed."""
        return write_batch

    def create(self) -> None:
        """Do nothing: topics are auto-created by the broker on first use or provisioned in advance."""

    def publish(
        self, messages_df: DataFrame, order_by: Sequence[str], tag: str = ""
    ) -> None:
        sorted_df = messages_df.repartition("message_key").sortWithinPartitions(
            *order_by
        )
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        records_df = sorted_df.selectExpr(
            "message_key AS key", "message_value AS value"
        )
        records_df.write.save(format="kafka", mode="append", **options)
