"""The bronze writer: ingests the raw topic as JSON Lines and quarantines undecodable messages."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from presslake.operators.events import decode_messages
from presslake.schemas import MESSAGE_SCHEMA, STRING, record
from presslake.session import cached
from presslake.sources.files import Location
from presslake.sources.json_files import write_lines
from presslake.sources.lake import (
    format_bronze_line,
    read_bronze_messages,
    run_location,
)
from presslake.sources.runs import is_committed, new_run
from presslake.sources.topics import PARTITION_OFFSET_COLUMNS, Topic
from presslake.sources.versions import StoredTable
from presslake.streaming.runner import run_stream

log = logging.getLogger(__name__)

FLUSH_SECONDS = 10
OBJECT_BYTES = 128 << 20
BAD_MESSAGE = record(MESSAGE_SCHEMA, reason=STRING)


class BronzeWriter:
    """Writes each micro-batch to a run directory under ``<root>/<topic>/YYYY/MM/DD/HH``.

    Each object is limited to roughly ``OBJECT_BYTES``, and to ``object_size`` messages if that is set.
    """

    def __init__(self, root: Location, topic: Topic, object_size: int | None = None):
        self.topic = topic
        self.object_size = object_size
        self.zone = root / topic.name
        self.quarantine = StoredTable(self.zone / "_quarantine", BAD_MESSAGE)

    def run(self, every_seconds: float | None = None) -> StreamingQuery:
        decoded_df = decode_messages(self.topic.deliveries()).drop("json_text", "event")
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
        messages_df = decoded_df.withColumn("batch_time", current_timestamp())
        write_batch = self.topic.each_once(self._land, self.zone / "_offsets")
        return run_stream(
            messages_df, self.zone / "_checkpoint", write_batch, every_seconds
        )

    def _land(self, messages_df: DataFrame, tag: str) -> None:
        with cached(messages_df):
            agg_exprs = (
                "count(*)",
                "count(reason)",
                "sum(length(message_value))",
                "unix_micros(max(batch_time))",
            )
            total_count, invalid_count, total_bytes, batch_time_micros = (
                messages_df.selectExpr(*agg_exprs).first()
            )
            if invalid_count:
                self.quarantine.write(messages_df.filter("reason IS NOT NULL"), tag)
                log.warning(
                    "set %d undecodable messages aside in %s",
                    invalid_count,
                    self.quarantine.versions.root,
                )
            if total_count > invalid_count:
                target = run_location(
                    self.zone,
                    "events",
                    datetime.fromtimestamp(batch_time_micros / 1e6, UTC),
                    tag,
                )
                self._write(messages_df.filter("reason IS NULL"), total_bytes, target)
                log.info(
                    "landed %d messages in %s", total_count - invalid_count, target
                )

    def _write(self, messages_df: DataFrame, size: int, target: Location) -> None:
        if is_committed(target):
            return
        # Preserve offset order within each topic partition, because silver keeps the first record per article.
        sorted_df = messages_df.repartitionByRange(
            size // OBJECT_BYTES + 1, *PARTITION_OFFSET_COLUMNS
        ).sortWithinPartitions(*PARTITION_OFFSET_COLUMNS)
        with new_run(target) as run_dir:
            write_lines(
                sorted_df.select(format_bronze_line()), run_dir, self.object_size
            )

    def landed(self) -> DataFrame:
        return read_bronze_messages(self.zone)
