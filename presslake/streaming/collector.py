"""The streaming collector: emits one event per newly discovered URL."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from presslake.operators.collection import (
    enrich_candidates,
    build_poll_events,
    get_latest_candidate_fetches,
    with_page_bodies,
)
from presslake.operators.discovery import document_links, poll_candidates
from presslake.operators.enrichment import EventOptions
from presslake.operators.events import events_to_messages
from presslake.operators.rows import first_per_key
from presslake.schemas import EVENT_SCHEMA, TIMESTAMP, INT, STRING, record
from presslake.session import small_python_batches, spilled
from presslake.sources.files import Location, published_once
from presslake.sources.inputs import (
    TABLES,
    read_catalogue,
    repartition_if_small,
    stream_parquet,
    table_path,
)
from presslake.sources.json_files import write_lines
from presslake.sources.runs import read_files_recursive
from presslake.sources.seen import SeenUrlStore
from presslake.sources.topics import Topic
from presslake.streaming.page_index import PageIndex
from presslake.streaming.runner import run_stream

log = logging.getLogger(__name__)

STREAM_POLL_LIMIT = 50
POLL_SECONDS = 60
STREAM_EVENT_OPTIONS = EventOptions(ingestion_mode="streaming")

_DISCOVERY_ORDER = ("polled_at", "source", "position")
_DISCOVERY_SCHEMA = record(url=STRING, source=STRING, polled_at=TIMESTAMP, position=INT)


class Collector:
    """Streams polls from ``data_dir``, where they are expected to arrive complete and in chronological order.

    The event log, seen URLs, page index and streaming checkpoint are stored in ``folder``. URLs in
    ``already_seen``, which defaults to the ``seen_urls`` table in ``data_dir``, are never emitted.

    If no poll spans multiple files, set ``bytes_per_batch`` to process a backlog in micro-batches of bounded size.
    Exported tables do not guarantee this, so by default all pending files are processed in one micro-batch.
    """

    def __init__(
        self,
        data_dir: str,
        folder: Location,
        poll_limit: int = STREAM_POLL_LIMIT,
        options: EventOptions = STREAM_EVENT_OPTIONS,
        already_seen: Location | None = None,
        bytes_per_batch: int | None = None,
    ):
        self.data_dir = data_dir
        self.folder = folder
        self.poll_limit = poll_limit
        self.options = options
        self.bytes_per_batch = bytes_per_batch
        self.event_log = folder / "event_log"
        self.seen = SeenUrlStore(
            folder / "seen_urls", already_seen or self._input("seen_urls")
        )
        self.pages = PageIndex(self._input("page_fetches"), folder / "page_index")

    def _input(self, table: str) -> Location:
        return Location(self.folder.spark, table_path(self.data_dir, table))

    def run(self, topic: Topic, every_seconds: float | None = None) -> StreamingQuery:
        topic.create()
        self.event_log.make_folder()
        polls_df = stream_parquet(
            self._input("index_fetches"), TABLES["index_fetches"], self.bytes_per_batch
        )
        return run_stream(
            polls_df,
            self.folder / "checkpoint",
            partial(self._emit, topic),
            every_seconds,
        )

    def _unseen(self, documents_df: DataFrame) -> DataFrame:
        deduplicated_df = first_per_key(
            poll_candidates(documents_df, self.poll_limit), ["url"], _DISCOVERY_ORDER
        )
        return deduplicated_df.join(
            self.seen.read(only=documents_df.selectExpr("explode(links.url) AS url")),
            "url",
            "anti",
        )

    def _emit(self, topic: Topic, fetches_df: DataFrame, tag: str) -> None:
        spark = fetches_df.sparkSession
        sources = read_catalogue(spark, self.data_dir)
        links_df = document_links(
            repartition_if_small(fetches_df, self._input("index_fetches")),
            sources,
            self.poll_limit,
        )
        with small_python_batches(spark), spilled(links_df) as documents_df, spilled(
            self._unseen(documents_df)
        ) as new_urls_df:
            if not (new_url_count := new_urls_df.count()):
                return
            self.pages.catch_up()
            with spilled(
                get_latest_candidate_fetches(
                    new_urls_df, self.pages.table.read(only=new_urls_df.select("url"))
                )
            ) as latest_fetches_df:
                pages_df = with_page_bodies(
                    latest_fetches_df, self.pages.files_of(latest_fetches_df)
                )
                events_df = build_poll_events(
                    enrich_candidates(new_urls_df, pages_df, sources, self.options),
                    self.options,
                )
                self._deliver(topic, events_to_messages(events_df), new_urls_df, tag)
        log.info("emitted %d events to %s", new_url_count, topic.name)

    def _deliver(
        self, topic: Topic, messages_df: DataFrame, new_urls_df: DataFrame, tag: str
    ) -> None:
        """Log and publish the events before marking their URLs as seen, so that a failed publish is retried."""
        with spilled(messages_df) as messages_df:
            with published_once(self.event_log / f"batch-{tag}") as batch_dir:
                write_lines(
                    messages_df.selectExpr("string(message_value)"),
                    batch_dir / "events",
                )
                new_urls_df.select(*_DISCOVERY_SCHEMA.names).write.parquet(
                    (batch_dir / "discoveries").path
                )
            topic.publish(messages_df, _DISCOVERY_ORDER, tag)
        self.seen.write(new_urls_df, tag)

    def emitted(self) -> DataFrame:
        """Return all logged events, each joined with the poll and position at which its URL was discovered."""
        events_df = read_files_recursive(
            self.event_log, "jsonl", "json", schema=EVENT_SCHEMA
        )
        discoveries_df = read_files_recursive(
            self.event_log, "parquet", "parquet", schema=_DISCOVERY_SCHEMA
        )
        return discoveries_df.join(
            events_df.withColumn("url", col("article.url")), "url"
        )
