"""Tables updated incrementally from the topic.

Late events are always counted, so windows never close and their state never expires. That state is therefore
kept in tables rather than in the streaming state store. Each batch writes only its partial aggregates, which
are merged on read.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from presslake.functions.dates import parse_stamp
from presslake.functions.values import coalesce_unknown
from presslake.operators import gold
from presslake.operators.events import decode_messages, with_event_fields
from presslake.operators.rows import with_columns_computed_once, first_per_key
from presslake.operators.silver import HAS_KEYS, flatten
from presslake.operators.trends import each_once
from presslake.schemas import (
    DOUBLE,
    FLAT_EVENT_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    STRING_ARRAY,
    record,
)
from presslake.session import cached
from presslake.sources.files import Location
from presslake.sources.topics import Topic
from presslake.sources.versions import StoredTable
from presslake.streaming.bronze import BAD_MESSAGE
from presslake.streaming.runner import run_stream

# Sort key that puts messages in send order, regardless of arrival order.
_SEND_ORDER_SCHEMA = record(sent_at=TIMESTAMP, partition_no=INT, offset_no=LONG)


class LiveTable(ABC):
    """Base class for a streaming table whose data, offsets and checkpoint are stored under ``folder``."""

    schema: StructType
    key: tuple[str, ...] = ()
    combine: tuple[str, ...] = ()

    def __init__(self, folder: Location):
        self.folder = folder
        self.table = StoredTable(folder / "table", self.schema, self.key, self.combine)

    @abstractmethod
    def arrivals(self, topic: Topic) -> DataFrame:
        """Return the input stream with the columns this table needs, including partition and offset."""

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into the rows to write."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        self.table.write(self.changes(batch_df), batch_tag)

    def run(self, topic: Topic, every_seconds: float | None = None) -> StreamingQuery:
        write_batch = topic.each_once(self.store, self.folder / "offsets")
        return run_stream(
            self.arrivals(topic), self.folder / "checkpoint", write_batch, every_seconds
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _read_events(topic: Topic, *fields: str) -> DataFrame:
    """Stream the send-order columns and the given event fields, which are null if the payload is not a JSON object."""
    return with_event_fields(decode_messages(topic.deliveries()), *fields).select(
        *_SEND_ORDER_SCHEMA.names, *fields
    )


def _read_timestamped_events(topic: Topic, *fields: str) -> DataFrame:
    events_df = _read_events(topic, "scraping_timestamp", *fields)
    return with_columns_computed_once(
        events_df, scraped_at=parse_stamp("scraping_timestamp")
    ).filter("scraped_at IS NOT NULL")


class DeadLetterTable(LiveTable):
    """Messages that failed to decode, with their raw bytes."""

    schema = BAD_MESSAGE

    def arrivals(self, topic: Topic) -> DataFrame:
        return (
            decode_messages(topic.deliveries())
            .filter("reason IS NOT NULL")
            .select(*self.schema.names)
        )


class UrlRegistry(LiveTable):
    """The earliest message and the message count for each URL on the topic."""

    _first = record(_SEND_ORDER_SCHEMA, article_id=STRING, source=STRING, title=STRING)
    schema = record(url=STRING, first=_first, message_count=LONG)
    key = ("url",)
    combine = ("min(first) AS first", "sum(message_count) AS message_count")

    def arrivals(self, topic: Topic) -> DataFrame:
        return _read_events(topic, "url", "article_id", "source", "title").filter(
            "url <> ''"
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumns(
            {"first": struct(*self._first.names), "message_count": lit(1)}
        )

    def read(self) -> DataFrame:
        first_message_exprs = (
            "first.sent_at AS first_sent_at",
            "first.article_id",
            "first.source",
            "first.title",
        )
        return self.table.read().selectExpr(
            "url", *first_message_exprs, "message_count"
        )


class TopicWindows(LiveTable):
    """Event counts and sentiment per topic, in one-hour tumbling windows of scrape time."""

    _sums = record(
        event_count=LONG,
        positive_count=LONG,
        negative_count=LONG,
        scored_count=LONG,
        score_sum=DOUBLE,
    )
    schema = record(record(window_start=TIMESTAMP, topic=STRING), _sums)
    key = ("window_start", "topic")
    combine = tuple(f"sum({name}) AS {name}" for name in _sums.names)

    def arrivals(self, topic: Topic) -> DataFrame:
        return _read_timestamped_events(topic, "topic", "sentiment", "sentiment_score")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumns(
            {"hour": window("scraped_at", "1 hour"), "topic": coalesce_unknown("topic")}
        ).selectExpr(
            "hour.start AS window_start",
            "topic",
            "1 AS event_count",
            "if(sentiment = 'positive', 1, 0) AS positive_count",
            "if(sentiment = 'negative', 1, 0) AS negative_count",
            "nvl2(sentiment_score, 1, 0) AS scored_count",
            "sentiment_score AS score_sum",
        )

    def read(self) -> DataFrame:
        mean_expr = "try_divide(score_sum, scored_count) AS mean_sentiment"
        return self.table.read().selectExpr(
            "* EXCEPT (scored_count, score_sum)", mean_expr
        )


class CompanyBursts(LiveTable):
    """Per-company session windows (bursts) of two or more events, with gaps of less than six hours.

    Events in the same six-hour bucket always belong to one burst, so each batch is pre-aggregated by bucket and
    merged only with the stored bursts within the session gap. A late event can merge two bursts without rereading
    any events. A burst merged into an earlier one is written as a tombstone with an ``event_count`` of 0.
    """

    GAP_SECONDS = 6 * 3600

    schema = record(
        company=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        event_count=LONG,
        sources=STRING_ARRAY,
    )
    key = ("company", "first_at")

    def arrivals(self, topic: Topic) -> DataFrame:
        return _read_timestamped_events(topic, "source", "companies_mentioned")

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        time_bucket = floor(unix_seconds("scraped_at") / self.GAP_SECONDS)
        agg_exprs = (
            F.min("scraped_at"),
            F.max("scraped_at"),
            count("*"),
            collect_set("source"),
        )
        buckets_df = (
            each_once(batch_df, "companies_mentioned", "company")
            .groupBy("company", time_bucket.alias("slot"))
            .agg(*agg_exprs)
        )
        with cached(buckets_df.drop("slot").toDF(*self.schema.names)) as buckets_df:
            existing_df = self._neighbours(buckets_df).withColumn(
                "stored_at", col("first_at")
            )
            self.table.write(
                self._merged(
                    existing_df.unionByName(buckets_df, allowMissingColumns=True)
                ),
                batch_tag,
            )

    def _neighbours(self, buckets_df: DataFrame) -> DataFrame:
        gap = f"INTERVAL {self.GAP_SECONDS} SECONDS"
        bounds_df = buckets_df.selectExpr(
            "company AS about",
            f"first_at - {gap} AS after",
            f"last_at + {gap} AS before",
        )
        is_within_gap = expr(
            "company = about AND last_at > after AND first_at < before"
        )
        return (
            self.table.read(only=buckets_df.select("company"))
            .filter("event_count > 0")
            .join(bounds_df, is_within_gap, "semi")
        )

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        company_window = Window.partitionBy("company").orderBy("first_at")
        previous_end = F.max("last_at").over(
            company_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = (
            unix_seconds("first_at") - unix_seconds(previous_end) >= self.GAP_SECONDS
        )
        bursts_df = (
            intervals_df.withColumn("opens_burst", is_new_burst)
            .withColumn("burst", count_if("opens_burst").over(company_window))
            .groupBy("company", "burst")
            .agg(
                expr(
                    "array_union(array(min(first_at)), collect_list(stored_at)) AS starts"
                ),
                expr("max(last_at) AS last_at"),
                expr("sum(event_count) AS total"),
                expr("array_distinct(flatten(collect_list(sources))) AS sources"),
            )
        )
        exploded_df = bursts_df.selectExpr("*", "posexplode(starts) AS (at, first_at)")
        return exploded_df.withColumn("event_count", expr("if(at = 0, total, 0)"))

    def read(self) -> DataFrame:
        bursts_df = self.table.read().filter("event_count >= 2")
        return bursts_df.selectExpr(
            "* EXCEPT (sources)", "bigint(size(sources)) AS source_count"
        )


class LiveGold(LiveTable):
    """A silver table deduplicated by article ID, and the gold counts aggregated from it.

    Counts are updated with deltas. When a late-arriving record was sent earlier than the stored one, it replaces
    that record and retracts its contribution to the counts.
    """

    schema = record(metric_name=STRING, value=STRING, article_count=LONG)
    key = ("metric_name", "value")
    combine = ("sum(article_count) AS article_count",)

    def __init__(self, folder: Location, top_limit: int = gold.TOP_LIMIT):
        super().__init__(folder)
        self.top_limit = top_limit
        self.silver = StoredTable(
            folder / "silver",
            record(FLAT_EVENT_SCHEMA, sent=_SEND_ORDER_SCHEMA),
            ["article_id"],
        )
        self.quarantine = DeadLetterTable(folder / "quarantine")

    def arrivals(self, topic: Topic) -> DataFrame:
        # Keep the raw bytes only for messages routed to the dead-letter table.
        dead_letter = when(isnotnull("reason"), struct(*BAD_MESSAGE.names))
        decoded_df = decode_messages(topic.deliveries()).withColumn(
            "undecodable", dead_letter
        )
        return flatten(decoded_df).select(
            *_SEND_ORDER_SCHEMA.names, *FLAT_EVENT_SCHEMA.names, "undecodable"
        )

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        events_df = (
            batch_df.withColumn("sent", struct(*_SEND_ORDER_SCHEMA.names))
            .filter(HAS_KEYS)
            .select(*self.silver.schema.names)
        )
        with cached(batch_df), cached(
            first_per_key(events_df, ["article_id"], ["sent"])
        ) as incoming_df:
            self.quarantine.store(
                batch_df.filter("undecodable IS NOT NULL").select("undecodable.*"),
                batch_tag,
            )
            existing_df = self.silver.read(only=incoming_df.select("article_id"))
            with cached(
                existing_df.select("article_id", "sent", *gold.METRIC_COLUMNS)
            ) as existing_df:
                self._merge(incoming_df, existing_df, batch_tag)

    def _merge(
        self, incoming_df: DataFrame, existing_df: DataFrame, batch_tag: str
    ) -> None:
        def alias_join_columns(df: DataFrame) -> DataFrame:
            return df.selectExpr("article_id AS rival_id", "sent AS rival_sent")

        upserts_df = incoming_df.join(
            alias_join_columns(existing_df),
            expr("article_id = rival_id AND rival_sent <= sent"),
            "anti",
        )
        retractions_df = existing_df.join(
            alias_join_columns(incoming_df),
            expr("article_id = rival_id AND rival_sent < sent"),
            "semi",
        )
        deltas_df = upserts_df.selectExpr(
            *existing_df.columns, "1 AS article_count"
        ).union(retractions_df.selectExpr("*", "-1"))
        # Write the counts first: a retry computes the same deltas as long as silver is unchanged.
        self.table.write(
            gold.explode_metric_values(deltas_df, keep=["article_count"]), batch_tag
        )
        self.silver.write(upserts_df, batch_tag)

    def read(self) -> DataFrame:
        """Return the top values for each metric, with their ``rank``."""
        top_counts_df = gold.get_top_counts(
            self.table.read().filter("article_count > 0"), self.top_limit
        )
        return top_counts_df.select("metric_name", "value", "rank", "article_count")
