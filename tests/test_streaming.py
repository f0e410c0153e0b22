"""Check that streaming results are unaffected by message order, batching and restarts after failure."""

import hashlib
import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path
from random import Random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from presslake.queries import streams, streams_sql
from presslake.schemas import MESSAGE_SCHEMA
from presslake.sources.topics import FolderTopic, KafkaTopic
from presslake.streaming import live
from presslake.streaming.bronze import BronzeWriter
from tests.support import (
    assert_same_rows,
    build_event_line,
    failing,
    read_tables,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_rows,
)


@pytest.fixture
def arrivals(folder, tmp_path, awkward_dir) -> Iterator[FolderTopic]:
    """Return an iterator that writes randomly ordered messages in two batches, yielding the topic after each."""

    def write_batches() -> Iterator[FolderTopic]:
        messages = read_tables(awkward_dir)["news_messages"]
        Random(0).shuffle(messages)
        for batch_id in (0, 1):
            write_rows(
                tmp_path / f"topic/{batch_id}.parquet",
                messages[batch_id::2],
                MESSAGE_SCHEMA,
            )
            yield FolderTopic(folder / "topic")

    return write_batches()


def sort_by_partition_offset(rows: list[dict]) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row["partition_no"], row["offset_no"]))
    return [
        (row["partition_no"], row["offset_no"], json.loads(row["event_json"]))
        for row in sorted_rows
    ]


@pytest.mark.parametrize(
    "kind, statement",
    [
        (live.UrlRegistry, "STREAM_FIRST_SEEN_URLS"),
        (live.TopicWindows, "STREAM_TOPIC_WINDOWS"),
        (live.CompanyBursts, "STREAM_COMPANY_BURSTS"),
        (live.LiveGold, "STREAM_SILVER_AND_GOLD"),
    ],
)
def test_live_table_recovers_from_failure_before_offset_commit(
    folder, arrivals, awkward_dir, kind, statement
):
    kind(folder / "live").run(next(arrivals))
    topic = next(arrivals)
    with failing(kind, "store", after_doing_it=True):
        kind(folder / "live").run(topic)
    table = kind(folder / "live")
    table.run(topic)
    assert_same_rows(
        collect_rows(table.read()),
        run_sql(getattr(streams_sql, statement), awkward_dir),
    )


def test_live_gold_recovers_from_failure_between_count_and_silver_writes(
    folder, arrivals, awkward_dir
):
    table = live.LiveGold(folder / "live")
    table.run(next(arrivals))
    topic = next(arrivals)
    with failing(table.silver, "write"):
        table.run(topic)
    table.run(topic)

    assert_same_rows(
        collect_rows(table.read()),
        run_sql(streams_sql.STREAM_SILVER_AND_GOLD, awkward_dir),
    )
    article_ids = collect_sorted_values(table.silver.read(), "article_id")
    assert len(article_ids) == len(set(article_ids))
    assert table.quarantine.read().count() == len(
        run_sql(streams_sql.MESSAGE_QUARANTINE, awkward_dir)
    )


def test_bronze_writer_recovers_from_failures_before_and_after_write(
    folder, tmp_path, arrivals, awkward_dir
):
    writer = BronzeWriter(folder / "bronze", next(arrivals), object_size=50)
    writer.run()
    next(arrivals)
    for fail_after_write in (False, True):
        with failing(BronzeWriter, "_write", fail_after_write):
            writer.run()
    writer.run()

    assert sort_by_partition_offset(
        collect_rows(writer.landed())
    ) == sort_by_partition_offset(run_sql(streams_sql.DECODABLE_MESSAGES, awkward_dir))
    bronze_files = list(tmp_path.glob("bronze/news-raw/????/??/??/??/*/*.jsonl"))
    assert max(path.read_bytes().count(b"\n") for path in bronze_files) == 50
    quarantined_df = writer.quarantine.read().select(
        "partition_no", "offset_no", "message_value"
    )
    assert_same_rows(
        collect_rows(quarantined_df),
        run_sql(streams_sql.UNDECODABLE_MESSAGES, awkward_dir),
    )


def test_bronze_rows_include_article_id_and_landing_hour(spark, sample_dir):
    bronze_rows = collect_rows(streams.messages_to_bronze(spark, sample_dir))
    expected = run_sql(streams_sql.DECODABLE_MESSAGES, sample_dir)
    assert sort_by_partition_offset(bronze_rows) == sort_by_partition_offset(expected)
    get_row_key = itemgetter("partition_no", "offset_no", "article_id")
    assert set(map(get_row_key, bronze_rows)) == set(map(get_row_key, expected))
    [landing_hour] = {row["landing_hour"] for row in bronze_rows}
    assert landing_hour.minute == 0 and timedelta(0) <= datetime.now(
        UTC
    ) - landing_hour < timedelta(hours=2)


def test_running_stream_processes_new_messages(folder, arrivals, awkward_dir):
    table = live.DeadLetterTable(folder / "live")
    query = table.run(next(arrivals), every_seconds=0.1)
    try:
        query.processAllAvailable()
        next(arrivals)
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.read().count() == len(
        run_sql(streams_sql.MESSAGE_QUARANTINE, awkward_dir)
    )


def write_messages(path: Path, offsets: range, **fields: object) -> None:
    topic_partition = {"topic": "news-raw", "partition_no": 0}
    lines_by_offset = {
        offset: build_event_line(hashlib.md5(b"%d" % offset).hexdigest(), **fields)
        for offset in offsets
    }
    write_rows(
        path,
        [
            topic_partition | {"offset_no": offset, "message_value": line.encode()}
            for offset, line in lines_by_offset.items()
        ],
        MESSAGE_SCHEMA,
    )


def test_backlog_is_read_in_bounded_batches_and_offsets_are_stored_as_bitmaps(
    spark, folder, tmp_path
):
    write_messages(tmp_path / "topic/1.parquet", range(-64, 100))
    write_messages(tmp_path / "topic/2.parquet", range(90, 128))
    table = live.UrlRegistry(folder / "live")
    assert (
        len(table.run(FolderTopic(folder / "topic", bytes_per_batch=1)).recentProgress)
        == 2
    )
    assert collect_sorted_values(table.read(), "message_count") == [1] * 192
    assert spark.read.parquet(f"{tmp_path}/live/offsets/*").count() == 4


def test_incremental_write_size_is_independent_of_table_size(folder, tmp_path):
    def measure_incremental_bytes(table_name: str, article_count: int) -> int:
        table = live.LiveGold(folder / table_name)
        sizes = []
        for offsets in range(article_count), range(-20, 0):
            write_messages(
                tmp_path / f"{table_name}-topic/{offsets.stop}.parquet", offsets
            )
            table.run(FolderTopic(folder / f"{table_name}-topic"))
            sizes.append(table.folder.size())
        return sizes[1] - sizes[0]

    assert measure_incremental_bytes("large", 10_000) == pytest.approx(
        measure_incremental_bytes("small", 1000), rel=0.1
    )


def test_late_event_merges_two_bursts_without_rewriting_others(folder, tmp_path):
    table = live.CompanyBursts(folder / "live")
    topic = FolderTopic(folder / "topic")
    for hours in (0, 10, 22), (5,):
        for hour in hours:
            fields = {
                "scraping_timestamp": f"2026-02-01T{hour:02d}:00:00Z",
                "source": str(hour),
            }
            write_messages(
                tmp_path / f"topic/{hour}.parquet",
                range(hour, hour + 2),
                companies_mentioned=["Acme"],
                **fields,
            )
        table.run(topic)
    bursts = collect_sorted_values(
        table.read(), "first_at", "last_at", "event_count", "source_count"
    )
    assert [
        (first_at.hour, last_at.hour, *counts) for first_at, last_at, *counts in bursts
    ] == [(0, 10, 6, 3), (22, 22, 2, 1)]
    latest_version_df = table.table.versions.read_parquet(
        table.schema, live=table.table.versions.live()[-1:]
    )
    assert [
        first_at.hour
        for first_at in collect_sorted_values(latest_version_df, "first_at")
    ] == [0, 10]


def test_kafka_records_are_read_and_written_as_messages(spark):
    topic = KafkaTopic(spark, "broker.example:9092", starting_offsets="latest")
    kafka_df = spark.sql(
        "SELECT X'6B' AS key, X'7B7D' AS value, 'news-raw' AS topic, 1 AS partition, 2L AS offset, now() AS timestamp"
    )
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        messages_df = topic.deliveries()
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_sorted_values(
        messages_df, "partition_no", "offset_no", "message_key", "message_value"
    ) == [(1, 2, "k", b"{}")]
    expected_options = {
        "subscribe": "news-raw",
        "startingOffsets": "latest",
        "minOffsetsPerTrigger": 50,
        "maxTriggerDelay": "10s",
    }
    assert mock_load.call_args.kwargs.items() >= expected_options.items()

    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topic.publish(messages_df, ["offset_no"])
    assert collect_rows(mock_save.call_args.args[0]._df) == [
        {"key": "k", "value": b"{}"}
    ]
    assert (
        mock_save.call_args.kwargs.items()
        >= {"format": "kafka", "topic": "news-raw"}.items()
    )
