"""End-to-end tests for the five pipeline stages: failure recovery, reruns and incremental polls."""

import json
from pathlib import Path
from unittest import mock

import pytest

from presslake.plans.hourly import HourlyPipeline
from presslake.sources.inputs import TABLES
from presslake.sources.locks import RunInProgress, only_run
from presslake.sources.topics import FolderTopic
from presslake.streaming.collector import Collector
from tests.support import failing, utc, collect_sorted_values, write_rows, write_tables

SOURCE = {
    "source": "Wire",
    "country": "US",
    "language": "en",
    "homepage_url": "https://wire.example/",
}
PAGE = {"fetch_id": 1, "url": "https://a", "body": b"<h1>Oil gains</h1>"}


def add_poll(data_dir: Path, day: int, *urls: str) -> None:
    items = "".join(
        f"<item><title>Listed</title><link>https://{url}</link></item>" for url in urls
    )
    feed = {
        "fetch_id": day,
        "source": "Wire",
        "polled_at": utc(f"2026-02-0{day}"),
        "kind": "feed",
        "url": "feed",
    }
    write_rows(
        data_dir / f"index_fetches.parquet/{day}.parquet",
        [feed | {"body": f"<rss>{items}</rss>"}],
        TABLES["index_fetches"],
    )


def test_articles_are_processed_exactly_once(folder, tmp_path):
    data_dir = tmp_path / "data"
    pipeline = HourlyPipeline(
        write_tables(data_dir, news_sources=[SOURCE], page_fetches=[PAGE]),
        folder / "lake",
    )
    collector = pipeline.collector
    add_poll(data_dir, 1, "a", "b")

    with failing(pipeline.topic, "publish", after_doing_it=True):
        collector.run(pipeline.topic)
    assert collector.seen.read().count() == 0
    pipeline.run(["collect", "bronze", "silver"], retry_delay=0)

    add_poll(data_dir, 2, "a", "c")
    with failing(collector.seen, "write", after_doing_it=True):
        collector.run(pipeline.topic)
    for with_journal in (False, True):
        pipeline.with_journal = with_journal
        pipeline.run(retry_delay=0)
        dashboard = json.loads((tmp_path / "lake/dashboard/data.json").read_bytes())
        assert dashboard["gold"]["articles_by_topic"] == [
            {"value": "Business", "count": 2},
            {"value": "Oil Market", "count": 1},
        ]
        assert dashboard["quality"]["summary"]["status"] == "passed"

    expected_urls = ["https://a", "https://b", "https://c"]
    assert (
        collect_sorted_values(collector.emitted(), "url")
        == collect_sorted_values(collector.seen.read(), "url")
        == expected_urls
    )
    assert pipeline.bronze.landed().count() == 3
    assert collect_sorted_values(
        pipeline.warehouse.table("dw_gold_runs"), "record_count"
    ) == [3, 3]
    assert collect_sorted_values(
        pipeline.warehouse.journal(), "delivery_id", "action"
    ) == [(2, "insert")]


def test_batch_reads_only_required_page_files_and_handles_malformed_html(
    folder, tmp_path
):
    data_dir = tmp_path / "da ta+"
    topic = FolderTopic(folder / "topic")
    collector = Collector(
        write_tables(data_dir, news_sources=[SOURCE]),
        folder / "state",
        bytes_per_batch=1,
    )
    # The oversized character reference and the corrupt Parquet file are synthetic test data.
    malformed_page = {
        "fetch_id": 2,
        "url": "https://b",
        "body": f"<h1>Bad &#{'9' * 5000};</h1>".encode(),
    }
    for name, page in {"a": PAGE, "b": malformed_page}.items():
        write_rows(
            data_dir / f"page_fetches.parquet/{name}.parquet",
            [page],
            TABLES["page_fetches"],
        )
    add_poll(data_dir, 1, "a")
    collector.run(topic)

    (data_dir / "page_fetches.parquet/a.parquet").write_text("no longer Parquet")
    add_poll(data_dir, 2, "a", "b")
    add_poll(data_dir, 3, "b")
    assert len(collector.run(topic).recentProgress) == 2
    assert collect_sorted_values(collector.emitted(), "article.title") == [
        "Bad \ufffd",
        "Oil gains",
    ]
    assert collect_sorted_values(topic.messages(), "offset_no") == [0, 1]


def test_failed_stage_is_retried_once_then_aborts_run(folder):
    pipeline = HourlyPipeline("unused", folder)
    pipeline.collector = mock.Mock(**{"run.side_effect": [OSError("once"), None]})
    pipeline.bronze = mock.Mock(**{"run.side_effect": OSError("always")})
    with pytest.raises(OSError, match="always"):
        pipeline.run(retry_delay=0)
    assert (pipeline.collector.run.call_count, pipeline.bronze.run.call_count) == (2, 2)
    assert not pipeline.silver.exists()


def test_rejects_concurrent_run_and_unknown_stage(folder):
    with only_run(folder), pytest.raises(RunInProgress):
        HourlyPipeline("unused", folder).run()
    with pytest.raises(ValueError, match="platinum"):
        HourlyPipeline("unused", folder).run(["platinum"])
