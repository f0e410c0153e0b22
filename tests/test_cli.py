"""End-to-end tests for every CLI command, with each stage reading the output of earlier stages."""

import json
import re
import shlex
from pathlib import Path

import pytest

from presslake.cli import main
from presslake.queries.catalogue import QUERIES
from presslake.sources.inputs import TABLES
from tests.support import utc, write_rows, write_tables

FEED = "<rss><item><title>A</title><link>a</link></item><item><title>B</title><link>b</link></item></rss>"


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_tables(
        tmp_path / "data",
        news_sources=[
            {
                "source": "Wire",
                "country": "US",
                "language": "en",
                "homepage_url": "https://wire.example/",
            }
        ],
        index_fetches=[
            {
                "fetch_id": 1,
                "source": "Wire",
                "polled_at": utc("2020-01-01"),
                "kind": "feed",
                "body": FEED,
            }
        ],
        page_fetches=[
            {"fetch_id": n, "url": url, "body": b"<h1>Oil gains</h1><h2>Up again</h2>"}
            for n, url in enumerate("za")
        ],
        article_texts=[
            {"text_id": n, "source": "Wire", "url": "a", "editor_tone": "neutral"}
            for n in (1, 5)
        ],
    )

    def run_command(command: str, exit_code: int = 0) -> str:
        assert main(shlex.split(command.replace("@", f"{tmp_path}/"))) == exit_code
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_end_to_end(run, tmp_path):
    (tmp_path / "seen.json").write_text('["b"]')
    run(
        "collect-stream --data @data --state @state --already-seen @seen.json --topic-folder @topic --once"
    )
    run("bronze --topic-folder @topic --output @bronze --once")
    assert run("silver --input @bronze --output @lake/silver") == "0 articles written\n"
    assert (
        run(
            "silver --input @bronze --output @lake/silver --include-invalid --incremental"
        )
        == "1 articles written\n"
    )
    run("run --data @data --lake @lake --stage gold")
    assert (
        run("compact --input @lake/silver --output @compacted")
        == "1 articles written\n"
    )
    run("gold --input @compacted --output @gold --top-limit 3")
    run("warehouse --input @gold/latest.json --output @warehouse --journal")

    assert "Oil Market" in run("view mart_topic_distribution --warehouse @warehouse")
    assert "Wire" in run(
        "sql 'SELECT source FROM mart_source_performance' --warehouse @warehouse"
    )
    assert "failed" in run(
        "dashboard --input @lake/gold/latest.json --output @dashboard/data.json"
    )
    assert "Oil gains" in run("search OIL --input @lake/silver")
    assert "invalid" in run("audit --input @bronze --output @rejected")
    assert "drop" in run("sweep --input @bronze --output @kept.parquet --at 2026-01-01")
    assert (
        run("replay --input @bronze --topic-folder @replayed") == "0 lines not sent\n"
    )
    assert "Oil gains" in run(
        "live urls --topic-folder @replayed --output @urls --once"
    )
    run("backfill --input @lake/silver --output @history")
    assert "insert" in run("journal --warehouse @warehouse")
    run(
        "publish --store @store --bronze @bronze --silver @lake/silver --silver-prefix flat"
    )
    assert "wrong_type" not in run("drift --input @store/bronze")
    for _ in range(2):
        assert "[complete, url]" in run(
            "audit-silver --input @store/flat --output @verdicts"
        )
    assert run("replaced --table @verdicts").endswith("/verdicts/0000000001_full_\n")


def test_batch_collection(run, tmp_path):
    (tmp_path / "words.json").write_text('{"topics": {"Repeats": ["again"]}}')
    run(
        "collect --data @data --output @events --format json --poll-limit 1 --content-limit 4 --lexicon @words.json"
    )
    [event] = [
        event
        for path in tmp_path.glob("events/*/*.json")
        for event in json.loads(path.read_bytes())
    ]
    assert (event["article"]["content"], event["article"]["summary"]) == (
        "Up...",
        "Up again",
    )
    assert event["analytics"]["topic"] == "Repeats"
    run("enrich --data @data --output @enriched")
    assert (
        sum(
            path.read_bytes().count(b"\n")
            for path in tmp_path.glob("enriched/*/*.jsonl")
        )
        == 2
    )


def test_merge_seen_urls_is_idempotent(run, tmp_path):
    assert run("merge-seen --data @data --state @state") == "2 URLs added\n"
    assert run("merge-seen --data @data --state @state") == "0 URLs added\n"
    assert json.loads(
        max(tmp_path.glob("state/seen_urls/*/_lists/*.json")).read_bytes()
    ) == ["a", "z"]


def test_training_and_scoring(run, spark, tmp_path):
    assert "accuracy" in run("train editor_tone --data @data --output @model")
    run("score --model @model --data @data --output @scores")
    assert [
        row.predicted for row in spark.read.parquet(f"{tmp_path}/scores").collect()
    ] == ["neutral"] * 2


def test_named_query(run):
    assert "normalized_url" in run("query url_normalize --data @data")


def test_rejected_snapshot_returns_nonzero_exit_code(run, tmp_path):
    write_rows(
        tmp_path / "deliveries.parquet",
        [{"delivery_id": 1, "record_count": -1}],
        TABLES["gold_snapshots"],
    )
    assert "negative_count" in run(
        "warehouse --input @deliveries.parquet --output @warehouse", exit_code=1
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
