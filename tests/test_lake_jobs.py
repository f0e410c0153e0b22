"""Output, rerun behavior and failure recovery of the bronze, silver and gold jobs.

The malformed lines are synthetic.
"""

import json
import re
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest

from presslake.functions import json_values
from presslake.plans import bronze, collect, gold, silver
from presslake.plans.publish import LAYERS, publish_layer
from presslake.queries.lake import replay_bronze_to_topic
from presslake.schemas import (
    EVENT_SCHEMA,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    SILVER_ROW_SCHEMA,
)
from presslake.sources.files import Location
from presslake.sources.lake import read_bronze, read_raw_bronze, read_silver
from presslake.sources.topics import FolderTopic
from presslake.sources.versions import StoredTable
from tests.support import (
    assert_same_rows,
    event,
    build_event_line,
    failing,
    create_df,
    read_tables,
    collect_rows,
    utc,
    collect_sorted_values,
    write_rows,
)


def write_object(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def test_silver_runs_append_to_hourly_partitions(folder, tmp_path):
    write_object(
        tmp_path / "bronze/2026/02/01/09/a.jsonl",
        build_event_line("x", is_valid=False),
        "",
        "{cut",
        build_event_line("y"),
    )
    write_object(
        tmp_path / "bronze/2026/02/01/10/b.jsonl",
        build_event_line("y", title="later"),
        build_event_line("x", title="é"),
    )
    write_object(tmp_path / "bronze/upload.tmp", build_event_line("z"))

    first_run = silver.build_silver(folder / "bronze", folder / "silver")
    assert first_run.columns == SILVER_SCHEMA.names and len(first_run.columns) == 35
    assert collect_sorted_values(first_run, "article_id", "title", "tags") == [
        ("x", "é", []),
        ("y", "T", []),
    ]
    [processed_at] = set(collect_sorted_values(first_run, "silver_processed_at"))
    assert all(
        f"/silver/{datetime.fromisoformat(processed_at):%Y/%m/%d/%H}/" in path
        for path in first_run.inputFiles()
    )
    [(object_name, line_no)] = collect_sorted_values(
        silver.read_invalid_json_lines(folder / "silver"), "object_name", "line_no"
    )
    assert (object_name.rpartition("/")[2], line_no) == ("a.jsonl", 3)

    second_run = silver.build_silver(
        folder / "bronze", folder / "silver", include_invalid=True
    )
    assert collect_sorted_values(second_run, "article_id", "is_valid") == [
        ("x", False),
        ("y", True),
    ]
    assert read_silver(folder / "silver").count() == 4


def test_silver_raises_on_missing_input_and_skips_empty_output(folder, tmp_path):
    with pytest.raises(FileNotFoundError):
        silver.build_silver(folder / "bronze", folder / "silver")
    write_object(tmp_path / "bronze/a.jsonl", build_event_line(""), "[]")
    assert silver.build_silver(folder / "bronze", folder / "silver").count() == 0
    assert not list(tmp_path.glob("silver/**/silver_*"))


def test_merge_skips_processed_objects_and_recovers_from_failure(folder, tmp_path):
    locations = folder / "bronze", folder / "silver"
    write_object(
        tmp_path / "bronze/1 é [a].jsonl", build_event_line("x", is_valid=False)
    )
    silver.merge_into_silver(*locations)

    write_object(tmp_path / "bronze/1 é [a].jsonl", build_event_line("never read"))
    write_object(
        tmp_path / "bronze/2.jsonl",
        build_event_line("x", title="later"),
        build_event_line("y"),
    )
    with failing(Location, "write_bytes"):
        silver.merge_into_silver(*locations)
    assert collect_sorted_values(
        silver.merge_into_silver(*locations), "article_id"
    ) == ["y"]

    write_object(tmp_path / "bronze/3.jsonl", build_event_line("z"))
    with failing(StoredTable, "write"):
        silver.merge_into_silver(*locations)
    assert silver.merge_into_silver(*locations).count() == 0
    assert collect_sorted_values(
        read_silver(folder / "silver"), "article_id", "title"
    ) == [("x", "T"), ("y", "T"), ("z", "T")]


def test_compaction_is_idempotent(spark, folder, awkward_dir):
    compacted = silver.compact_silver(
        read_silver(Location(spark, f"{awkward_dir}/silver_articles.parquet")), folder
    )
    assert collect_sorted_values(
        silver.compact_silver(compacted, folder), *SILVER_ROW_SCHEMA.names
    ) == collect_sorted_values(compacted, *SILVER_ROW_SCHEMA.names)
    assert read_silver(folder).count() == compacted.count()


def test_runs_merged_after_compaction_are_deduplicated(spark, folder, tmp_path):
    locations = folder / "bronze", folder / "silver"
    existing_row = {
        "article_id": "a",
        "title": "compacted",
        "silver_object": "sorts last",
        "line_no": 1,
    }
    silver.compact_silver(
        create_df(spark, [existing_row], SILVER_ROW_SCHEMA), folder / "silver"
    )
    for name, expected in {"1": ["b"], "2": []}.items():
        write_object(
            tmp_path / f"bronze/{name}.jsonl",
            build_event_line("a"),
            build_event_line("b"),
        )
        assert (
            collect_sorted_values(silver.merge_into_silver(*locations), "article_id")
            == expected
        )
    silver.build_silver(*locations)
    silver.compact_silver(read_silver(folder / "silver"), folder / "silver")
    assert collect_sorted_values(
        read_silver(folder / "silver"), "article_id", "title"
    ) == [("a", "compacted"), ("b", "T")]
    assert (
        json.loads(gold.build_gold(folder / "silver", folder / "gold").read_bytes())[
            "record_count"
        ]
        == 2
    )


def test_oversized_line_is_reported_as_too_large_not_bad_json(
    folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_values, "ALWAYS_PARSED_BYTES", 10)
    write_object(
        tmp_path / "bronze/a.jsonl", "{cut", "{cut and very long", build_event_line("x")
    )
    assert silver.build_silver(folder / "bronze", folder / "silver").count() == 1
    assert collect_sorted_values(
        silver.read_invalid_json_lines(folder / "silver"), "reason"
    ) == ["bad_json", "too_large"]


@pytest.mark.parametrize(
    "name, table", [*zip(LAYERS, ["bronze_lines", "silver_articles", "gold_snapshots"])]
)
def test_incremental_publish_completes_layer_after_failure(
    spark, folder, awkward_dir, name, table
):
    layer = LAYERS[name]
    store = folder / "store"
    source = Location(spark, f"{awkward_dir}/{table}.parquet")
    rows = collect_rows(layer.read(source).filter(layer.is_published))
    first_unit_rows = [row for row in rows if row[layer.unit] == rows[0][layer.unit]]
    write_rows(f"{folder}/first.parquet", first_unit_rows, layer.schema)
    with mock.patch.object(Location, "move_to", side_effect=AssertionError):
        publish_layer(layer, folder / "first.parquet", store)
        with failing(Location, "write_bytes", after_doing_it=True):
            publish_layer(layer, source, store)
        assert layer.read(store).count() == len(first_unit_rows)
        for _ in range(2):
            publish_layer(layer, source, store)
    assert_same_rows(collect_rows(layer.read(store)), rows)


def test_gold_retains_history_and_overwrites_latest_snapshot(folder, tmp_path):
    (tmp_path / "silver").mkdir()
    gold.build_gold(folder / "silver", folder / "gold")
    empty_snapshot = json.loads((tmp_path / "gold/latest.json").read_bytes())
    assert list(empty_snapshot) == GOLD_SCHEMA.names and list(empty_snapshot.values())[
        1:
    ] == ["spark", 0, 0.0, *[[]] * 11]

    rows = [
        {"article_id": article_id, "source": source, "quality_score": 0.5}
        for article_id, source in zip("abca", "ÉWWW")
    ]
    write_object(
        tmp_path / "silver/2026/01/old.jsonl", *map(json.dumps, rows), "{cut", "[1]", ""
    )
    write_rows(
        tmp_path / "silver/2026/02/new.parquet",
        [{"article_id": "b"}, {"article_id": "d", "source": "É"}],
        SILVER_SCHEMA,
    )
    snapshot_location = gold.build_gold(folder / "silver", folder / "gold", top_limit=1)
    latest_snapshot = json.loads((tmp_path / "gold/latest.json").read_bytes())
    assert (latest_snapshot["record_count"], latest_snapshot["articles_by_source"]) == (
        4,
        [{"value": "W", "count": 2}],
    )
    assert (
        f"/gold/{datetime.fromisoformat(latest_snapshot['generated_at']):%Y/%m/%d/%H}/"
        in snapshot_location.path
    )
    assert [
        json.loads(path.read_bytes()) for path in sorted(tmp_path.rglob("gold_*.json"))
    ] == [empty_snapshot, latest_snapshot]


def test_backfill_overwrites_only_days_in_input(folder, tmp_path):
    for run, days in {"old": ["01", "02"], "new": ["02"]}.items():
        rows = [
            {
                "article_id": day,
                "source": run,
                "scraping_timestamp": f"2026-02-{day}T23:59:59Z",
            }
            for day in days
        ]
        write_rows(tmp_path / run / "part.parquet", rows, SILVER_SCHEMA)
        history = gold.backfill_history(folder / run, folder / "history")
    assert [
        (day.day, value)
        for day, value in collect_sorted_values(
            history.filter("metric_name = 'source'"), "day", "value"
        )
    ] == [
        (1, "old"),
        (2, "new"),
    ]


def test_audit_quarantines_lines_excluded_from_silver(folder, tmp_path):
    write_object(
        tmp_path / "bronze/a.jsonl",
        build_event_line("x"),
        "{cut",
        build_event_line("x"),
    )
    bronze.audit_lines(folder / "bronze", folder / "rejected")
    rejected = StoredTable(folder / "rejected", bronze.REJECTED_LINE_SCHEMA).read()
    assert collect_sorted_values(rejected, "line_no", "line", "outcome") == [
        (2, "{cut", "bad_json"),
        (3, build_event_line("x"), "duplicate"),
    ]


def test_retention_sweep_copies_unexpired_lines_verbatim_and_preserves_input(
    folder, tmp_path
):
    lines = [
        build_event_line(
            "old", scraping_timestamp="2026-02-27T23:59:59Z", retention_policy="1_days"
        ),
        " "
        + build_event_line(
            "on the limit",
            scraping_timestamp="2026-02-28T00:00:00Z",
            retention_policy="1_days",
        ),
        "{cut",
    ]
    lines += [
        f'{{"partition_no":3,"offset_no":{offset},"event":{line}}}'
        for offset, line in enumerate(lines[:2])
    ]
    write_object(tmp_path / "bronze/a.jsonl", *lines)
    report = bronze.sweep_expired(
        folder / "bronze", folder / "kept.parquet", utc("2026-03-01")
    )
    assert collect_sorted_values(report, "expired_count", "action") == [(2, "rewrite")]
    retained_lines = collect_sorted_values(
        read_raw_bronze(folder / "kept.parquet"), "line_no", "line"
    )
    assert retained_lines == [(2, lines[1]), (3, lines[2]), (5, lines[4])]
    assert collect_sorted_values(read_bronze(folder / "kept.parquet"), "line") == [
        lines[1],
        lines[1],
        lines[2],
    ]
    assert (tmp_path / "bronze/a.jsonl").read_text().splitlines() == lines

    rerun_report = bronze.sweep_expired(
        folder / "kept.parquet", folder / "again.parquet", utc("2026-03-01")
    )
    assert collect_sorted_values(rerun_report, "action") == ["keep"]
    with pytest.raises(FileExistsError):
        bronze.sweep_expired(folder / "bronze", folder / "bronze", datetime.now(UTC))


def test_replay_counts_skipped_lines_without_valid_id(folder, tmp_path):
    write_object(
        tmp_path / "bronze/a.jsonl",
        build_event_line("x"),
        build_event_line("x"),
        build_event_line(7),
        "",
    )
    assert bronze.replay(folder / "bronze", FolderTopic(folder / "topic")) == 2


def test_replayed_messages_match_bronze_lines(spark, awkward_dir):
    messages = {
        (row["object_name"], row["line_no"]): row
        for row in collect_rows(replay_bronze_to_topic(spark, awkward_dir))
    }
    for bronze_row in read_tables(awkward_dir)["bronze_lines"]:
        try:
            stored_event = json.loads(bronze_row["line"])
            key = stored_event["metadata"]["article_id"]
        except (ValueError, LookupError, TypeError):
            continue
        if (
            bronze_row["object_name"].endswith(".jsonl")
            and key
            and isinstance(key, str)
        ):
            message = messages.pop((bronze_row["object_name"], bronze_row["line_no"]))
            assert (message["topic"], message["message_key"]) == ("news-raw", key)
            assert json.loads(message["message_value"]) == stored_event
            assert not re.search(rb"(?<!\\)\\u(?!00[01])", message["message_value"])
    assert not messages


@pytest.mark.parametrize("file_format", ["json", "jsonl"])
def test_each_export_writes_complete_events_to_new_directory(
    spark, folder, tmp_path, file_format
):
    for _ in range(2):
        collect.export_run(
            create_df(
                spark,
                [event("é", people_mentioned=[], topic="T", lineage_id="L")],
                EVENT_SCHEMA,
            ).coalesce(1),
            folder,
            file_format,
        )
    first_export, second_export = (
        path.read_bytes() for path in tmp_path.glob(f"events_*/*.{file_format}")
    )
    [stored_event] = (
        json.loads(first_export)
        if file_format == "json"
        else map(json.loads, first_export.splitlines())
    )
    assert first_export == second_export and "é".encode() in first_export
    assert {group: list(fields) for group, fields in stored_event.items()} == {
        field.name: field.dataType.names for field in EVENT_SCHEMA
    }
