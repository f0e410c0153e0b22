"""Tests for file I/O, stored tables, locks and the shared directory. Corrupt inputs are synthetic test data."""

import json
import os
from unittest import mock

import pytest
from pyspark.sql.functions import current_timestamp

from presslake import session
from presslake.schemas import LONG, STRING, record
from presslake.sources import json_files, versions
from presslake.sources.files import Location
from presslake.sources.inputs import read_catalogue
from presslake.sources.locks import RunInProgress, only_run
from presslake.sources.runs import is_committed, new_run
from presslake.sources.seen import SeenUrlStore
from presslake.sources.versions import StoredTable
from tests.support import failing, create_df, collect_sorted_values

ENTRY_SCHEMA = record(key=STRING, number=LONG)


def entries(spark, **numbers_by_key):
    return create_df(
        spark,
        [
            {"key": key, "number": n}
            for key, numbers in numbers_by_key.items()
            for n in numbers
        ],
        ENTRY_SCHEMA,
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, folder):
    table = StoredTable(folder / "a [b]*", ENTRY_SCHEMA, ["key"])
    assert table.read().count() == 0
    table.write(entries(spark, a=[1, 2], b=[3]))
    table.write(entries(spark, a=[4], c=[5]))
    assert collect_sorted_values(table.read(), "key", "number") == [
        ("a", 4),
        ("b", 3),
        ("c", 5),
    ]
    table.replace(table.read().filter("number > 3"))
    assert collect_sorted_values(table.read(), "key") == ["a", "c"]


def test_tagged_writes_remain_idempotent_after_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 2)
    table = StoredTable(folder, ENTRY_SCHEMA)
    for batch_id in (1, 2, 3, 1):
        table.write(entries(spark, a=[batch_id]), tag=f"batch-{batch_id}")
    assert collect_sorted_values(table.read(), "number") == [1, 2, 3]
    assert len(table.versions.live()) == 1


def test_compaction_does_not_rewrite_large_base_version(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 2)
    table = StoredTable(
        folder, ENTRY_SCHEMA, ["key"], combine=["sum(number) AS number"]
    )
    table.write(
        spark.range(20_000).selectExpr(
            "if(id = 7, 'a', md5(string(id))) AS key", "id AS number"
        )
    )
    [base_version] = table.versions.live()
    for number in (1, 2, 3):
        table.write(entries(spark, a=[number, 10]))
    retained_version, compacted_version = table.versions.live()
    assert (
        retained_version.name == base_version.name
        and compacted_version.size() < base_version.size() / 100
    )
    assert collect_sorted_values(
        table.read(only=entries(spark, a=[0]).select("key")), "key", "number"
    ) == [("a", 43)]
    assert table.read(only=table.read().select("key")).count() == 20_000


def test_writer_deletes_only_its_own_expired_versions(spark, folder, tmp_path):
    StoredTable(folder, ENTRY_SCHEMA).replace(entries(spark, a=[1]))
    table = StoredTable(folder, ENTRY_SCHEMA)
    for number in (2, 3, 4, 5):
        table.replace(entries(spark, a=[number]))
    assert sorted(int(path.name.split("_")[0]) for path in tmp_path.iterdir()) == [
        1,
        4,
        5,
    ]


def test_failed_write_leaves_no_partial_files(spark, folder, tmp_path):
    table = StoredTable(folder, ENTRY_SCHEMA)
    table.write(entries(spark, a=[1]))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(4, numPartitions=1).selectExpr(
                "'a' AS key", "1 DIV (id - 3) AS number"
            )
        )
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("split_bytes", [1 << 20, 700])
def test_lines_are_numbered_within_each_file(spark, tmp_path, split_bytes):
    long_file_lines = [f"line {number} é\u2028" for number in range(400)]
    (tmp_path / "deep/er").mkdir(parents=True)
    (tmp_path / "deep/er/long.jsonl").write_bytes(
        "\n".join([*long_file_lines, ""]).encode("utf-8-sig")
    )
    (tmp_path / "short.jsonl").write_bytes("a\r\n\nb".encode("utf-8-sig"))
    (tmp_path / "upload.tmp").write_text("unfinished")
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)

    lines_df = json_files.assign_line_numbers(
        json_files.read_jsonl_lines(Location(reader_session, str(tmp_path)))
    )
    actual = [
        row[1:]
        for row in collect_sorted_values(lines_df, "object_name", "line_no", "line")
    ]
    assert actual == [*enumerate(long_file_lines, 1), (1, "a"), (2, ""), (3, "b")]


def test_run_output_is_hidden_until_commit_and_never_renamed(spark, folder):
    json_lines = [
        ' {"a": "x,\\"y\\" \\\\ \\u0001 é"}\t',
        '"#"',
        '""',
        json.dumps("long" * 500_000),
    ]
    lines_df = create_df(
        spark, [{"key": line} for line in json_lines], ENTRY_SCHEMA
    ).select("key")
    with mock.patch.object(Location, "move_to", side_effect=AssertionError):
        with failing(Location, "write_bytes"):
            json_files.publish_json(lines_df, folder / "stopped")
        with new_run(folder / "events") as run_dir:
            json_files.write_lines(lines_df, run_dir)
            assert json_files.read_jsonl_lines(
                folder
            ).count() == 0 and not is_committed(folder / "events")
    assert collect_sorted_values(
        json_files.read_jsonl_lines(folder), "value"
    ) == sorted(json_lines) and is_committed(folder / "events")


def test_output_files_sorted_by_name_preserve_row_order(spark, folder, tmp_path):
    numbers_df = spark.range(300, numPartitions=3).selectExpr("string(id)")
    json_files.write_lines(numbers_df, folder / "lines", lines_per_file=40)
    json_files.write_arrays(numbers_df, folder / "arrays", file_bytes=100)

    lines_by_file = [
        path.read_text().split() for path in sorted(tmp_path.glob("lines/*.jsonl"))
    ]
    arrays = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("arrays/*.json"))
    ]
    assert max(map(len, lines_by_file)) == 40 and len(arrays) > 3
    assert (
        [int(line) for file_lines in lines_by_file for line in file_lines]
        == sum(arrays, [])
        == list(range(300))
    )


@pytest.mark.parametrize(
    "content, urls",
    [
        (None, []),
        ('["a", "b', []),
        ('{"a": 1}', []),
        ("", []),
        ('[\n  "é",\n  "b"\n]\n', ["b", "é"]),
    ],
)
def test_missing_or_corrupt_seen_state_is_empty(folder, tmp_path, content, urls):
    if content is not None:
        (tmp_path / "seen.json").write_bytes(content.encode())
    assert (
        collect_sorted_values(
            SeenUrlStore(folder / "state", folder / "seen.json").read(), "url"
        )
        == urls
    )


def test_large_seen_url_list_is_fully_imported_only_once(folder, tmp_path):
    (tmp_path / "seen.json").write_text(
        json.dumps([f"https://news.example/{n:080d}" for n in range(1_400_000)])
    )
    assert (tmp_path / "seen.json").stat().st_size > 140 << 20
    store = SeenUrlStore(folder / "state", folder / "seen.json")
    assert store.read().count() == store.read().count() == 1_400_000


def test_reads_catalogue_from_json_array(spark, tmp_path):
    (tmp_path / "news_sources.json").write_text(
        json.dumps([{"source": "Wire", "extra_feed_urls": ["a"]}], indent=2)
    )
    assert collect_sorted_values(
        read_catalogue(spark, str(tmp_path)), "source", "extra_feed_urls"
    ) == [("Wire", ["a"])]


def test_lock_prevents_concurrent_runs(folder):
    with only_run(folder), pytest.raises(RunInProgress), only_run(folder):
        pass
    with only_run(folder):
        pass


def test_stale_lock_from_killed_run_expires(folder, tmp_path):
    lock_file = tmp_path / "_active-run-killed"
    lock_file.touch()
    os.utime(lock_file, (0, 0))
    with only_run(folder):
        assert lock_file.exists()


def test_materialized_dataframe_is_computed_once_and_cleaned_up(spark):
    with session.spilled(
        spark.range(5).select(current_timestamp().alias("now"))
    ) as materialized_df:
        assert materialized_df.collect() == materialized_df.collect()
        paths = [path.removeprefix("file://") for path in materialized_df.inputFiles()]
        assert all(map(os.path.exists, paths))
    assert not any(map(os.path.exists, paths))


def test_cluster_requires_configured_shared_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert session.get_shared_dir(cluster_session) == "hdfs:///shared"
