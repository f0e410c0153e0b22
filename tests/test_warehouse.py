"""Tests for loading, reloading and exporting gold snapshots."""

import json
import os
from unittest import mock

from pyspark.sql import DataFrameWriter

from presslake.operators.checks import with_checks
from presslake.operators.marts import VIEWS
from presslake.plans.warehouse import (
    export_dashboard,
    load_gold,
    load_warehouse,
    upsert_runs,
)
from presslake.queries import warehouse_sql
from presslake.schemas import COUNT_SECTIONS, GOLD_DELIVERY_SCHEMA, WAREHOUSE_SCHEMAS
from presslake.sources import versions
from presslake.sources.files import Location
from presslake.sources.inputs import read_table
from presslake.sources.lake import read_snapshots
from presslake.sources.warehouse import DETAIL_TABLES, Warehouse
from tests.support import (
    assert_same_rows,
    failing,
    create_df,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def build_valid_snapshot(**overrides) -> dict:
    """Build a valid snapshot of 30 articles from four sources, then apply any field overrides."""
    counts_by_source = {"A": 10, "B": 9, "C": 6, "É": 5}
    article = {
        "source": "A",
        "title": "T",
        "url": "https://a.example/",
        "sentiment": "neutral",
        "topic": "Economy",
    }
    return {
        "generated_at": "2026-02-01T10:00:00Z",
        "engine": "spark",
        "record_count": 30,
        "average_quality_score": 0.75,
        **dict.fromkeys(COUNT_SECTIONS, [{"value": "unknown", "count": 30}]),
        "articles_by_source": [
            {"value": source, "count": count}
            for source, count in counts_by_source.items()
        ],
        "average_sentiment_by_source": [
            {"source": source, "average_sentiment_score": 0.1, "article_count": count}
            for source, count in counts_by_source.items()
        ],
        "latest_articles": [
            article
            | {
                "article_id": str(n),
                "publication_timestamp": None,
                "quality_score": 1.0,
            }
            for n in range(10)
        ],
    } | overrides


def test_existing_views_in_another_session_reflect_incremental_loads(
    spark, folder, awkward_dir, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 2)
    snapshots_df = read_table(spark, awkward_dir, "gold_snapshots")
    warehouse = Warehouse(folder)
    warehouse.define_views()
    reader_session = spark.newSession()
    Warehouse(Location(reader_session, folder.path)).open_views()
    assert reader_session.table("mart_source_performance").count() == 0
    for batch_filter in (
        "delivery_id BETWEEN 150 AND 300",
        "delivery_id < 150",
        "delivery_id > 450",
    ):
        upsert_runs(snapshots_df.filter(batch_filter), warehouse)
    load_warehouse(snapshots_df, warehouse)
    version_names = [version.name for version in warehouse.versions.live()]
    upsert_runs(snapshots_df, warehouse)

    assert (
        [version.name for version in warehouse.versions.live()]
        == version_names
        == ["0000000007_fold_4"]
    )
    assert {table.name for table in reader_session.catalog.listTables()} >= {
        *WAREHOUSE_SCHEMAS,
        *VIEWS,
    }
    for name in (
        "mart_source_performance",
        "mart_latest_articles",
        "mart_quality_summary",
    ):
        expected = run_sql(getattr(warehouse_sql, name.upper()), awkward_dir)
        assert_same_rows(
            collect_rows(reader_session.table(name).drop("run_id")), expected
        )
    violations = run_sql(warehouse_sql.WAREHOUSE_CONSTRAINT_VIOLATIONS, awkward_dir)
    assert_same_rows(collect_rows(warehouse.rejections.read().drop("path")), violations)
    sort_keys = [
        (row["generated_at"], row["article_count"])
        for row in collect_rows(reader_session.table("mart_source_performance"))
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_upsert_replaces_run_atomically(spark, folder):
    warehouse = Warehouse(folder)
    upsert_runs(
        create_df(spark, [build_valid_snapshot(delivery_id=1)], GOLD_DELIVERY_SCHEMA),
        warehouse,
    )
    run_ids = collect_sorted_values(warehouse.table("dw_gold_runs"), "run_id")
    minimal_snapshot_df = create_df(
        spark,
        [{"delivery_id": 2, "generated_at": "2026-02-01T11:00+01:00"}],
        GOLD_DELIVERY_SCHEMA,
    )

    with failing(Location, "move_to"):
        upsert_runs(minimal_snapshot_df, warehouse)
    assert [warehouse.table(name).count() for name in WAREHOUSE_SCHEMAS] == [
        1,
        12,
        4,
        10,
        86,
    ]
    upsert_runs(minimal_snapshot_df, warehouse)
    assert [warehouse.table(name).count() for name in WAREHOUSE_SCHEMAS] == [
        1,
        0,
        0,
        0,
        13,
    ]
    assert collect_sorted_values(warehouse.table("dw_gold_runs"), "run_id") == run_ids


def test_exports_dashboard_from_gold_snapshots(folder, tmp_path):
    (tmp_path / "gold").mkdir()
    for mtime, (name, snapshot) in enumerate(
        {
            "b": build_valid_snapshot(record_count=0),
            "a": build_valid_snapshot(),
        }.items(),
        1,
    ):
        (tmp_path / f"gold/{name}.json").write_text(json.dumps(snapshot, indent=2))
        os.utime(tmp_path / f"gold/{name}.json", (mtime, mtime))
    snapshots_df = read_snapshots(folder / "gold")

    export_dashboard(snapshots_df, folder / "data.json")
    dashboard = json.loads((tmp_path / "data.json").read_bytes())
    assert (
        dashboard["gold"] == build_valid_snapshot()
        and len(dashboard["quality"]["checks"]) == 86
    )
    assert dashboard["quality"]["summary"] == dict(
        total_checks=86,
        passed_checks=86,
        failed_errors=0,
        failed_warnings=0,
        status="passed",
    )
    assert collect_sorted_values(
        export_dashboard(snapshots_df, folder / "all"), "status", "failed_errors"
    ) == [("failed", 6), ("passed", 0)]


def test_dates_are_parsed_once_per_snapshot_not_per_entry(spark, sample_dir, capsys):
    with_checks(read_table(spark, sample_dir, "gold_snapshots")).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert [
        "check_name" in line for line in plan_lines if "regexp_replace" in line
    ] == [False]


def test_malformed_snapshot_is_rejected_while_valid_snapshots_load(folder, tmp_path):
    (tmp_path / "gold").mkdir()
    # Deliberately truncated JSON.
    (tmp_path / "gold/cut.json").write_text('{"generated_at": ')
    for name in ("gold_1.json", "latest.json"):
        (tmp_path / "gold" / name).write_text(json.dumps(build_valid_snapshot()))
    warehouse = Warehouse(folder / "warehouse")
    load_gold(folder / "gold", warehouse)
    assert collect_sorted_values(warehouse.rejections.read(), "rule", "path") == [
        ("bad_json", f"file:{tmp_path}/gold/cut.json")
    ]
    assert collect_sorted_values(warehouse.table("dw_gold_runs"), "record_count") == [
        30
    ]
    assert (
        export_dashboard(read_snapshots(folder / "gold"), folder / "all").count() == 1
    )


def test_last_loaded_snapshot_takes_precedence_regardless_of_mtime(folder, tmp_path):
    for mtime, (name, count) in enumerate({"good.json": 30, "bad.json": 5}.items(), 1):
        (tmp_path / name).write_text(
            json.dumps(build_valid_snapshot(record_count=count))
        )
        os.utime(tmp_path / name, (mtime, mtime))
    warehouse = Warehouse(folder / "warehouse")
    for name in ("bad.json", "good.json", "good.json"):
        load_gold(folder / name, warehouse)
    assert collect_sorted_values(
        warehouse.table("dw_gold_runs"), "delivery_id", "record_count"
    ) == [(2, 30)]
    assert len(warehouse.versions.live()) == 2


def test_incremental_load_after_failure_produces_same_journal(
    spark, folder, awkward_dir, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 1)
    snapshots_df = read_table(spark, awkward_dir, "gold_snapshots")
    warehouse = Warehouse(folder)
    with failing(Location, "move_to", after_doing_it=True):
        upsert_runs(
            snapshots_df.filter("delivery_id < 200"), warehouse, with_journal=True
        )
    upsert_runs(snapshots_df, warehouse, with_journal=True)
    assert_same_rows(
        collect_rows(warehouse.journal()),
        run_sql(warehouse_sql.WAREHOUSE_LOAD_JOURNAL, awkward_dir),
    )
    [net_row_count] = (
        warehouse.journal().selectExpr("sum(rows_inserted - rows_deleted)").first()
    )
    assert net_row_count == sum(warehouse.table(name).count() for name in DETAIL_TABLES)


def test_exports_all_tables_and_views_via_jdbc(folder):
    with mock.patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        Warehouse(folder).copy_to_database("jdbc:example:news")
    assert [call.args[:3] for call in mock_jdbc.mock_calls] == [
        ("jdbc:example:news", name, "overwrite")
        for name in (*WAREHOUSE_SCHEMAS, *VIEWS)
    ]
