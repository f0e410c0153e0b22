"""Check the physical plan properties that affect performance at scale."""

import re

import pytest

from presslake.operators import rows
from presslake.operators.collection import (
    get_latest_candidate_fetches,
    with_page_bodies,
)
from presslake.plans import silver
from presslake.plans.collect import collect_events, enrich_archive
from presslake.queries import archive, collection, dashboard, lake, texts, warehouse
from presslake.sources import inputs
from tests.support import (
    recorded_plans,
    find_unscalable_operators,
    collect_sorted_values,
)


def count_shuffles(plan: str) -> int:
    return len(
        re.findall(
            r"Exchange (?:hash|range)partitioning|Exchange SinglePartition", plan
        )
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_enrichment_and_snapshot_checks_do_not_shuffle(spark, sample_dir, plan_of):
    queries = (
        enrich_archive,
        warehouse.snapshot_article_checks,
        dashboard.dashboard_kpis,
        dashboard.dashboard_bars,
    )
    for query in queries:
        assert count_shuffles(plan_of(query(spark, sample_dir))) == 0


def test_lexicon_rules_do_not_use_python_udfs(spark, sample_dir, plan_of):
    for query in (
        texts.sentiment_and_importance,
        texts.article_topics,
        texts.country_currency_mentions,
    ):
        assert "Python" not in plan_of(query(spark, sample_dir))


def test_reports_prune_article_text_columns(spark, sample_dir, plan_of):
    for query in (
        archive.daily_topic_trends,
        lake.source_quality_scorecard,
        dashboard.article_search,
    ):
        plan = plan_of(query(spark, sample_dir))
        assert plan.count("FileScan") == 1 and not re.search(
            r"\b(content|summary)#", plan
        )
        assert "PushedFilters: [IsNotNull(article_id)" in plan


def test_source_catalogue_is_broadcast_only_below_size_threshold(
    spark, sample_dir, plan_of, many_tasks, monkeypatch
):
    assert "BroadcastHashJoin [source" in plan_of(collect_events(spark, sample_dir))
    monkeypatch.setattr(inputs, "_BROADCAST_BYTES", 10)
    # Only the page filter is still broadcast, since its size is fixed.
    assert re.findall(
        r"BroadcastHashJoin .*?, \[(\w+)", plan_of(collect_events(spark, sample_dir))
    ) == ["cell"]


def test_pages_are_parsed_once_and_never_broadcast(spark, sample_dir, plan_of):
    plan = plan_of(collect_events(spark, sample_dir))
    assert plan.count("_page_parts(") == 1 and "SortMergeJoin [url" in plan


def test_cross_join_in_write_job_is_detected(spark, sample_dir, monkeypatch):
    original_compacted = silver.compacted
    monkeypatch.setattr(
        silver,
        "compacted",
        lambda articles: original_compacted(articles).crossJoin(spark.range(1)),
    )
    with recorded_plans() as plans:
        lake.silver_compaction(spark, sample_dir)
    assert find_unscalable_operators(plans) == {"NestedLoopJoin"}


def test_archive_enrichment_uses_one_python_eval_and_one_write(spark, sample_dir):
    with recorded_plans() as plans:
        collection.enrich_to_events(spark, sample_dir)
    assert [plan.count("EvalPython") for plan in plans] == [1]


def test_page_bodies_are_filtered_before_shuffle_and_never_aggregated(
    spark, sample_dir, plan_of, many_tasks
):
    with recorded_plans() as plans:
        plans.append(plan_of(collect_events(spark, sample_dir)))
    assert not re.search(r"Aggregate.*\bbody#", "\n".join(plans))
    pre_shuffle_plan = re.split(r"FileScan.*body#", plans[-1])[0].rpartition(
        "Exchange"
    )[2]
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan), pre_shuffle_plan


def test_reads_only_latest_fetch_per_candidate_url_and_salts_skewed_urls(spark):
    ids = spark.range(900)
    fetches = ids.selectExpr(
        "id AS fetch_id",
        "string(id % 9) AS url",
        "X'00' AS body",
        "'' AS header_charset",
    )
    candidate_exprs = (
        "if(id = 0, '2', '1') AS url",
        "'Wire' AS source",
        "string(id) AS title",
        "'' AS publication_timestamp",
    )
    pages = with_page_bodies(
        get_latest_candidate_fetches(
            ids.selectExpr(*candidate_exprs), fetches.select("url", "fetch_id")
        ),
        fetches,
    )
    salt_counts = rows.explode_salts(pages).groupBy("fetch_id").count()
    assert collect_sorted_values(salt_counts, "fetch_id", "count") == [
        (892, 64),
        (893, 1),
    ]
