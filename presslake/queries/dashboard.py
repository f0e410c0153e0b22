"""Queries for the dashboard export and the metrics it displays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from presslake.operators import dashboard
from presslake.operators.gold import get_latest_by_source_and_topic
from presslake.plans.warehouse import export_dashboard
from presslake.queries.common import read_articles
from presslake.session import create_temp_dir
from presslake.sources.inputs import read_repartitioned, read_table

SAVED_SEARCHES = (" OIL ", "Banking negative", "ÉCHO", "& co.")


def gold_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each snapshot with its quality checks, bypassing the warehouse, and return the check summaries."""
    return export_dashboard(
        read_repartitioned(spark, data_dir, "gold_snapshots"), create_temp_dir(spark)
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each snapshot."""
    return dashboard.compute_kpis(read_repartitioned(spark, data_dir, "gold_snapshots"))


def dashboard_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bar widths and totals for each snapshot's charts."""
    return dashboard.build_chart_bars(read_table(spark, data_dir, "gold_snapshots"))


def dashboard_donut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slices of each snapshot's sentiment donut chart."""
    return dashboard.build_donut_slices(read_table(spark, data_dir, "gold_snapshots"))


def dashboard_check_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks displayed for each snapshot: the failed checks, or the first six if none failed."""
    return dashboard.select_display_checks(
        read_repartitioned(spark, data_dir, "gold_snapshots")
    )


def dashboard_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the displayed sentiment score for each source in each snapshot."""
    return dashboard.get_source_scores(read_table(spark, data_dir, "gold_snapshots"))


def article_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Run the dashboard's article search over the full archive, matching multiple terms in one pass."""
    matches = dashboard.search(read_articles(spark, data_dir), searches)
    return matches.select(
        "term",
        "article_id",
        "source",
        "topic",
        "sentiment",
        "title",
        "url",
        "quality_score",
    )


def latest_articles_by_source_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest articles for each source and topic."""
    return get_latest_by_source_and_topic(read_articles(spark, data_dir)).select(
        "source",
        "topic",
        "rank",
        "article_id",
        "title",
        "url",
        "publication_timestamp",
        "sentiment",
        "quality_score",
    )
