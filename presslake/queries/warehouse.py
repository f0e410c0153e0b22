"""Queries for gold snapshot quality checks, warehouse loads and data marts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from presslake.operators import marts
from presslake.operators.checks import RuleCategory, check_rows
from presslake.operators.rows import with_row_number
from presslake.operators.warehouse import find_constraint_violations
from presslake.plans.warehouse import load_warehouse, upsert_runs
from presslake.queries.common import table_location
from presslake.session import create_temp_dir
from presslake.sources.files import Location
from presslake.sources.inputs import read_repartitioned, read_table
from presslake.sources.lake import read_snapshots
from presslake.sources.warehouse import DETAIL_TABLES, RUNS_TABLE, Warehouse

_DETAIL_COUNTS = {
    "dw_metric_counts": "metric_rows",
    "dw_source_sentiment": "sentiment_rows",
    "dw_latest_articles": "article_rows",
    "dw_data_quality_checks": "check_rows",
}


def _checks(spark: SparkSession, data_dir: str, family: RuleCategory) -> DataFrame:
    return check_rows(
        read_repartitioned(spark, data_dir, "gold_snapshots"), "delivery_id", family
    )


def snapshot_header_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot's header, sections, mean quality score and language codes."""
    return _checks(spark, data_dir, RuleCategory.HEADER)


def snapshot_coherence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each snapshot's totals and per-source metrics are consistent."""
    return _checks(spark, data_dir, RuleCategory.COHERENCE)


def snapshot_article_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every drill-down article in each snapshot."""
    return _checks(spark, data_dir, RuleCategory.ARTICLES)


def warehouse_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the warehouse constraints each snapshot would violate, without loading it."""
    return find_constraint_violations(read_table(spark, data_dir, "gold_snapshots"))


def _build_warehouse(spark: SparkSession, data_dir: str, *details: str) -> Warehouse:
    """Load all snapshots into a new warehouse with only the runs table and the requested detail tables."""
    warehouse = Warehouse(create_temp_dir(spark), details)
    upsert_runs(read_table(spark, data_dir, "gold_snapshots"), warehouse)
    return warehouse


def gold_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots and return each stored run with its row counts in the four detail tables."""
    warehouse = Warehouse(create_temp_dir(spark))
    load_warehouse(
        read_snapshots(table_location(spark, data_dir, "gold_snapshots")), warehouse
    )
    tables = (
        warehouse.table(name).selectExpr("run_id", f"'{name}' AS name")
        for name in DETAIL_TABLES
    )
    details = reduce(DataFrame.union, tables)
    row_counts = details.groupBy("run_id").agg(
        *(
            expr(f"count_if(name = '{name}') AS {column}")
            for name, column in _DETAIL_COUNTS.items()
        )
    )
    runs = warehouse.table(RUNS_TABLE).join(row_counts, "run_id")
    return runs.selectExpr(
        "generated_at", "* EXCEPT (generated_at, loaded_at, content_digest)"
    )


def warehouse_metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric counts fact table with each row's run timestamp."""
    warehouse = _build_warehouse(spark, data_dir, "dw_metric_counts")
    facts = warehouse.table("dw_metric_counts").join(
        warehouse.table(RUNS_TABLE), "run_id"
    )
    return facts.select("generated_at", "metric_name", "value", "article_count")


def mart_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run in the warehouse."""
    latest_run = _build_warehouse(spark, data_dir).view("vw_latest_gold_run")
    return latest_run.select(
        "generated_at", "engine", "record_count", "average_quality_score"
    )


def mart_source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article volume, share and mean sentiment per run and source."""
    return _build_warehouse(
        spark, data_dir, "dw_metric_counts", "dw_source_sentiment"
    ).view("mart_source_performance")


def mart_topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article volume and share per run and topic."""
    return _build_warehouse(spark, data_dir, "dw_metric_counts").view(
        "mart_topic_distribution"
    )


def mart_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sentiment labels per run."""
    return _build_warehouse(spark, data_dir, "dw_metric_counts").view(
        "mart_sentiment_mix"
    )


def mart_entity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top tags, companies, currencies and countries per run."""
    return _build_warehouse(spark, data_dir, "dw_metric_counts").view(
        "mart_entity_leaderboard"
    )


def mart_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's drill-down articles with typed dates and scores."""
    return (
        _build_warehouse(spark, data_dir, "dw_latest_articles")
        .view("mart_latest_articles")
        .drop("run_id")
    )


def mart_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed checks per run, dimension and severity."""
    return _build_warehouse(spark, data_dir, "dw_data_quality_checks").view(
        "mart_quality_summary"
    )


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that enter, leave or change rank on the leaderboard between consecutive runs."""
    return marts.compute_leaderboard_changes(
        _build_warehouse(spark, data_dir, "dw_metric_counts").table
    )


def warehouse_load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots and return a journal of whether each inserted a run, replaced one or was rejected."""
    warehouse = Warehouse(create_temp_dir(spark))
    load_warehouse(
        read_table(spark, data_dir, "gold_snapshots"), warehouse, with_journal=True
    )
    return warehouse.journal()


def _compute_view_totals(
    reader_session: SparkSession, stage: int, name: str
) -> DataFrame:
    view_df = reader_session.table(name)
    count_expr = next(
        (column for column in view_df.columns if column.endswith("_count")), "0"
    )
    return view_df.selectExpr(
        f"{stage} AS stage",
        f"'{name.replace('vw_latest_gold_run', 'mart_latest_run')}' AS view_name",
        "count(*) AS row_count",
        "count(DISTINCT generated_at) AS run_count",
        "max(generated_at) AS newest_run",
        f"nvl(sum({count_expr}), 0) AS count_total",
    )


def persistent_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the views once, load snapshots in two batches and return per-stage view totals from another session."""
    warehouse = Warehouse(create_temp_dir(spark))
    snapshots = read_table(spark, data_dir, "gold_snapshots")
    warehouse.define_views()
    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    Warehouse(Location(reader_session, warehouse.root.path)).open_views()

    ranked_ids = with_row_number(snapshots.select("delivery_id"), ["delivery_id"])
    [median_id] = (
        ranked_ids.filter(col("position") <= (snapshots.count() + 1) // 2)
        .agg(F.max("delivery_id"))
        .first()
    )
    is_first_batch = col("delivery_id") <= lit(median_id)
    output_dir = create_temp_dir(spark)
    for stage, batch_filter in enumerate([None, is_first_batch, ~is_first_batch]):
        if batch_filter is not None:
            upsert_runs(snapshots.filter(batch_filter), warehouse)
        totals = reduce(
            DataFrame.union,
            (_compute_view_totals(reader_session, stage, name) for name in marts.VIEWS),
        )
        totals.write.parquet(output_dir.path, "append")
    return spark.read.schema(totals.schema).parquet(output_dir.path)
