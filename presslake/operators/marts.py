"""Warehouse reporting views, defined as SQL templates where ``{name}`` is a table placeholder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from presslake.operators.rows import with_row_number
from presslake.schemas import LATEST_ARTICLE_SCHEMA, LEADERBOARD_SECTIONS

type Tables = Callable[[str], DataFrame]

_ARTICLE_SHARE_SQL = "CAST(try_divide(CAST(article_count AS DECIMAL(19)), record_count) AS DECIMAL(24, 4)) AS share_of_articles"


def _metric_counts_sql(metric: str) -> str:
    return f"(SELECT run_id, value AS {metric}, article_count FROM {{dw_metric_counts}} WHERE metric_name = '{metric}')"


def _metric_shares_sql(metric: str) -> str:
    return f"""
        SELECT generated_at, {metric}, article_count, {_ARTICLE_SHARE_SQL}
        FROM {_metric_counts_sql(metric)} JOIN {{dw_gold_runs}} USING (run_id)"""


VIEWS = {
    # Latest by generation time, which is not necessarily the last run delivered.
    "vw_latest_gold_run": "SELECT * EXCEPT (content_digest) FROM {dw_gold_runs} ORDER BY generated_at DESC LIMIT 1",
    "mart_source_performance": f"""
        SELECT generated_at, source, article_count, average_sentiment_score, {_ARTICLE_SHARE_SQL}
        FROM {_metric_counts_sql("source")} JOIN {{dw_gold_runs}} USING (run_id)
        LEFT JOIN (SELECT * EXCEPT (article_count) FROM {{dw_source_sentiment}}) USING (run_id, source)
        ORDER BY generated_at DESC, article_count DESC, source""",
    "mart_topic_distribution": _metric_shares_sql("topic"),
    "mart_sentiment_mix": _metric_shares_sql("sentiment"),
    "mart_entity_leaderboard": f"""
        SELECT generated_at, metric_name, value, article_count
        FROM {{dw_metric_counts}} JOIN {{dw_gold_runs}} USING (run_id)
        WHERE metric_name IN {tuple(LEADERBOARD_SECTIONS.values())}""",
    "mart_latest_articles": f"""
        SELECT generated_at, run_id, {", ".join(LATEST_ARTICLE_SCHEMA.names)}
        FROM {{dw_latest_articles}} JOIN {{dw_gold_runs}} USING (run_id)""",
    "mart_quality_summary": """
        SELECT generated_at, dimension, severity, status, check_count
        FROM (SELECT run_id, dimension, severity, status, count(*) AS check_count
              FROM {dw_data_quality_checks} GROUP BY ALL)
        JOIN {dw_gold_runs} USING (run_id)
        ORDER BY generated_at DESC, dimension, severity, status""",
}


def compute_leaderboard_changes(
    read_table: Tables, metric: str = "company"
) -> DataFrame:
    """Compare a metric's leaderboard between consecutive runs and classify each value's ``movement``."""
    runs = with_row_number(
        read_table("dw_gold_runs").select("run_id", "generated_at"),
        ["generated_at"],
        "run_no",
    )
    leaderboards = (
        read_table("dw_metric_counts")
        .filter(col("metric_name") == metric)
        .join(runs, "run_id")
    )
    # Emit each entry twice: as the current count for its own run and as the previous count for the next run.
    compared = (
        leaderboards.selectExpr(
            "value",
            "stack(2, run_no, article_count, NULL, run_no + 1, NULL, article_count) AS (run_no, now, before)",
        )
        .groupBy("run_no", "value")
        .agg(expr("max(now) AS article_count"), expr("max(before) AS previous_count"))
    )
    movement_sql = """CASE WHEN previous_count IS NULL THEN 'entered'
                       WHEN article_count IS NULL THEN 'left'
                       WHEN article_count > previous_count THEN 'up'
                       WHEN article_count < previous_count THEN 'down'
                       ELSE 'same' END AS movement"""
    changes = compared.join(runs.filter("run_no > 1"), "run_no")
    return changes.selectExpr(
        "generated_at",
        f"value AS {metric}",
        "article_count",
        "previous_count",
        movement_sql,
    )
