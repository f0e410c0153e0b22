"""Transform delivered gold snapshots into rows for the five warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    expr,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from presslake.functions.dates import parse_iso
from presslake.functions.values import UNKNOWN, first_non_empty
from presslake.operators.checks import check_rows, with_checks
from presslake.operators.rows import first_per_key, with_row_number_per_key, salted_join
from presslake.schemas import COUNT_SECTIONS, GOLD_SCHEMA, SCORE_TYPE
from presslake.session import checkpoint_reliably


def _count(array_sql: str, condition: str) -> str:
    return f"coalesce(array_size(filter({array_sql}, x -> {condition})), 0)"


def _duplicate_count_sql(array_sql: str, default: str) -> str:
    keys_sql = f"transform({array_sql}, x -> if(x <> '', x, '{default}'))"
    return (
        f"coalesce(array_size({array_sql}) - array_size(array_distinct({keys_sql})), 0)"
    )


# Uniqueness and range constraints, each mapped to SQL that counts its violations in a snapshot.
_CONSTRAINTS = {
    ("dw_gold_runs", "negative_count"): _count("array(record_count)", "x < 0"),
    ("dw_gold_runs", "score_range"): _count(
        "array(average_quality_score)", "x < 0 OR x > 1"
    ),
    ("dw_metric_counts", "negative_count"): " + ".join(
        _count(f"{name}.count", "x < 0") for name in COUNT_SECTIONS
    ),
    ("dw_source_sentiment", "negative_count"): _count(
        "average_sentiment_by_source.article_count", "x < 0"
    ),
    ("dw_source_sentiment", "score_range"): _count(
        "average_sentiment_by_source.average_sentiment_score", "abs(x) > 1"
    ),
    ("dw_source_sentiment", "duplicate_key"): _duplicate_count_sql(
        "average_sentiment_by_source.source", UNKNOWN
    ),
    ("dw_latest_articles", "score_range"): _count(
        "latest_articles.quality_score", "x < 0 OR x > 1"
    ),
    ("dw_latest_articles", "duplicate_key"): _duplicate_count_sql(
        "latest_articles.article_id", ""
    ),
}
_IS_ACCEPTED = " + ".join(_CONSTRAINTS.values()) + " = 0"


def find_constraint_violations(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each delivery's constraint violations. Any violation rejects the entire delivery."""
    counts_sql = ", ".join(
        f"struct('{table}' AS table_name, '{rule}' AS rule, bigint({expression}) AS violation_count)"
        for (table, rule), expression in _CONSTRAINTS.items()
    )
    return snapshots.selectExpr(
        "delivery_id", f"inline(array({counts_sql}))", *extra_columns
    ).filter("violation_count > 0")


def _run_id() -> Column:
    """Derive the run ID from ``generated_at``, falling back to ``delivered_at`` if it cannot be parsed.

    The ID is that timestamp in epoch microseconds, so it is deterministic across loads and needs no sequence.
    """
    return unix_micros(coalesce(parse_iso("generated_at"), "delivered_at"))


def _content_digest() -> Column:
    return sha2(to_json(struct(*GOLD_SCHEMA.names)), 256).alias("content_digest")


def get_latest_valid_deliveries(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each run, with ``run_id`` added."""
    valid_deliveries = snapshots.filter(_IS_ACCEPTED).withColumn("run_id", _run_id())
    return first_per_key(valid_deliveries, ["run_id"], [desc("delivery_id")])


def drop_unchanged_runs(snapshots: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Drop a run's valid deliveries if the latest one matches the stored content digest."""
    latest_digests = get_latest_valid_deliveries(snapshots).select(
        "run_id", _content_digest()
    )
    unchanged = latest_digests.join(
        stored_runs, ["run_id", "content_digest"], "semi"
    ).select("run_id")
    with_run_id = snapshots.withColumn("run_id", when(expr(_IS_ACCEPTED), _run_id()))
    return salted_join(with_run_id, unchanged, "run_id", "delivery_id", "anti").drop(
        "run_id"
    )


def build_journal_entries(snapshots: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Build one journal entry per delivery, as if deliveries were applied sequentially to ``stored_runs``.

    ``stored_runs`` has the columns ``(run_id, delivery_id, details)``. An entry's ``action`` is ``insert``,
    ``replace`` or ``reject``, or ``skip`` if the same or a later delivery is already stored for its run.
    """
    distinct_values = (
        f"array_distinct(transform({name}.value, x -> if(x <> '', x, '{UNKNOWN}')))"
        for name in COUNT_SECTIONS
    )
    detail_arrays = [
        *distinct_values,
        "average_sentiment_by_source",
        "latest_articles",
        "checks",
    ]
    deliveries = with_checks(snapshots, fields=["check_name"]).select(
        _run_id().alias("run_id"),
        "delivery_id",
        expr(
            f"bigint({' + '.join(f'nvl(array_size({array_sql}), 0)' for array_sql in detail_arrays)}) AS details"
        ),
        expr(f"{_IS_ACCEPTED} AS is_accepted"),
    )
    stored_ids = stored_runs.selectExpr("run_id", "delivery_id AS stored_id")
    action_sql = "CASE WHEN NOT is_accepted THEN 'reject' WHEN delivery_id <= stored_id THEN 'skip' ELSE 'insert' END"
    classified = salted_join(
        checkpoint_reliably(deliveries), stored_ids, "run_id", "delivery_id"
    )
    classified = classified.withColumn("action", expr(action_sql))

    # Self-join on row number to find the previous delivery without sending a skewed run_id to a single task.
    applied = classified.filter("action = 'insert'").unionByName(
        stored_runs, allowMissingColumns=True
    )
    numbered = with_row_number_per_key(applied, "run_id", ["delivery_id"])
    predecessors = numbered.selectExpr(
        "run_id",
        "position + 1 AS position",
        "delivery_id AS replaced_delivery_id",
        "details AS rows_deleted",
    )
    changes = numbered.filter("action IS NOT NULL").join(
        predecessors, ["run_id", "position"], "left"
    )
    return changes.unionByName(
        classified.filter("action <> 'insert'"), allowMissingColumns=True
    ).selectExpr(
        "delivery_id",
        "timestamp_micros(run_id) AS generated_at",
        "nvl2(replaced_delivery_id, 'replace', action) AS action",
        "replaced_delivery_id",
        "nvl(rows_deleted, 0) AS rows_deleted",
        "if(action = 'insert', details, 0) AS rows_inserted",
    )


def _score_or_zero(column: str) -> Column:
    return coalesce(column, lit(0.0)).cast(SCORE_TYPE).alias(column)


def run_rows(winners: DataFrame) -> DataFrame:
    return winners.select(
        "run_id",
        expr("timestamp_micros(run_id) AS generated_at"),
        "delivery_id",
        first_non_empty("engine", default=UNKNOWN).alias("engine"),
        expr("coalesce(record_count, 0) AS record_count"),
        _score_or_zero("average_quality_score"),
        expr("current_timestamp() AS loaded_at"),
        _content_digest(),
    )


def metric_rows(winners: DataFrame) -> DataFrame:
    """Unpivot the nine count arrays. Missing values are aggregated with any existing ``unknown`` entry."""
    map_entries_sql = ", ".join(
        f"'{metric}', {section}" for section, metric in COUNT_SECTIONS.items()
    )
    sections = winners.selectExpr(
        "run_id", f"explode(map({map_entries_sql})) AS (metric_name, entries)"
    )
    return (
        sections.select("run_id", "metric_name", inline("entries"))
        .withColumn("value", first_non_empty("value", default=UNKNOWN))
        .groupBy("run_id", "metric_name", "value")
        .agg(expr("sum(coalesce(count, 0)) AS article_count"))
    )


def sentiment_rows(winners: DataFrame) -> DataFrame:
    return winners.select("run_id", inline("average_sentiment_by_source")).select(
        "run_id",
        first_non_empty("source", default=UNKNOWN).alias("source"),
        _score_or_zero("average_sentiment_score"),
        expr("coalesce(article_count, 0) AS article_count"),
    )


def article_rows(winners: DataFrame) -> DataFrame:
    return winners.select("run_id", inline("latest_articles")).withColumns(
        {
            "article_id": coalesce("article_id", lit("")),
            "publication_timestamp": parse_iso("publication_timestamp"),
            "quality_score": col("quality_score").cast(SCORE_TYPE),
        }
    )


def quality_check_rows(winners: DataFrame) -> DataFrame:
    """Return the data quality check results for each snapshot as delivered, before defaults are applied."""
    return check_rows(winners, "run_id").withColumn("checked_at", current_timestamp())


TABLE_ROW_BUILDERS = {
    "dw_gold_runs": run_rows,
    "dw_metric_counts": metric_rows,
    "dw_source_sentiment": sentiment_rows,
    "dw_latest_articles": article_rows,
    "dw_data_quality_checks": quality_check_rows,
}
