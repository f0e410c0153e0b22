"""Aggregate articles into metric counts and the gold snapshot."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
)

from presslake.functions.dates import parse_stamp, to_utc_date
from presslake.functions.values import UNKNOWN
from presslake.operators.rows import with_row_number_per_key, top_n_per_key
from presslake.schemas import (
    BREAKDOWN_SECTIONS,
    COUNT_SECTIONS,
    GOLD_SCHEMA,
    LATEST_ARTICLE_SCHEMA,
)

TOP_LIMIT = 10

# Breakdown metrics group articles by the column of the same name; list metrics count array elements.
BREAKDOWN_METRICS = list(BREAKDOWN_SECTIONS.values())
LIST_METRICS = {
    "tag": "tags",
    "company": "companies_mentioned",
    "currency": "currencies_mentioned",
    "country_mentioned": "countries_mentioned",
}
METRIC_COLUMNS = [*BREAKDOWN_METRICS, *LIST_METRICS.values()]
SNAPSHOT_COLUMNS = list(
    dict.fromkeys(
        [
            *METRIC_COLUMNS,
            *LATEST_ARTICLE_SCHEMA.names,
            "scraping_timestamp",
            "sentiment_score",
        ]
    )
)


def _order_by_count_desc() -> list:
    return [desc("article_count"), "value"]


def _order_by_recency() -> list:
    return [
        desc_nulls_last(coalesce("publication_timestamp", "scraping_timestamp")),
        "article_id",
    ]


def explode_metric_values(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot all nine metrics into ``(metric_name, value)`` rows in a single pass over the articles."""
    metric_arrays = articles.selectExpr(
        *keep,
        *(
            f"CAST(array(coalesce({metric}, '{UNKNOWN}')) AS ARRAY<STRING>) AS {metric}"
            for metric in BREAKDOWN_METRICS
        ),
        *(f"{column} AS {metric}" for metric, column in LIST_METRICS.items()),
    ).unpivot(list(keep), None, "metric_name", "values")
    metric_values = metric_arrays.selectExpr(
        *keep, "metric_name", "explode(values) AS value"
    )
    return metric_values.filter(
        expr("trim(value) <> ''") | col("metric_name").isin(BREAKDOWN_METRICS)
    )


def count_metric_values(articles: DataFrame) -> DataFrame:
    return (
        explode_metric_values(articles)
        .groupBy("metric_name", "value")
        .agg(expr("count(*) AS article_count"))
    )


def get_top_counts(counts: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the top ``limit`` values of each metric with their ``rank``."""
    return top_n_per_key(counts, ["metric_name"], _order_by_count_desc(), limit)


def rank_counts(counts: DataFrame) -> DataFrame:
    """Rank all values within each metric. The sort is distributed because tags alone can be too many for one task."""
    return with_row_number_per_key(
        counts, "metric_name", _order_by_count_desc(), "rank"
    )


def get_latest_by_source_and_topic(
    articles: DataFrame, limit: int = TOP_LIMIT
) -> DataFrame:
    return top_n_per_key(
        articles.fillna(UNKNOWN, ["source", "topic"]),
        ["source", "topic"],
        _order_by_recency(),
        limit,
    )


def _score_sums(score_col: str) -> Column:
    """Aggregate the count and sums for a mean. Scores are summed as decimals so a mean ending in 5 rounds predictably."""
    decimal_score = f"try_cast({score_col} AS DECIMAL(24, 18))"
    return expr(
        f"""named_struct('count', count({score_col}),
                         'exact', coalesce(sum({decimal_score}), 0),
                         'oversized', sum({score_col}) FILTER (WHERE {decimal_score} IS NULL))"""
    )


def _mean_from_sums(
    count: Column,
    decimal_sum: Column,
    overflow_sum: Column,
    round_fn: Callable[[Column, int], Column],
) -> Column:
    return coalesce(
        try_divide(decimal_sum + overflow_sum, count),
        round_fn(try_divide(decimal_sum, count), 4).cast("double"),
    )


def snapshot(
    articles: DataFrame, generated_at: str, limit: int = TOP_LIMIT
) -> DataFrame:
    """Build the single-row gold snapshot. Empty input yields zeros and empty arrays.

    The three parts are reduced separately first, so the final aggregation only receives data needed for the output.
    """
    top_counts = get_top_counts(count_metric_values(articles), limit).selectExpr(
        "metric_name",
        "struct(rank, struct(value, article_count AS count) AS entry) AS leader",
    )
    source_stats = articles.groupBy("source").agg(
        expr("count(*) AS article_count"),
        _score_sums("sentiment_score").alias("tone"),
        _score_sums("quality_score").alias("quality"),
    )
    sum_fields = ("count", "exact", "oversized")
    mean_sentiment = _mean_from_sums(
        *(col(f"tone.{field}") for field in sum_fields), F.round
    ).alias("average_sentiment_score")
    source_stats = source_stats.select(
        "article_count",
        "quality",
        struct("source", mean_sentiment, "article_count").alias("source_tone"),
    )
    latest_articles = articles.orderBy(*_order_by_recency()).limit(limit)
    latest_entries = latest_articles.select(
        struct(
            monotonically_increasing_id(),
            struct(*LATEST_ARTICLE_SCHEMA.names).alias("entry"),
        ).alias("latest")
    )

    mean_quality = _mean_from_sums(
        *(F.sum(f"quality.{field}") for field in sum_fields), bround
    )
    combined = top_counts.unionByName(
        source_stats, allowMissingColumns=True
    ).unionByName(latest_entries, allowMissingColumns=True)
    return combined.agg(
        lit(generated_at).alias("generated_at"),
        expr("'spark' AS engine"),
        expr("coalesce(sum(article_count), 0) AS record_count"),
        coalesce(mean_quality, lit(0.0)).alias("average_quality_score"),
        expr("sort_array(collect_list(source_tone)) AS average_sentiment_by_source"),
        expr("sort_array(collect_list(latest)).entry AS latest_articles"),
        *(
            expr(
                f"sort_array(collect_list(leader) FILTER (WHERE metric_name = '{metric}')).entry AS {section}"
            )
            for section, metric in COUNT_SECTIONS.items()
        ),
    ).select(*GOLD_SCHEMA.names)


def compute_daily_counts(articles: DataFrame) -> DataFrame:
    """Count ``new_articles`` per scraping day and breakdown metric value."""
    with_day = articles.withColumn(
        "day", to_utc_date(parse_stamp("scraping_timestamp"))
    ).fillna(UNKNOWN, BREAKDOWN_METRICS)
    metric_values = with_day.unpivot(
        ["day"], BREAKDOWN_METRICS, "metric_name", "value"
    ).filter("day IS NOT NULL")
    return metric_values.groupBy("day", "metric_name", "value").agg(
        expr("count(*) AS new_articles")
    )


def history(daily_counts: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return each breakdown metric's top values by cumulative count as of the end of each day in ``daily_counts``.

    Running totals never decrease, so a total outside the top N on the day it is reached cannot enter it later.
    Only each day's top N are forward-filled, which avoids expanding every value to every day.
    """
    running_total = F.sum("new_articles").over(
        Window.partitionBy("metric_name", "value").orderBy("day")
    )
    candidates = top_n_per_key(
        daily_counts.withColumn("article_count", running_total),
        ["metric_name", "day"],
        _order_by_count_desc(),
        limit,
    )
    day_no_sql = "dense_rank() OVER (PARTITION BY metric_name ORDER BY day) AS day_no"
    forward_filled = (
        candidates.selectExpr("metric_name", "value", "article_count", day_no_sql)
        .selectExpr(
            "*",
            """coalesce(lead(day_no) OVER (PARTITION BY metric_name, value ORDER BY day_no) - 1,
                        max(day_no) OVER (PARTITION BY metric_name)) AS last_day_no""",
        )
        .withColumn("day_no", explode(sequence("day_no", "last_day_no")))
    )
    daily_totals = (
        daily_counts.groupBy("metric_name", "day")
        .agg(expr("sum(new_articles) AS new_articles"))
        .selectExpr(
            "*",
            day_no_sql,
            "sum(new_articles) OVER (PARTITION BY metric_name ORDER BY day) AS record_count",
        )
    )
    top_counts = top_n_per_key(
        forward_filled, ["metric_name", "day_no"], _order_by_count_desc(), limit
    )
    return top_counts.join(daily_totals, ["metric_name", "day_no"]).select(
        "day", "metric_name", "value", "rank", "article_count", "record_count"
    )
