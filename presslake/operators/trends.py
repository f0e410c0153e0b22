"""Coverage and sentiment trends over time. All window functions run on pre-aggregated data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    unix_date,
)

from presslake.functions.dates import parse_stamp, to_utc_date
from presslake.functions.values import UNKNOWN
from presslake.operators.rows import with_columns_computed_once, top_n_per_key


def with_day(articles: DataFrame) -> DataFrame:
    """Add ``day``, the UTC publication date, falling back to the scrape date. Drop articles with neither."""
    timestamp = coalesce(
        parse_stamp("publication_timestamp"), parse_stamp("scraping_timestamp")
    )
    return with_columns_computed_once(articles, day=to_utc_date(timestamp)).filter(
        "day IS NOT NULL"
    )


def each_once(articles: DataFrame, array_column: str, output_column: str) -> DataFrame:
    """Explode ``array_column`` into one row per distinct, non-blank element of each article."""
    return articles.withColumn(
        output_column, explode(array_distinct(array_column))
    ).filter(f"trim({output_column}) <> ''")


def _rolling_article_count(
    partition_key: str, start_offset: int, end_offset: int
) -> Column:
    window = (
        Window.partitionBy(partition_key)
        .orderBy(unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(F.sum("article_count").over(window), lit(0))


def compute_topic_trends(articles: DataFrame) -> DataFrame:
    """Compute each topic's daily article count, share, mean sentiment and rolling 7-day count."""
    daily = (
        with_day(articles.fillna(UNKNOWN, ["topic"]))
        .groupBy("day", "topic")
        .agg(
            expr("count(*) AS article_count"),
            expr("avg(sentiment_score) AS mean_sentiment"),
        )
    )
    return daily.withColumn(
        "week_count", _rolling_article_count("topic", -6, 0)
    ).selectExpr(
        "day",
        "topic",
        "article_count",
        "article_count / sum(article_count) OVER (PARTITION BY day) AS share_of_day",
        "mean_sentiment",
        "week_count",
        "row_number() OVER (PARTITION BY day ORDER BY article_count DESC, topic) = 1 AS is_dominant",
    )


def find_trending_tags(articles: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top tags by lift over the previous seven days.

    Add-one smoothing on each prior day keeps the lift finite for new tags.
    """
    daily = (
        each_once(with_day(articles), "tags", "tag")
        .groupBy("day", "tag")
        .agg(expr("count(*) AS article_count"))
    )
    with_lift = (
        daily.withColumn("prior_count", _rolling_article_count("tag", -7, -1))
        .filter("article_count >= 2")
        .withColumn("lift", expr("7 * article_count / (prior_count + 7)"))
    )
    ranked = top_n_per_key(
        with_lift, ["day"], [desc("lift"), desc("article_count"), "tag"], limit
    )
    return ranked.select("day", "rank", "tag", "article_count", "prior_count", "lift")


def compute_weekly_company_sentiment(articles: DataFrame) -> DataFrame:
    """Compute each company's weekly coverage and importance-weighted sentiment, plus the prior week's sentiment."""
    weighted = with_day(articles).selectExpr(
        "*",
        "trunc(day, 'week') AS week_start",
        "if(sentiment_score IS NOT NULL AND importance_score > 0, importance_score, NULL) AS weight",
    )
    weekly = (
        each_once(weighted, "companies_mentioned", "company")
        .groupBy("company", "week_start")
        .agg(
            expr("count(*) AS article_count"),
            expr("count(DISTINCT source) AS source_count"),
            expr("sum(weight * sentiment_score) / sum(weight) AS weighted_sentiment"),
        )
    )
    prior_week_window = (
        Window.partitionBy("company")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly.withColumn(
        "previous_sentiment", F.max("weighted_sentiment").over(prior_week_window)
    )


def compute_source_sentiment_bias(articles: DataFrame) -> DataFrame:
    """Compute each source's mean sentiment difference from other sources on the same topic and day.

    The leave-one-out peer mean subtracts the source's totals from the group's, which avoids a self-join.
    """
    scored = with_day(
        articles.filter("sentiment_score IS NOT NULL").fillna(
            UNKNOWN, ["source", "topic"]
        )
    )
    source_totals = scored.groupBy("topic", "day", "source").agg(
        expr("count(*) AS own_count"), expr("sum(sentiment_score) AS own_sum")
    )
    with_peer_mean = source_totals.selectExpr(
        "*",
        """try_divide(sum(own_sum) OVER (PARTITION BY topic, day) - own_sum,
                      sum(own_count) OVER (PARTITION BY topic, day) - own_count) AS peer_mean""",
    )
    compared_count_sql = "sum(if(peer_mean IS NULL, 0, own_count))"
    return with_peer_mean.groupBy("source").agg(
        expr("sum(own_count) AS article_count"),
        expr("sum(own_sum) / sum(own_count) AS mean_sentiment"),
        expr(f"{compared_count_sql} AS compared_count"),
        expr(
            f"try_divide(sum(own_sum - own_count * peer_mean), {compared_count_sql}) AS mean_gap"
        ),
    )
