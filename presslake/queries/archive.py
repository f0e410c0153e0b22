"""Trend, approximate aggregation and graph queries over the full silver article archive."""

from pyspark.sql import DataFrame, SparkSession

from presslake.operators import networks, sketches, trends
from presslake.queries.common import read_articles
from presslake.sources.inputs import read_table


def daily_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily article count, share, mean sentiment and rolling seven-day count."""
    return trends.compute_topic_trends(read_articles(spark, data_dir))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten tags by lift over the previous seven days."""
    return trends.find_trending_tags(read_articles(spark, data_dir))


def company_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's weekly coverage and importance-weighted sentiment."""
    return trends.compute_weekly_company_sentiment(read_articles(spark, data_dir))


def source_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's sentiment bias relative to other sources on the same topic and day."""
    return trends.compute_source_sentiment_bias(read_articles(spark, data_dir))


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of URLs, companies and people, per source and overall."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "silver_articles")
    )


def approx_collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between publication and collection for each source."""
    return sketches.estimate_collection_lag(read_articles(spark, data_dir))


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keywords for each topic."""
    return sketches.find_heavy_hitter_keywords(read_articles(spark, data_dir))


def entity_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity pairs that co-occur in at least two articles, with their lift."""
    return networks.compute_co_mentions(read_articles(spark, data_dir))


def company_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's PageRank in the co-mention graph."""
    return networks.compute_company_page_rank(read_articles(spark, data_dir))


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into story threads: connected components linked by shared URLs or headlines."""
    return networks.cluster_story_threads(read_articles(spark, data_dir))
