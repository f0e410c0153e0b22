"""Queries that each apply one enrichment step to the archive of extracted articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from presslake.functions import analysis, entities, text
from presslake.functions.dates import format_timestamp, parse_published, published_stamp
from presslake.functions.values import first_non_empty, is_non_empty
from presslake.operators import enrichment
from presslake.operators.rows import explode_with_position
from presslake.sources.inputs import read_repartitioned, read_table


def _read_clean_texts(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return enrichment.with_clean_text(
        read_repartitioned(spark, data_dir, "article_texts"), *names
    )


def _read_analysis_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.with_analysis_text(
        read_repartitioned(spark, data_dir, "article_texts")
    )


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape HTML entities and normalize whitespace in the title, subtitle and content."""
    text_columns = ("title", "subtitle", "content")
    return _read_clean_texts(spark, data_dir, *text_columns).select(
        "text_id", *text_columns
    )


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's RFC 2822 or ISO 8601 date into a UTC timestamp and a formatted string."""
    parsed_df = _read_clean_texts(spark, data_dir, "published_text").withColumn(
        "published_at", parse_published("published_text")
    )
    return parsed_df.select(
        "text_id",
        "published_at",
        format_timestamp("published_at").alias("publication_timestamp"),
    )


def article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two sentences of each article's content, falling back to its subtitle, then its title."""
    text_columns = ("content", "subtitle", "title")
    return _read_clean_texts(spark, data_dir, *text_columns).select(
        "text_id", text.summary(first_non_empty(*text_columns)).alias("summary")
    )


def content_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each article's content to the excerpt stored in events and estimate its reading time."""
    excerpts = _read_clean_texts(spark, data_dir, "content").select(
        "text_id",
        text.excerpt(col("content")).alias("excerpt"),
        (length("content") > text.CONTENT_LIMIT).alias("was_cut"),
    )
    word_counts = excerpts.withColumn("word_count", text.word_count("excerpt"))
    return word_counts.withColumn(
        "reading_time_minutes", text.reading_minutes(col("word_count"))
    )


def article_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's eight most frequent long words as tags, one row per tag."""
    tags = explode_with_position(
        _read_analysis_texts(spark, data_dir),
        ["text_id"],
        analysis.rank_tags(col("lowered")),
    )
    return tags.toDF("text_id", "rank", "tag", "occurrences")


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's fifteen most frequent words with their counts."""
    return _read_analysis_texts(spark, data_dir).select(
        "text_id", analysis.rank_keywords(col("lowered")).alias("keywords")
    )


def sentiment_and_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's sentiment and importance using the finance lexicon."""
    return enrichment.with_sentiment_and_importance(
        _read_analysis_texts(spark, data_dir)
    ).select(
        "text_id",
        "token_count",
        "positive_count",
        "negative_count",
        "sentiment_score",
        "sentiment",
        "importance_score",
    )


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's keyword-based topic and the number of matching keywords."""
    topics = _read_analysis_texts(spark, data_dir).withColumn(
        "best", analysis.classify_topic(col("lowered"))
    )
    return topics.select("text_id", "best.*")


def country_currency_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the countries and currencies mentioned in each article."""
    mentions = enrichment.with_mentions(_read_analysis_texts(spark, data_dir))
    return mentions.select("text_id", "countries_mentioned", "currencies_mentioned")


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the companies mentioned in each article."""
    return _read_analysis_texts(spark, data_dir).select(
        "text_id", entities.companies("text").alias("companies_mentioned")
    )


def people_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract likely person names from each article."""
    return _read_analysis_texts(spark, data_dir).select(
        "text_id", entities.people("text").alias("people_mentioned")
    )


def record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's missing required fields and a quality score based on completeness and length."""
    cleaned_df = _read_clean_texts(spark, data_dir, "published_text")
    timestamped_df = cleaned_df.withColumn(
        "publication_timestamp", published_stamp("published_text")
    )
    quality_df = enrichment.with_quality(
        timestamped_df, fetch_failed=is_non_empty("fetch_error")
    )
    return quality_df.select(
        "text_id", "missing_fields", "is_valid", "content_length", "quality_score"
    )


def article_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each article's ID, lineage ID, storage path and scraping timestamp."""
    articles_with_ids = enrichment.with_identifiers(
        read_table(spark, data_dir, "article_texts")
    )
    return articles_with_ids.select(
        "text_id", "article_id", "lineage_id", "raw_storage_path", "scraping_timestamp"
    )
