"""Enrich articles into events with six field groups: metadata, article, entities, analytics, quality, governance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    least,
    length,
    lit,
    lower,
    map_from_entries,
    rint,
    size,
    sort_array,
    when,
)

from presslake.functions import analysis, entities, identifiers, text
from presslake.functions.dates import format_timestamp, published_stamp
from presslake.functions.values import first_non_empty, is_non_empty
from presslake.lexicon import FINANCE, Lexicon
from presslake.operators.events import event_groups
from presslake.operators.extraction import with_fallbacks
from presslake.operators.rows import with_columns_computed_once

REQUIRED_FIELDS = ("title", "publication_timestamp", "url", "content")
# Content length at which the length component of the quality score reaches its maximum.
FULL_SCORE_CONTENT_LENGTH = 1500

_TEXT_COLUMNS = ("title", "subtitle", "content")


@dataclass(frozen=True)
class EventOptions:
    """Settings that control how a collector builds and labels its events."""

    ingestion_mode: str = "batch"
    content_limit: int = text.CONTENT_LIMIT
    digest_length: int = identifiers.DIGEST_LENGTH
    lexicon: Lexicon = FINANCE
    source_type: str = "financial_news"
    pipeline_version: str = "v1.2"
    collector_node: str = "scraper-node-01"
    retention_policy: str = "365_days"


def with_analysis_text(articles: DataFrame) -> DataFrame:
    """Concatenate the title, subtitle and full content into ``text``, and add a lowercase copy as ``lowered``."""
    text_df = articles.withColumn(
        "text", text.join_text("title", "subtitle", "content")
    )
    return text_df.withColumn("lowered", lower("text"))


def with_clean_text(articles: DataFrame, *columns: str) -> DataFrame:
    return with_columns_computed_once(
        articles, **{name: text.clean_text(col(name)) for name in columns}
    )


def with_sentiment_and_importance(
    text_df: DataFrame, lexicon: Lexicon = FINANCE
) -> DataFrame:
    """Add word counts, sentiment and importance to the output of ``with_analysis_text``."""
    counts_df = text_df.withColumn(
        "_tone", analysis.count_sentiment_words("lowered", lexicon)
    ).select("*", "_tone.*")
    return _with_scores(counts_df.drop("_tone"))


def _with_scores(counts_df: DataFrame) -> DataFrame:
    positive = col("positive_count")
    negative = col("negative_count")
    scored_df = counts_df.withColumns(
        {
            "sentiment_score": analysis.sentiment_score(positive, negative),
            "importance_score": analysis.importance_score(
                col("token_count"), positive + negative
            ),
        }
    )
    return scored_df.withColumn(
        "sentiment", analysis.sentiment_label(col("sentiment_score"))
    )


def with_mentions(text_df: DataFrame, lexicon: Lexicon = FINANCE) -> DataFrame:
    """Add the mentioned countries, companies, currencies and people to the output of ``with_analysis_text``."""
    term_matches = entities.find_term_matches(
        "text", [*lexicon.countries, *lexicon.currencies]
    )
    mentions = {
        "countries_mentioned": entities.get_mentioned_terms("_hits", lexicon.countries),
        "companies_mentioned": entities.companies("text", lexicon),
        "currencies_mentioned": entities.get_mentioned_terms(
            "_hits", lexicon.currencies
        ),
        "people_mentioned": entities.people("text", lexicon),
    }
    return text_df.withColumn("_hits", term_matches).withColumns(mentions).drop("_hits")


def with_quality(articles: DataFrame, fetch_failed: Column) -> DataFrame:
    """Add ``missing_fields``, a validity flag and a quality score weighted 60% on completeness and 40% on length."""
    missing_exprs = [when(~is_non_empty(name), name) for name in REQUIRED_FIELDS] + [
        when(fetch_failed, "fetch_error")
    ]
    metrics_df = articles.withColumns(
        {
            "missing_fields": sort_array(array_compact(array(*missing_exprs))),
            "content_length": coalesce(length("content"), lit(0)),
        }
    )
    completeness = 1 - size("missing_fields") / len(missing_exprs)
    length_score = (
        least("content_length", lit(FULL_SCORE_CONTENT_LENGTH))
        / FULL_SCORE_CONTENT_LENGTH
    )
    return metrics_df.withColumns(
        {
            "is_valid": size("missing_fields") == 0,
            "quality_score": rint(60 * completeness + 40 * length_score) / 100,
        }
    )


def with_identifiers(
    articles: DataFrame, digest_length: int = identifiers.DIGEST_LENGTH
) -> DataFrame:
    """Add the IDs, storage path and scraping timestamp derived from ``source``, ``url`` and ``scraped_at``."""
    timestamp_col = "scraping_timestamp"
    return (
        articles.withColumn(timestamp_col, format_timestamp("scraped_at"))
        .withColumn(
            "article_id",
            identifiers.article_id("source", "url", timestamp_col, digest_length),
        )
        .withColumn("lineage_id", identifiers.lineage_id("article_id"))
        .withColumn(
            "raw_storage_path",
            identifiers.raw_storage_path("source", timestamp_col, "article_id"),
        )
    )


def with_word_profile(
    articles: DataFrame, lexicon: Lexicon, tag_text: Column | None = None
) -> DataFrame:
    """Add the fields from ``analysis.build_word_profile``, the only step that processes articles outside the JVM.

    Pass ``tag_text`` for articles extracted from pages. Without it, the text and date are treated as raw and cleaned.
    """
    is_raw = tag_text is None
    profile = analysis.build_word_profile(
        array(*_TEXT_COLUMNS), lit(tag_text).cast("string"), lexicon, is_raw
    )
    date_cols = (
        {"published_text": text.clean_text(col("published_text"))} if is_raw else {}
    )
    profiled_df = with_columns_computed_once(
        articles, _profile=profile, **date_cols
    ).select("*", "_profile.*")
    cleaned_cols = (
        {name: col("parts")[i] for i, name in enumerate(_TEXT_COLUMNS)}
        if is_raw
        else {}
    )
    return profiled_df.withColumns(cleaned_cols).drop("_profile", "parts")


def enrich(
    profiled_df: DataFrame,
    options: EventOptions,
    has_text: Column,
    fetch_failed: Column,
) -> DataFrame:
    """Add the event fields derived from the text and its word profile, and truncate ``content`` for storage.

    Text analysis uses the full content, while quality and reading time use the truncated content. The summary
    is empty where ``has_text`` is false.
    """
    title, subtitle, content = (col("cleaned")[i] for i in range(len(_TEXT_COLUMNS)))
    truncated_df = with_mentions(
        with_analysis_text(_with_scores(profiled_df)), options.lexicon
    ).withColumns(
        {
            "keyword_frequency": map_from_entries("keywords"),
            "topic": analysis.classify_topic(col("lowered"), options.lexicon)["topic"],
            "summary": when(
                has_text, text.summary(first_non_empty(content, subtitle, title))
            ).otherwise(""),
            "content": text.excerpt(content, options.content_limit),
        }
    )
    enriched_df = truncated_df.withColumn(
        "reading_time_minutes", text.reading_minutes(text.word_count("content"))
    )
    return with_quality(enriched_df, fetch_failed).drop(
        "text", "lowered", "cleaned", "keywords"
    )


def build_events(
    enriched_df: DataFrame, options: EventOptions, keep: list[str]
) -> DataFrame:
    """Add IDs and metadata to enriched articles, and return the ``keep`` columns followed by the event structs."""
    flat_events = with_identifiers(enriched_df, options.digest_length).withColumns(
        {
            "source_country": col("country"),
            "source_type": lit(options.source_type),
            "ingestion_mode": lit(options.ingestion_mode),
            "pipeline_version": lit(options.pipeline_version),
            "collector_node": lit(options.collector_node),
            "duplicate_score": lit(0.0),
            "silver_processed": col("is_valid"),
            "gold_aggregated": lit(False),
            "retention_policy": lit(options.retention_policy),
        }
    )
    return flat_events.select(*keep, *event_groups())


def build_archive_events(
    texts: DataFrame, sources: DataFrame, options: EventOptions = EventOptions()
) -> DataFrame:
    """Build one event, keyed by ``text_id``, for each pre-extracted article from a catalogued source."""
    profiled_df = with_word_profile(texts.join(sources, "source"), options.lexicon)
    timestamped_df = profiled_df.withColumn(
        "publication_timestamp", published_stamp("published_text")
    )
    enriched_df = enrich(
        with_fallbacks(timestamped_df, options.lexicon),
        options,
        lit(True),
        is_non_empty("fetch_error"),
    )
    return build_events(enriched_df, options, keep=["text_id"])
