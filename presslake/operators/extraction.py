"""Extract article fields from fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    nullif,
    transform,
    try_element_at,
    when,
)

from presslake.functions.analysis import classify_topic
from presslake.functions.charsets import decode_page
from presslake.functions.dates import format_timestamp, parse_published
from presslake.functions.markup import extract_page_parts
from presslake.functions.text import join_text
from presslake.functions.values import (
    distinct_ignoring_case,
    first_non_empty,
    is_non_empty,
)
from presslake.lexicon import FINANCE, Lexicon
from presslake.operators.rows import with_columns_computed_once

# Paragraphs up to this length are treated as boilerplate (captions, share buttons, etc.).
SHORT_PARAGRAPH_LENGTH = 40


def _replace_body_with_fields(pages: DataFrame, parsed_struct: Column) -> DataFrame:
    return (
        with_columns_computed_once(pages, _reading=parsed_struct)
        .select("*", "_reading.*")
        .drop("_reading", "body", "header_charset")
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the decoded ``page_text`` and the charset used to decode it."""
    return _replace_body_with_fields(
        pages, decode_page(col("body"), col("header_charset"))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with its headings, paragraphs, meta tags and structured data (all null if it is missing)."""
    return _replace_body_with_fields(
        pages, extract_page_parts(col("body"), col("header_charset"))
    )


def _get_meta_tag(name: str) -> Column:
    return try_element_at("meta", lit(name))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract article fields from each page, preferring structured data, then meta tags, then headings.

    Missing text fields default to ''. The content is built from the page's deduplicated long paragraphs.
    """
    dates = transform(
        array("node.date_published", _get_meta_tag("article:published_time")),
        parse_published,
    )
    long_paragraphs = F.filter(
        "paragraphs", lambda paragraph: length(paragraph) > SHORT_PARAGRAPH_LENGTH
    )
    articles = parse_pages(pages).withColumns(
        {
            "title": first_non_empty(
                "recleaned_node.headline", _get_meta_tag("og:title"), "h1"
            ),
            "subtitle": first_non_empty(
                "recleaned_node.description", _get_meta_tag("og:description"), "h2"
            ),
            "author": first_non_empty("node.author", _get_meta_tag("author")),
            "publication_timestamp": format_timestamp(get(array_compact(dates), 0)),
            "category": first_non_empty(
                "recleaned_node.article_section", _get_meta_tag("article:section")
            ),
            "_kept": distinct_ignoring_case(long_paragraphs),
        }
    )
    content_candidates = {
        "paragraphs": array_join("_kept", "\n\n"),
        "description": _get_meta_tag("og:description"),
        "subtitle": col("subtitle"),
    }
    content_origins = [
        when(is_non_empty(text), origin) for origin, text in content_candidates.items()
    ]
    return articles.withColumns(
        {
            "paragraph_count": array_size("_kept"),
            "content": first_non_empty(*content_candidates.values()),
            "content_from": coalesce(*content_origins, lit("none")),
        }
    ).drop("_kept")


def with_fallbacks(articles: DataFrame, lexicon: Lexicon = FINANCE) -> DataFrame:
    """Fill a missing author from ``default_author`` or ``source``, and a missing category from the headline's topic."""
    headline_topic = classify_topic(lower(join_text("title", "subtitle")), lexicon)[
        "topic"
    ]
    return articles.withColumns(
        {
            "author": first_non_empty("author", "default_author", "source"),
            "category": coalesce(nullif("category", lit("")), headline_topic),
        }
    )
