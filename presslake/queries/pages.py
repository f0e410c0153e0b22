"""Queries over fetched article pages. Each returns one row per page with a non-null body."""

from pyspark.sql import DataFrame, SparkSession

from presslake.functions.json_ld import NEWS_NODE
from presslake.operators.extraction import (
    decode_pages,
    extract_articles,
    parse_pages,
    with_fallbacks,
)
from presslake.sources.inputs import read_catalogue, read_repartitioned


def _read_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "page_fetches").filter(
        "body IS NOT NULL"
    )


def page_charset_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's decoded text and the charset used to decode it."""
    return decode_pages(_read_fetched_pages(spark, data_dir)).select(
        "fetch_id", "charset", "used_fallback", "page_text"
    )


def page_html_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's headings, paragraphs, meta tags and JSON-LD blocks."""
    parsed_pages = parse_pages(_read_fetched_pages(spark, data_dir))
    return parsed_pages.select(
        "fetch_id", "title", "h1", "h2", "paragraphs", "meta", "json_ld_blocks"
    )


def page_json_ld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article metadata from each page's JSON-LD, filling missing fields with empty strings."""
    nodes = parse_pages(_read_fetched_pages(spark, data_dir)).selectExpr(
        "fetch_id", "node IS NOT NULL AS has_node", "node.*"
    )
    return nodes.fillna("", NEWS_NODE.names)


def page_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title, subtitle, author, date and category, applying fallbacks in order of reliability."""
    articles = extract_articles(_read_fetched_pages(spark, data_dir)).join(
        read_catalogue(spark, data_dir), "source", "left"
    )
    return with_fallbacks(articles).select(
        "fetch_id", "title", "subtitle", "author", "publication_timestamp", "category"
    )


def page_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its extraction source, dropping short and duplicate paragraphs."""
    return extract_articles(_read_fetched_pages(spark, data_dir)).select(
        "fetch_id", "paragraph_count", "content", "content_from"
    )
