"""Build events for discovered articles from their fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from presslake.functions.text import join_text
from presslake.functions.values import first_non_empty
from presslake.operators.enrichment import (
    EventOptions,
    build_events,
    enrich,
    with_quality,
    with_word_profile,
)
from presslake.operators.extraction import extract_articles, with_fallbacks
from presslake.operators.rows import (
    SALT,
    explode_salts,
    compute_salt,
    salted,
    collect_salts,
)

# Size of the Bloom filter that drops unneeded pages before the shuffle. It has at most one row per 64 bits.
_FILTER_BITS = 1 << 26


def _salt_by_listing(candidates: DataFrame) -> DataFrame:
    """Salt candidates by listing to avoid skew, since one live page may be listed under many titles."""
    return candidates.withColumn(
        SALT, compute_salt("source", "title", "publication_timestamp")
    )


def get_latest_candidate_fetches(
    candidates: DataFrame, successful_fetches: DataFrame
) -> DataFrame:
    """Return the latest successful fetch for each candidate URL. Pass ``successful_fetches`` without page bodies."""
    urls = _salt_by_listing(candidates).groupBy("url").agg(collect_salts())
    latest_cols = [
        max_by(name, "fetch_id").alias(name)
        for name in successful_fetches.columns
        if name not in ("url", "fetch_id")
    ]
    return (
        successful_fetches.groupBy("url")
        .agg(F.max("fetch_id").alias("fetch_id"), *latest_cols)
        .join(urls, "url")
    )


def with_page_bodies(latest_fetches: DataFrame, page_fetches: DataFrame) -> DataFrame:
    """Join page bodies onto the materialized output of ``get_latest_candidate_fetches``.

    A fixed-size, single-hash Bloom filter is broadcast to drop unneeded pages at the scan, before the shuffle.
    """
    bit_index_sql = f"pmod(xxhash64(fetch_id), {_FILTER_BITS})"
    word_index = expr(f"{bit_index_sql} DIV 64")
    bit_mask = expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    bloom_filter = latest_fetches.groupBy(word_index.alias("cell")).agg(
        bit_or(bit_mask).alias("bits")
    )
    might_match = (word_index == col("cell")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    filtered_pages = page_fetches.select("fetch_id", "body", "header_charset").join(
        broadcast(bloom_filter), might_match, "semi"
    )
    # Force a sort-merge join: compression makes pages look small enough to broadcast even when they are far too large.
    return filtered_pages.hint("merge").join(latest_fetches, "fetch_id")


def enrich_candidates(
    candidates: DataFrame, pages: DataFrame, sources: DataFrame, options: EventOptions
) -> DataFrame:
    """Build an enriched article for each candidate. ``pages`` holds their latest fetches, from ``with_page_bodies``.

    The title and date fall back to the listing's values if the page lacks them. A candidate without a page
    becomes an invalid placeholder, so that failures stay visible.
    """
    renames = {"title": "listed_title", "publication_timestamp": "listed_date"}
    listings = _salt_by_listing(candidates).withColumnsRenamed(renames)
    joined_df = listings.join(
        explode_salts(extract_articles(pages)).hint("merge"), ["url", SALT], "left"
    ).drop(SALT)
    coalesced_df = joined_df.join(sources, "source").withColumns(
        {
            "has_page": isnotnull("content"),
            "title": first_non_empty("title", "listed_title"),
            "subtitle": first_non_empty("subtitle"),
            "publication_timestamp": coalesce("publication_timestamp", "listed_date"),
        }
    )
    articles = with_fallbacks(coalesced_df, options.lexicon).withColumn(
        "category", expr("if(has_page, category, '')")
    )
    tag_text = when(
        col("has_page"), join_text("title", "subtitle", array_join("paragraphs", " "))
    ).otherwise("")
    return enrich(
        with_word_profile(articles, options.lexicon, tag_text),
        options,
        col("has_page"),
        ~col("has_page"),
    )


def enrich_recurring_candidates(
    candidates: DataFrame, pages: DataFrame, sources: DataFrame, options: EventOptions
) -> DataFrame:
    """Deduplicate listings across polls, run ``enrich_candidates`` on them, and join the results back to each poll.

    ``candidates`` is read twice, so it should be materialized first.
    """
    listing_cols = ["url", "source", "title", "publication_timestamp"]
    salted_df = salted(
        candidates.select(
            struct(*listing_cols).alias("listing"), "polled_at", "position"
        ),
        "polled_at",
    )
    listings = (
        salted_df.groupBy("listing").agg(collect_salts()).select("*", "listing.*")
    )
    return explode_salts(enrich_candidates(listings, pages, sources, options)).join(
        salted_df, ["listing", SALT]
    )


def build_poll_events(articles: DataFrame, options: EventOptions) -> DataFrame:
    """Build an event per enriched candidate, keyed by source, poll and position. The scrape time is the poll time."""
    scraped_df = articles.withColumn("scraped_at", col("polled_at"))
    return build_events(scraped_df, options, keep=["source", "polled_at", "position"])


def build_failed_fetch_records(
    candidates: DataFrame, page_fetches: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build a placeholder record for each candidate whose fetch failed or was never attempted. No pages are parsed."""
    failed_df = candidates.join(
        page_fetches.filter("body IS NOT NULL").select("url").distinct(), "url", "anti"
    )
    placeholders = failed_df.join(sources, "source").withColumns(
        {
            "author": first_non_empty("default_author", "source"),
            "content": lit(""),
            "reading_time_minutes": lit(0),
        }
    )
    return with_quality(placeholders, fetch_failed=lit(True))
