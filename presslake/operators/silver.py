"""Flatten raw events into silver articles. Deduplication keeps the first version of each article."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    expr,
    md5,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, MapType

from presslake.operators.events import decode_lines, with_event_fields
from presslake.operators.rows import first_per_key
from presslake.schemas import EVENT_FIELDS, SILVER_EVENT_FIELDS, SILVER_ROW_SCHEMA

BRONZE_ORDER = ("object_name", "line_no")
SILVER_ORDER = ("silver_object", "line_no")
KEY_FIELDS = ("article_id", "url", "title")
HAS_KEYS = " AND ".join(f"{name} <> ''" for name in KEY_FIELDS)


def flatten(
    decoded: DataFrame, fields: Sequence[str] = tuple(SILVER_EVENT_FIELDS)
) -> DataFrame:
    """Extract the silver columns from each decoded event, replacing null arrays and maps with empty ones."""
    empty_by_type = {ArrayType: array(), MapType: create_map()}
    field_types = {name: type(EVENT_FIELDS[name][1]) for name in fields}
    defaults = {
        name: coalesce(name, empty_by_type[field_type])
        for name, field_type in field_types.items()
        if field_type in empty_by_type
    }
    return with_event_fields(decoded, *fields).withColumns(defaults)


def flatten_and_validate_lines(
    lines: DataFrame,
    include_invalid: bool = False,
    fields: Sequence[str] = tuple(SILVER_EVENT_FIELDS),
) -> DataFrame:
    """Flatten bronze lines and add ``rejection``: the reason a line is excluded from silver, or null if accepted."""
    flattened = flatten(decode_lines(lines), [*fields, *KEY_FIELDS, "is_valid"])
    rejection_sql = f"""CASE WHEN flaw IS NOT NULL THEN flaw
                         WHEN is_valid IS NOT TRUE AND NOT {include_invalid} THEN 'invalid'
                         WHEN ({HAS_KEYS}) IS NOT TRUE THEN 'missing_key' END"""
    return flattened.withColumn("rejection", expr(rejection_sql)).drop(
        "json_text", "event", "flaw"
    )


def deduplicate_articles(silver: DataFrame) -> DataFrame:
    """Deduplicate rows across silver runs, keeping the earliest row for each non-empty ``article_id``."""
    return first_per_key(
        silver.filter("article_id <> ''"), ["article_id"], SILVER_ORDER
    )


def compacted(silver: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_articles``, adding ``version_count`` and whether title or content ``changed``.

    Versions are compared by hash, so only the earliest version's text is shuffled.
    """
    non_key_columns = [name for name in SILVER_ROW_SCHEMA.names if name != "article_id"]
    versions = silver.filter("article_id <> ''").select(
        "article_id",
        struct(*non_key_columns).alias("row"),
        struct(*SILVER_ORDER).alias("place"),
        md5(to_json(array("title", "content"))).alias("digest"),
    )
    deduplicated = versions.groupBy("article_id").agg(
        expr("min_by(row, place) AS oldest"),
        expr("count(*) AS version_count"),
        expr("min(digest) <> max(digest) AS changed"),
    )
    return deduplicated.select("article_id", "oldest.*", "version_count", "changed")
