"""Decode raw events from topic messages and bronze lines, and encode events as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    contains,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from presslake.functions.json_values import (
    parse_strict,
    extract_event_fields,
    is_json_object,
    cast_variant,
    parse_error_reason_sql,
)
from presslake.functions.text import WHITESPACE_CHARS
from presslake.operators.rows import with_columns_computed_once
from presslake.schemas import EVENT_SCHEMA, EVENT_FIELDS
from presslake.session import allow_duplicate_json_keys

# Objects with any other suffix are incomplete uploads.
IS_FINISHED_OBJECT = "endswith(object_name, '.jsonl')"


def with_parsed_event(df: DataFrame, json_text: Column) -> DataFrame:
    """Add ``json_text`` and parse it into the variant column ``event``, which is null for invalid JSON."""
    allow_duplicate_json_keys(df.sparkSession)
    return with_columns_computed_once(
        df.withColumn("json_text", json_text), event=parse_strict("json_text")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``json_text`` and ``event``, or the ``reason`` why it can't be decoded."""
    decoded_df = with_parsed_event(
        messages, expr("try_validate_utf8(CAST(message_value AS STRING))")
    )
    reason_sql = f"""CASE WHEN message_value IS NULL THEN 'no_value'
                     WHEN json_text IS NULL THEN 'bad_utf8'
                     WHEN event IS NULL THEN {parse_error_reason_sql("json_text")}
                     WHEN is_variant_null(event) THEN 'json_null' END"""
    return decoded_df.withColumn("reason", expr(reason_sql))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add each bronze line's ``json_text`` and ``event``, plus a rejection reason (``flaw``) if it has no event."""
    # Trimming a character set scans the whole line, so skip it for the vast majority that are already trimmed.
    is_trimmed = expr("startswith(line, '{') AND endswith(line, '}')")
    trimmed_line = when(is_trimmed, col("line")).otherwise(
        btrim("line", lit(WHITESPACE_CHARS))
    )
    decoded_df = with_parsed_event(lines, when(expr(IS_FINISHED_OBJECT), trimmed_line))
    rejection_reason = (
        when(isnull("json_text"), "ignored")
        .when(expr("json_text = ''"), "blank")
        .when(isnull("event"), expr(parse_error_reason_sql("json_text")))
        .when(~is_json_object("json_text"), "not_object")
    )
    return decoded_df.withColumn("flaw", rejection_reason)


def with_event_fields(decoded_df: DataFrame, *field_names: str) -> DataFrame:
    """Extract the named event fields as columns. A field is null if it is missing or has the wrong JSON type."""
    fields = {name: EVENT_FIELDS[name] for name in field_names}
    columns = {
        name: cast_variant(col(f"_split.{group}.{name}"), dtype)
        for name, (group, dtype) in fields.items()
    }
    return (
        with_columns_computed_once(
            decoded_df, _split=extract_event_fields("event", field_names)
        )
        .withColumns(columns)
        .drop("_split")
    )


def event_groups() -> list[Column]:
    """Build the six event structs from flat columns named after their fields."""
    return [
        expr(f"struct({', '.join(group.dataType.names)}) AS {group.name}")
        for group in EVENT_SCHEMA
    ]


def parse_typed_events(lines: DataFrame) -> DataFrame:
    """Parse each bronze line that is a JSON object into the six typed event structs."""
    return with_event_fields(
        decode_lines(lines).filter("flaw IS NULL"), *EVENT_FIELDS
    ).select(event_groups())


def event_json() -> Column:
    """Serialize the six event structs as one line of JSON, including null fields."""
    return to_json(struct(*EVENT_SCHEMA.names), {"ignoreNullFields": "false"})


def events_to_messages(events: DataFrame) -> DataFrame:
    """Replace the event structs with ``message_key`` (the article ID) and ``message_value`` (UTF-8 JSON)."""
    message_cols = {
        "message_key": col("metadata.article_id"),
        "message_value": event_json().cast("binary"),
    }
    return events.withColumns(message_cols).drop(*EVENT_SCHEMA.names)


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert bronze lines to messages, decoding Unicode escapes. Lines without an article ID get a null key."""
    return with_event_fields(decode_lines(lines), "article_id").select(
        "object_name",
        "line_no",
        expr("nullif(article_id, '') AS message_key"),
        when(contains("json_text", lit("\\u")), to_json("event"))
        .otherwise(col("json_text"))
        .cast("binary")
        .alias("message_value"),
    )


def compute_control_totals(events: DataFrame, *group_cols: str) -> DataFrame:
    """Compute control totals per source for reconciling two copies of the same events."""
    return events.groupBy(
        *group_cols, expr("coalesce(metadata.source, 'unknown') AS source")
    ).agg(
        expr("count(*) AS event_count"),
        expr("count_if(quality.is_valid) AS valid_count"),
        expr("coalesce(sum(length(article.content)), 0) AS content_chars"),
        expr("coalesce(sum(array_size(article.tags)), 0) AS tag_count"),
        expr(
            "coalesce(sum(aggregate(map_values(analytics.keyword_frequency), 0L,"
            " (total, n) -> total + coalesce(n, 0))), 0) AS keyword_total"
        ),
    )
