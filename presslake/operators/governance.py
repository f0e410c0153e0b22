"""Audits of the lake: what was lost, repeated, expired or incomplete."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_extract,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from presslake.functions import identifiers
from presslake.functions.dates import parse_stamp
from presslake.functions.values import UNKNOWN
from presslake.operators.checks import LANGUAGES, SENTIMENTS
from presslake.operators.events import decode_lines, decode_messages, with_event_fields
from presslake.operators.rows import (
    with_columns_computed_once,
    first_per_key,
    with_group_aggregates,
)
from presslake.operators.silver import (
    BRONZE_ORDER,
    SILVER_ORDER,
    flatten_and_validate_lines,
)
from presslake.schemas import EVENT_SCHEMA, EVENT_FIELDS
from presslake.session import checkpoint_reliably

_RETENTION_POLICY_PATTERN = r"\A([0-9]{1,5})_days\z"
# Checks whose failure alone only earns an article a warning.
_MINOR_CHECKS = "'date', 'language'"
# The JSON types of declared types, and by the first four letters of their name those of variants. Others are numbers.
_DECLARED_TYPES = {
    StructType: "object",
    MapType: "object",
    ArrayType: "array",
    StringType: "string",
    BooleanType: "boolean",
}
_VARIANT_TYPES = "map('OBJE', 'object', 'ARRA', 'array', 'STRI', 'string', 'BOOL', 'boolean', 'VOID', 'null')"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Each bronze line's place, ``article_id`` and ``rejection``, judged on its own."""
    return flatten_and_validate_lines(lines, fields=[]).select(
        *BRONZE_ORDER, "article_id", "rejection"
    )


def classify_line_outcomes(verdicts: DataFrame) -> DataFrame:
    """Each line's ``outcome``: its rejection, else ``kept`` for an article's first line, else ``duplicate``.

    The first lines are joined back by place, which is unique, rather than by id, which may be hot.
    """
    firsts = first_per_key(
        verdicts.filter("rejection IS NULL"), ["article_id"], BRONZE_ORDER
    )
    marked = verdicts.join(
        firsts.selectExpr(*BRONZE_ORDER, "'kept' AS kept"), list(BRONZE_ORDER), "left"
    )
    return marked.selectExpr(
        *BRONZE_ORDER, "coalesce(rejection, kept, 'duplicate') AS outcome"
    )


def with_expiry(lines: DataFrame, sweep_time: datetime) -> DataFrame:
    """Add ``is_expired``. Only an event with a readable policy and scraping time can expire."""
    events = with_event_fields(
        decode_lines(lines), "retention_policy", "scraping_timestamp"
    )
    days = regexp_extract("retention_policy", _RETENTION_POLICY_PATTERN, 1).try_cast(
        "bigint"
    )
    expires_at = timestamp_seconds(
        unix_seconds(parse_stamp("scraping_timestamp")) + days * 86_400
    )
    judged = with_columns_computed_once(
        events, is_expired=coalesce(expires_at < lit(sweep_time), lit(False))
    )
    return judged.select(*lines.columns, "is_expired")


def reconcile_layers(
    messages: DataFrame, lines: DataFrame, silver: DataFrame
) -> DataFrame:
    """How often each article occurs on the topic, in bronze and in silver, and how far it got."""
    delivered = with_event_fields(decode_messages(messages), "article_id")
    sightings = (
        delivered.select("partition_no", "offset_no", "article_id")
        .distinct()
        .selectExpr("article_id", "'topic' AS layer")
        .union(
            with_event_fields(decode_lines(lines), "article_id").selectExpr(
                "article_id", "'bronze'"
            )
        )
        .union(silver.selectExpr("article_id", "'silver'"))
        .filter("article_id <> ''")
    )
    counts = sightings.groupBy("article_id").agg(
        expr("count_if(layer = 'topic') AS message_count"),
        expr("count_if(layer = 'bronze') AS bronze_count"),
        expr("count_if(layer = 'silver') AS silver_count"),
    )
    furthest = "CASE WHEN silver_count > 0 THEN 'silver' WHEN bronze_count > 0 THEN 'bronze' ELSE 'topic' END"
    return counts.withColumn("furthest_layer", expr(furthest))


def find_id_collisions(silver: DataFrame) -> DataFrame:
    """The URLs that deduplication loses because an earlier, different URL has the same short id."""
    per_url = checkpoint_reliably(
        silver.filter("article_id <> '' AND url <> ''")
        .groupBy("article_id", "url")
        .agg(
            F.min(struct(*SILVER_ORDER, "title")).alias("first"),
            count("*").alias("row_count"),
        )
    )
    judged = with_group_aggregates(
        per_url, ["article_id"], spread_by="url", kept_url=min_by("url", "first")
    )
    return judged.filter("url <> kept_url").selectExpr(
        "article_id",
        "url AS lost_url",
        "kept_url",
        "first.title AS lost_title",
        "row_count",
    )


def build_quality_scorecard(articles: DataFrame) -> DataFrame:
    """Completeness per source and ingestion mode, with subtotals per source and a grand total."""
    totals = (
        articles.fillna(UNKNOWN, ["source", "ingestion_mode"])
        .rollup("source", "ingestion_mode")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'mode' WHEN 1 THEN 'source' ELSE 'total' END AS level"
            ),
            expr("count(*) AS article_count"),
            expr("count_if(is_valid) AS valid_count"),
            expr(
                "count_if(array_contains(missing_fields, 'fetch_error')) AS fetch_error_count"
            ),
            expr(
                "count_if(array_contains(missing_fields, 'publication_timestamp')) AS no_date_count"
            ),
            expr(
                "count_if(array_contains(missing_fields, 'content')) AS no_content_count"
            ),
            expr("avg(quality_score) AS mean_quality"),
            expr("avg(content_length) AS mean_content_length"),
        )
    )
    return totals.fillna("all", ["source", "ingestion_mode"]).selectExpr(
        "level", "* EXCEPT (level)"
    )


def _has_consistent_identifiers() -> Column:
    stamp = col("scraping_timestamp")
    identifier = col("article_id")
    return (
        isnotnull(parse_stamp(stamp))
        & expr("source IS NOT NULL AND url IS NOT NULL")
        & (identifier == identifiers.article_id("source", "url", stamp))
        & (col("lineage_id") == identifiers.lineage_id(identifier))
        & (
            col("raw_storage_path")
            == identifiers.raw_storage_path("source", stamp, identifier)
        )
    )


def article_verdicts(articles: DataFrame) -> DataFrame:
    """Add the names of each article's ``failed_checks``, and its ``status``. A check of a null value fails."""
    required = ("source", "title", "url", "content", "publication_timestamp")
    checks = {
        "complete": expr(" AND ".join(f"{name} <> ''" for name in required)),
        "date": isnull("publication_timestamp")
        | isnotnull(parse_stamp("publication_timestamp")),
        "language": expr(f"language IS NULL OR language IN ({LANGUAGES})"),
        "lineage": _has_consistent_identifiers(),
        "scores": expr(
            "sentiment_score BETWEEN -1 AND 1 AND quality_score BETWEEN 0 AND 1"
        ),
        "sentiment": expr(f"sentiment IN ({SENTIMENTS})"),
        "url": expr("startswith(url, 'http://') OR startswith(url, 'https://')"),
    }
    failures = (
        when(passes, None).otherwise(name) for name, passes in sorted(checks.items())
    )
    status = f"""CASE WHEN size(failed_checks) = 0 THEN 'passed'
                      WHEN forall(failed_checks, name -> name IN ({_MINOR_CHECKS})) THEN 'warning' ELSE 'failed' END"""
    checked = articles.withColumn("failed_checks", array_compact(array(*failures)))
    return checked.withColumn("status", expr(status))


def _declared_type(kind: DataType) -> str:
    return _DECLARED_TYPES.get(type(kind), "number")


def _explode_variant_fields(
    rows: DataFrame, keep: list[str], declared: str, itself: str = "array()"
) -> DataFrame:
    """The ``name`` and ``value`` of each member of the variant ``value``; a missing ``declared`` one has no value."""
    members = expr("nvl(try_variant_get(value, '$', 'map<string, variant>'), map())")
    present = "transform(map_entries(members), m -> struct(m.key AS name, nvl(m.value, parse_json('null')) AS value))"
    missing = f"transform(array_except({declared}, map_keys(members)), n -> struct(n AS name, NULL AS value))"
    return with_columns_computed_once(rows, members=members).selectExpr(
        *keep, f"inline(concat({itself}, {present}, {missing}))"
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """How many events have each group (depth 1) and field (depth 2) with each JSON type, and in which objects.

    ``status`` says what silver makes of it: an ``unknown`` or ``wrong_type`` value is lost without a word.
    """
    events = (
        decode_lines(lines)
        .filter("flaw IS NULL")
        .selectExpr("object_name", "event AS value")
    )
    groups = _explode_variant_fields(
        events, ["object_name"], f"array{tuple(EVENT_SCHEMA.names)}"
    ).withColumnRenamed("name", "group_name")
    field_lists = ", ".join(
        f"'{group.name}', array{tuple(group.dataType.names)}" for group in EVENT_SCHEMA
    )
    declared_fields = f"nvl(try_element_at(map({field_lists}), group_name), array())"
    members = _explode_variant_fields(
        groups,
        ["object_name", "group_name"],
        declared_fields,
        "array(struct(NULL AS name, value))",
    )
    json_type = f"nvl(try_element_at({_VARIANT_TYPES}, left(schema_of_variant(value), 4)), 'number')"
    key = {
        "depth": "if(name IS NULL, 1, 2)",
        "group_name": "group_name",
        "field_name": "nvl(name, '')",
        "json_type": f"if(value IS NULL, 'missing', {json_type})",
    }
    totals = {
        "event_count": "sum(count)",
        "first_object": "min(object_name)",
        "last_object": "max(object_name)",
    }
    # Counting per object first keeps strings out of the aggregate that sees every field, which would need a sort.
    per_object = members.groupBy(
        *(expr(value).alias(name) for name, value in key.items()), "object_name"
    ).count()
    profile = per_object.groupBy(*key).agg(
        *(expr(value).alias(name) for name, value in totals.items())
    )

    declared = [f"array('1', '{group}', ''), 'object'" for group in EVENT_SCHEMA.names]
    declared += [
        f"array('2', '{at}', '{name}'), '{_declared_type(kind)}'"
        for name, (at, kind) in EVENT_FIELDS.items()
    ]
    expected = f"try_element_at(map({', '.join(declared)}), array(string(depth), group_name, field_name))"
    status = """CASE WHEN expected IS NULL THEN 'unknown' WHEN json_type IN ('missing', 'null') THEN 'absent'
                     WHEN json_type = expected THEN 'ok' ELSE 'wrong_type' END AS status"""
    return profile.withColumn("expected", expr(expected)).selectExpr(
        *key, status, *totals
    )
