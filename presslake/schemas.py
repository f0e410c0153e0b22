"""Explicit schemas for events, silver rows and gold snapshots. Schemas are never inferred from JSON."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, then append ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = record(
    metadata=record(
        article_id=STRING,
        source=STRING,
        source_country=STRING,
        source_type=STRING,
        scraping_timestamp=STRING,
        ingestion_mode=STRING,
        pipeline_version=STRING,
        collector_node=STRING,
    ),
    article=record(
        title=STRING,
        subtitle=STRING,
        author=STRING,
        publication_timestamp=STRING,
        category=STRING,
        tags=STRING_ARRAY,
        language=STRING,
        url=STRING,
        content=STRING,
        summary=STRING,
        reading_time_minutes=INT,
    ),
    entities=record(
        countries_mentioned=STRING_ARRAY,
        companies_mentioned=STRING_ARRAY,
        currencies_mentioned=STRING_ARRAY,
        people_mentioned=STRING_ARRAY,
    ),
    analytics=record(
        sentiment=STRING,
        sentiment_score=DOUBLE,
        topic=STRING,
        keyword_frequency=MapType(STRING, INT),
        importance_score=DOUBLE,
    ),
    quality=record(
        is_valid=BOOLEAN,
        missing_fields=STRING_ARRAY,
        content_length=INT,
        duplicate_score=DOUBLE,
        quality_score=DOUBLE,
    ),
    governance=record(
        raw_storage_path=STRING,
        silver_processed=BOOLEAN,
        gold_aggregated=BOOLEAN,
        lineage_id=STRING,
        retention_policy=STRING,
    ),
)

# Field names are unique across the six groups, so a field's group and type can be looked up by name.
EVENT_FIELDS = {
    field.name: (group.name, field.dataType)
    for group in EVENT_SCHEMA
    for field in group.dataType
}

_BRONZE_ONLY_FIELDS = {
    "collector_node",
    "duplicate_score",
    "silver_processed",
    "gold_aggregated",
    "retention_policy",
}
SILVER_EVENT_FIELDS = [name for name in EVENT_FIELDS if name not in _BRONZE_ONLY_FIELDS]
FLAT_EVENT_SCHEMA = record(
    **{name: EVENT_FIELDS[name][1] for name in SILVER_EVENT_FIELDS}
)
SILVER_SCHEMA = record(
    FLAT_EVENT_SCHEMA, bronze_object=STRING, silver_processed_at=STRING
)

# Rows with their source object and line number, which determine the earliest version of an article.
SILVER_ROW_SCHEMA = record(SILVER_SCHEMA, silver_object=STRING, line_no=LONG)
BRONZE_LINE_SCHEMA = record(object_name=STRING, line_no=LONG, line=STRING)

MESSAGE_SCHEMA = record(
    offset_no=LONG,
    partition_no=INT,
    topic=STRING,
    sent_at=TIMESTAMP,
    message_key=STRING,
    message_value=BINARY,
)

# Map each count section of a gold snapshot to its metric name.
BREAKDOWN_SECTIONS = {
    "articles_by_source": "source",
    "articles_by_topic": "topic",
    "articles_by_sentiment": "sentiment",
    "articles_by_language": "language",
    "articles_by_source_country": "source_country",
}
LEADERBOARD_SECTIONS = {
    "top_tags": "tag",
    "top_companies": "company",
    "top_currencies": "currency",
    "top_countries_mentioned": "country_mentioned",
}
COUNT_SECTIONS = BREAKDOWN_SECTIONS | LEADERBOARD_SECTIONS

COUNT_LIST_TYPE = ArrayType(record(value=STRING, count=LONG))
LATEST_ARTICLE_SCHEMA = record(
    article_id=STRING,
    source=STRING,
    title=STRING,
    url=STRING,
    publication_timestamp=STRING,
    sentiment=STRING,
    topic=STRING,
    quality_score=DOUBLE,
)
GOLD_SCHEMA = record(
    generated_at=STRING,
    engine=STRING,
    record_count=LONG,
    average_quality_score=DOUBLE,
    **dict.fromkeys(BREAKDOWN_SECTIONS, COUNT_LIST_TYPE),
    average_sentiment_by_source=ArrayType(
        record(source=STRING, average_sentiment_score=DOUBLE, article_count=LONG)
    ),
    **dict.fromkeys(LEADERBOARD_SECTIONS, COUNT_LIST_TYPE),
    latest_articles=ArrayType(LATEST_ARTICLE_SCHEMA),
)
GOLD_DELIVERY_SCHEMA = record(
    record(delivery_id=LONG, delivered_at=TIMESTAMP), GOLD_SCHEMA
)

SCORE_TYPE = DecimalType(8, 4)
VIOLATION_SCHEMA = record(
    delivery_id=LONG, table_name=STRING, rule=STRING, violation_count=LONG
)
JOURNAL_ENTRY_SCHEMA = record(
    delivery_id=LONG,
    generated_at=TIMESTAMP,
    action=STRING,
    replaced_delivery_id=LONG,
    rows_deleted=LONG,
    rows_inserted=LONG,
)
WAREHOUSE_SCHEMAS = {
    "dw_gold_runs": record(
        run_id=LONG,
        generated_at=TIMESTAMP,
        delivery_id=LONG,
        engine=STRING,
        record_count=LONG,
        average_quality_score=SCORE_TYPE,
        loaded_at=TIMESTAMP,
        content_digest=STRING,
    ),
    "dw_metric_counts": record(
        run_id=LONG, metric_name=STRING, value=STRING, article_count=LONG
    ),
    "dw_source_sentiment": record(
        run_id=LONG,
        source=STRING,
        average_sentiment_score=SCORE_TYPE,
        article_count=LONG,
    ),
    "dw_latest_articles": record(
        run_id=LONG,
        article_id=STRING,
        source=STRING,
        title=STRING,
        url=STRING,
        publication_timestamp=TIMESTAMP,
        sentiment=STRING,
        topic=STRING,
        quality_score=SCORE_TYPE,
    ),
    "dw_data_quality_checks": record(
        run_id=LONG,
        check_name=STRING,
        dimension=STRING,
        position=INT,
        status=STRING,
        severity=STRING,
        observed_value=STRING,
        expected_value=STRING,
        details=STRING,
        checked_at=TIMESTAMP,
    ),
}
