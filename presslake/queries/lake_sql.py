"""DuckDB SQL for the data lake's layer jobs and audits. Run timestamp columns are excluded."""

from presslake.queries.common_sql import (
    ARTICLES,
    LINES_CTE,
    MESSAGES_CTE,
    RANKED_METRICS_CTE,
    to_decimal_sql,
    json_string_array_sql,
    json_value_sql,
    parse_utc_timestamp_sql,
)
from presslake.schemas import COUNT_SECTIONS, EVENT_SCHEMA, EVENT_FIELDS

_KEYWORDS_SQL = "json_extract(event, '$.analytics.keyword_frequency')"

_FLAT_EVENTS_CTE = f"""{LINES_CTE},
flat_events AS (
    SELECT {json_value_sql(".metadata.article_id")} AS article_id,
           {json_value_sql(".metadata.source")} AS source,
           {json_value_sql(".metadata.source_country")} AS source_country,
           {json_value_sql(".metadata.source_type")} AS source_type,
           {json_value_sql(".metadata.scraping_timestamp")} AS scraping_timestamp,
           {json_value_sql(".metadata.ingestion_mode")} AS ingestion_mode,
           {json_value_sql(".metadata.pipeline_version")} AS pipeline_version,
           {json_value_sql(".article.title")} AS title,
           {json_value_sql(".article.subtitle")} AS subtitle,
           {json_value_sql(".article.author")} AS author,
           {json_value_sql(".article.publication_timestamp")} AS publication_timestamp,
           {json_value_sql(".article.category")} AS category,
           {json_string_array_sql(".article.tags")} AS tags,
           {json_value_sql(".article.language")} AS language,
           {json_value_sql(".article.url")} AS url,
           {json_value_sql(".article.content")} AS content,
           {json_value_sql(".article.summary")} AS summary,
           {json_value_sql(".article.reading_time_minutes", "INTEGER")} AS reading_time_minutes,
           {json_string_array_sql(".entities.countries_mentioned")} AS countries_mentioned,
           {json_string_array_sql(".entities.companies_mentioned")} AS companies_mentioned,
           {json_string_array_sql(".entities.currencies_mentioned")} AS currencies_mentioned,
           {json_string_array_sql(".entities.people_mentioned")} AS people_mentioned,
           {json_value_sql(".analytics.sentiment")} AS sentiment,
           {json_value_sql(".analytics.sentiment_score", "DOUBLE")} AS sentiment_score,
           {json_value_sql(".analytics.topic")} AS topic,
           CASE WHEN json_type({_KEYWORDS_SQL}) = 'OBJECT'
                THEN map(json_keys({_KEYWORDS_SQL}),
                         [{json_value_sql("", "INTEGER", "n")} FOR n IN json_extract({_KEYWORDS_SQL}, '$.*')])
                ELSE map() END AS keyword_frequency,
           {json_value_sql(".analytics.importance_score", "DOUBLE")} AS importance_score,
           {json_value_sql(".quality.is_valid", "BOOLEAN")} AS is_valid,
           {json_string_array_sql(".quality.missing_fields")} AS missing_fields,
           {json_value_sql(".quality.content_length", "INTEGER")} AS content_length,
           {json_value_sql(".quality.quality_score", "DOUBLE")} AS quality_score,
           {json_value_sql(".governance.raw_storage_path")} AS raw_storage_path,
           {json_value_sql(".governance.lineage_id")} AS lineage_id,
           object_name AS bronze_object,
           line_no
    FROM lines WHERE json_type(event) = 'OBJECT'
)"""

_HAS_KEYS = "article_id <> '' AND url <> '' AND title <> ''"
_IS_FIRST_LINE = (
    "row_number() OVER (PARTITION BY article_id ORDER BY bronze_object, line_no) = 1"
)

BRONZE_TO_SILVER = f"""
WITH {_FLAT_EVENTS_CTE}
SELECT * EXCLUDE (line_no) FROM flat_events WHERE is_valid AND {_HAS_KEYS} QUALIFY {_IS_FIRST_LINE}
"""

SILVER_INCREMENTAL_MERGE = f"""
WITH {ARTICLES}, {_FLAT_EVENTS_CTE},
arrivals AS (SELECT * FROM flat_events WHERE {_HAS_KEYS} QUALIFY {_IS_FIRST_LINE})
SELECT article_id, origin, source, url, title, publication_timestamp, sentiment, sentiment_score, is_valid,
       bronze_object
FROM (SELECT *, 'existing' AS origin FROM articles
      UNION ALL BY NAME
      SELECT *, 'added' AS origin FROM arrivals ANTI JOIN articles USING (article_id))
"""

SILVER_COMPACTION = f"""
WITH {ARTICLES}
SELECT article_id, kept.silver_object, kept.line_no, kept.source, kept.url, kept.title, kept.sentiment,
       kept.quality_score, count(*) AS version_count,
       bool_or(other.title IS DISTINCT FROM kept.title OR other.content IS DISTINCT FROM kept.content) AS changed
FROM articles AS kept JOIN silver_articles AS other USING (article_id)
GROUP BY ALL
"""

_COUNT_LISTS_SQL = ",".join(
    f"""
       (SELECT coalesce(list(struct_pack(value, count := article_count) ORDER BY rank), [])
        FROM ranked_metrics WHERE metric_name = '{metric}' AND rank <= 10) AS {section}"""
    for section, metric in COUNT_SECTIONS.items()
)


def _scaled_mean_sql(column: str) -> str:
    return f"CAST(sum({to_decimal_sql(column)}) * 10000 AS VARCHAR)::DOUBLE / count({column})"


SILVER_TO_GOLD = f"""
WITH {ARTICLES}, {RANKED_METRICS_CTE},
tones AS (
    SELECT source, round({_scaled_mean_sql("sentiment_score")}) / 10000 AS average_sentiment_score,
           count(*) AS article_count
    FROM articles GROUP BY source
)
SELECT 'spark' AS engine, count(*) AS record_count,
       coalesce(round_even({_scaled_mean_sql("quality_score")}, 0) / 10000, 0) AS average_quality_score,
       {_COUNT_LISTS_SQL},
       (SELECT coalesce(list(tones ORDER BY source NULLS FIRST), []) FROM tones) AS average_sentiment_by_source,
       coalesce(list(struct_pack(article_id, source, title, url, publication_timestamp, sentiment, topic, quality_score)
                     ORDER BY coalesce(publication_timestamp, scraping_timestamp) DESC NULLS LAST, article_id)[:10],
                []) AS latest_articles
FROM articles
"""

GOLD_METRIC_COUNTS = (
    f"WITH {ARTICLES}, {RANKED_METRICS_CTE} SELECT * FROM ranked_metrics"
)

GOLD_DAILY_BACKFILL = f"""
WITH {ARTICLES},
dated AS (SELECT *, ({parse_utc_timestamp_sql("scraping_timestamp")})::DATE AS scraped_on FROM articles),
seen_by_day AS (
    SELECT day, unnest(['source', 'topic', 'sentiment', 'language', 'source_country']) AS metric_name,
           coalesce(unnest([source, topic, sentiment, language, source_country]), 'unknown') AS value
    FROM (SELECT DISTINCT scraped_on AS day FROM dated) JOIN dated ON scraped_on <= day
)
SELECT day, metric_name, value,
       row_number() OVER (PARTITION BY day, metric_name ORDER BY count(*) DESC, value)::INTEGER AS rank,
       count(*) AS article_count,
       (sum(count(*)) OVER (PARTITION BY day, metric_name))::BIGINT AS record_count
FROM seen_by_day
GROUP BY day, metric_name, value
QUALIFY rank <= 10
"""

BRONZE_LINE_AUDIT = f"""
WITH {_FLAT_EVENTS_CTE},
judged AS (
    SELECT object_name, lines.line_no, article_id,
           CASE WHEN NOT is_finished THEN 'ignored'
                WHEN body = '' THEN 'blank'
                WHEN event IS NULL THEN 'bad_json'
                WHEN json_type(event) <> 'OBJECT' THEN 'not_object'
                WHEN is_valid IS NOT TRUE THEN 'invalid'
                WHEN ({_HAS_KEYS}) IS NOT TRUE THEN 'missing_key' END AS rejection
    FROM lines LEFT JOIN flat_events ON object_name = bronze_object AND lines.line_no = flat_events.line_no
),
placed AS (SELECT *, row_number() OVER (PARTITION BY rejection, article_id ORDER BY object_name, line_no) AS place
           FROM judged)
SELECT object_name, coalesce(rejection, if(place = 1, 'kept', 'duplicate')) AS outcome, count(*) AS line_count
FROM placed
GROUP BY ALL
"""

BRONZE_RETENTION_SWEEP = f"""
WITH {LINES_CTE},
terms AS (
    SELECT object_name, {parse_utc_timestamp_sql(json_value_sql(".metadata.scraping_timestamp"))} AS scraped_at,
           regexp_extract({json_value_sql(".governance.retention_policy")}, '^([0-9]{{1,5}})_days$', 1) AS days_kept
    FROM lines WHERE is_finished
)
SELECT object_name, count(*) AS line_count,
       count(*) FILTER (scraped_at + to_days(try_cast(days_kept AS INTEGER)) < TIMESTAMP '2026-03-01') AS expired_count,
       CASE expired_count WHEN 0 THEN 'keep' WHEN line_count THEN 'drop' ELSE 'rewrite' END AS action
FROM terms
GROUP BY object_name
"""

BATCH_FILE_ROUND_TRIP = f"""
WITH {_FLAT_EVENTS_CTE}
SELECT unnest(['json', 'jsonl']) AS file_format, *
FROM (SELECT coalesce(source, 'unknown') AS source, count(*) AS event_count, count(*) FILTER (is_valid) AS valid_count,
             coalesce(sum(length(content)), 0)::BIGINT AS content_chars, sum(len(tags))::BIGINT AS tag_count,
             coalesce(sum(list_sum(map_values(keyword_frequency))), 0)::BIGINT AS keyword_total
      FROM flat_events GROUP BY 1)
"""

LAYER_RECONCILIATION = f"""
WITH {MESSAGES_CTE}, {LINES_CTE},
sightings AS (
    SELECT {json_value_sql(".metadata.article_id")} AS article_id, 1 AS layer FROM messages
    UNION ALL SELECT {json_value_sql(".metadata.article_id")}, 2 FROM lines
    UNION ALL SELECT article_id, 3 FROM silver_articles
)
SELECT article_id, count(*) FILTER (layer = 1) AS message_count, count(*) FILTER (layer = 2) AS bronze_count,
       count(*) FILTER (layer = 3) AS silver_count, ['topic', 'bronze', 'silver'][max(layer)] AS furthest_layer
FROM sightings
WHERE article_id <> ''
GROUP BY article_id
"""

ARTICLE_ID_COLLISIONS = """
SELECT article_id, url AS lost_url, kept_url, first(title ORDER BY silver_object, line_no) AS lost_title,
       count(*) AS row_count
FROM (SELECT *, first(url) OVER (PARTITION BY article_id ORDER BY silver_object, line_no) AS kept_url
      FROM silver_articles WHERE article_id <> '' AND url <> '')
WHERE url <> kept_url
GROUP BY ALL
"""

SOURCE_QUALITY_SCORECARD = f"""
WITH {ARTICLES},
named AS (
    SELECT * REPLACE (coalesce(source, 'unknown') AS source, coalesce(ingestion_mode, 'unknown') AS ingestion_mode)
    FROM articles
),
levels AS (
    SELECT 'mode' AS level, * FROM named
    UNION ALL SELECT 'source', * REPLACE ('all' AS ingestion_mode) FROM named
    UNION ALL SELECT 'total', * REPLACE ('all' AS source, 'all' AS ingestion_mode) FROM named
)
SELECT level, source, ingestion_mode, count(*) AS article_count, count(*) FILTER (is_valid) AS valid_count,
       count(*) FILTER (list_contains(missing_fields, 'fetch_error')) AS fetch_error_count,
       count(*) FILTER (list_contains(missing_fields, 'publication_timestamp')) AS no_date_count,
       count(*) FILTER (list_contains(missing_fields, 'content')) AS no_content_count,
       avg(quality_score) AS mean_quality, avg(content_length) AS mean_content_length
FROM levels
GROUP BY ALL
"""

SILVER_GOVERNANCE_AUDIT = f"""
WITH {ARTICLES},
derived AS (
    SELECT *, {parse_utc_timestamp_sql("scraping_timestamp")} AS moment,
           trim(regexp_replace(lower(source), '[^a-z0-9]+', '_', 'g'), '_') AS slug
    FROM articles
),
verdicts AS (
    SELECT article_id, source, bronze_object, list_filter([
        if(source <> '' AND title <> '' AND url <> '' AND content <> '' AND publication_timestamp <> '',
           NULL, 'complete'),
        if(publication_timestamp IS NULL OR {parse_utc_timestamp_sql("publication_timestamp")} IS NOT NULL, NULL, 'date'),
        if(coalesce(language, 'unknown') IN ('en', 'fr', 'ar', 'es', 'de', 'it', 'pt', 'unknown'), NULL, 'language'),
        if(article_id = slug || strftime(moment, '_%Y%m%d_') || sha1(url)[:6]
           AND lineage_id = 'lineage_' || sha1(article_id)[:12]
           AND raw_storage_path = '/bronze/' || slug || strftime(moment, '/%Y/%m/%d/%H/') || article_id || '.json',
           NULL, 'lineage'),
        if(abs(sentiment_score) <= 1 AND quality_score BETWEEN 0 AND 1, NULL, 'scores'),
        if(sentiment IN ('positive', 'neutral', 'negative'), NULL, 'sentiment'),
        if(regexp_matches(url, '^https?://'), NULL, 'url')
    ], lambda name: name IS NOT NULL) AS failed_checks
    FROM derived
)
SELECT *, CASE WHEN failed_checks = [] THEN 'passed'
               WHEN list_has_all(['date', 'language'], failed_checks) THEN 'warning' ELSE 'failed' END AS status
FROM verdicts
"""

_JSON_TYPES = {"integer": "number", "double": "number", "map": "object"}
_DECLARED_FIELDS = [(1, group, "", "object") for group in EVENT_SCHEMA.names] + [
    (2, group, name, _JSON_TYPES.get(dtype.typeName(), dtype.typeName()))
    for name, (group, dtype) in EVENT_FIELDS.items()
]

BRONZE_SCHEMA_DRIFT = f"""
WITH {LINES_CTE},
declared (depth, group_name, field_name, expected) AS (VALUES {", ".join(map(str, _DECLARED_FIELDS))}),
events AS (SELECT object_name, line_no, event FROM lines WHERE json_type(event) = 'OBJECT'),
event_groups AS (
    SELECT object_name, line_no, key AS group_name, value AS content, type FROM events, json_each(event)
    QUALIFY row_number() OVER (PARTITION BY object_name, line_no, key ORDER BY id DESC) = 1
),
present AS (
    SELECT object_name, line_no, 1 AS depth, group_name, '' AS field_name, type FROM event_groups
    UNION ALL
    SELECT object_name, line_no, 2, group_name, key, field.type
    FROM (FROM event_groups WHERE type = 'OBJECT'), json_each(content) AS field
    QUALIFY row_number() OVER (PARTITION BY object_name, line_no, group_name, key ORDER BY id DESC) = 1
),
members AS (
    SELECT * EXCLUDE (type), CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                                  WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type
    FROM present
    UNION ALL
    SELECT object_name, line_no, depth, group_name, field_name, 'missing'
    FROM (FROM events, declared) ANTI JOIN present USING (object_name, line_no, depth, group_name, field_name)
)
SELECT depth, group_name, field_name, json_type,
       CASE WHEN expected IS NULL THEN 'unknown' WHEN json_type IN ('missing', 'null') THEN 'absent'
            WHEN json_type = expected THEN 'ok' ELSE 'wrong_type' END AS status,
       count(*) AS event_count, min(object_name) AS first_object, max(object_name) AS last_object
FROM members LEFT JOIN declared USING (depth, group_name, field_name) GROUP BY ALL
"""

LAKE_TO_OBJECT_STORE = """
WITH records (layer, unit_name, chars) AS (
    SELECT 'bronze', object_name, length(line) FROM bronze_lines WHERE object_name LIKE '%.jsonl'
    UNION ALL SELECT 'silver', silver_object, length(content) FROM silver_articles
    UNION ALL
    SELECT 'gold', delivery_id::VARCHAR, list_sum([length(one.title) FOR one IN latest_articles]) FROM gold_snapshots
)
SELECT layer, unit_name, count(*) AS record_count, coalesce(sum(chars), 0)::BIGINT AS text_chars
FROM records GROUP BY ALL
"""
