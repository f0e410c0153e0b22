"""DuckDB SQL fragments shared by the reference queries."""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def json_value_sql(
    path: str, sql_type: str = "VARCHAR", document: str = "event"
) -> str:
    """Build SQL that extracts the value at ``path``, or null if its JSON type does not match ``sql_type``."""
    return f"""CASE WHEN json_type({document}, '${path}') IN ({_JSON_TYPES[sql_type]})
                    THEN try_cast(json_extract_string({document}, '${path}') AS {sql_type}) END"""


def json_string_array_sql(path: str) -> str:
    """Build SQL that extracts the array at ``path`` (empty if there is none), with null for non-string elements."""
    return f"""CASE WHEN json_type(event, '${path}') = 'ARRAY'
                    THEN [{json_value_sql("", document="item")} FOR item IN json_extract(event, '${path}[*]')]
                    ELSE [] END"""


def parse_utc_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``YYYY-MM-DDTHH:MM:SSZ`` to a UTC timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
                     THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"""


def parse_iso_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO-8601 date or date-time to a UTC timestamp, or null if invalid."""
    datetime_pattern = (
        r"\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)?"
    )
    pattern = rf"'^({datetime_pattern})(?:Z|([+-])(\d\d):?(\d\d))?$'"
    sign, hours, minutes = (
        f"regexp_extract({expr}, {pattern}, {group})" for group in (2, 3, 4)
    )
    offset = f"try_cast({sign} || {hours} AS INTEGER) * 60 + try_cast({sign} || {minutes} AS INTEGER)"
    return f"(try_cast(regexp_extract({expr}, {pattern}, 1) AS TIMESTAMP) - to_minutes(coalesce({offset}, 0)))"


def to_decimal_sql(expr: str) -> str:
    """Build SQL that casts a double to a decimal via its string representation."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(30, 18))"


ARTICLES = """
articles AS (
    SELECT * FROM silver_articles WHERE article_id <> ''
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY silver_object, line_no) = 1
)"""

RANKED_METRICS_CTE = """
breakdowns AS (
    SELECT unnest(['source', 'topic', 'sentiment', 'language', 'source_country']) AS metric_name,
           coalesce(unnest([source, topic, sentiment, language, source_country]), 'unknown') AS value
    FROM articles
),
listed AS (
    SELECT 'tag' AS metric_name, unnest(tags) AS value FROM articles
    UNION ALL SELECT 'company', unnest(companies_mentioned) FROM articles
    UNION ALL SELECT 'currency', unnest(currencies_mentioned) FROM articles
    UNION ALL SELECT 'country_mentioned', unnest(countries_mentioned) FROM articles
),
ranked_metrics AS (
    SELECT metric_name, value, count(*) AS article_count,
           row_number() OVER (PARTITION BY metric_name ORDER BY count(*) DESC, value) AS rank
    FROM (FROM breakdowns UNION ALL FROM listed WHERE trim(value, ' ') <> '')
    GROUP BY metric_name, value
)"""

MESSAGES_CTE = """
messages AS (
    SELECT * EXCLUDE (topic), CASE WHEN json_valid(body) THEN body END AS event
    FROM (SELECT DISTINCT *, try(decode(message_value)) AS body FROM news_messages WHERE topic = 'news-raw')
)"""

LINES_CTE = r"""
lines AS (
    SELECT *, CASE WHEN is_finished AND json_valid(body) THEN body END AS event
    FROM (SELECT *, object_name LIKE '%.jsonl' AS is_finished,
                 regexp_replace(line, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS body
          FROM bronze_lines)
)"""
