"""DuckDB SQL that computes the final state of the streaming tables in one batch over all messages."""

from presslake.queries.common_sql import (
    MESSAGES_CTE,
    RANKED_METRICS_CTE,
    json_string_array_sql,
    json_value_sql,
    parse_utc_timestamp_sql,
)

_EVENTS = f"""{MESSAGES_CTE},
sent_events AS (
    SELECT sent_at, partition_no, offset_no,
           {json_value_sql(".metadata.article_id")} AS article_id,
           {json_value_sql(".metadata.source")} AS source,
           {json_value_sql(".metadata.source_country")} AS source_country,
           {parse_utc_timestamp_sql(json_value_sql(".metadata.scraping_timestamp"))} AS scraped_at,
           {json_value_sql(".article.title")} AS title,
           {json_value_sql(".article.url")} AS url,
           {json_value_sql(".article.language")} AS language,
           {json_string_array_sql(".article.tags")} AS tags,
           {json_string_array_sql(".entities.companies_mentioned")} AS companies_mentioned,
           {json_string_array_sql(".entities.currencies_mentioned")} AS currencies_mentioned,
           {json_string_array_sql(".entities.countries_mentioned")} AS countries_mentioned,
           {json_value_sql(".analytics.topic")} AS topic,
           {json_value_sql(".analytics.sentiment")} AS sentiment,
           {json_value_sql(".analytics.sentiment_score", "DOUBLE")} AS sentiment_score
    FROM messages
)"""

DECODABLE_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, offset_no, {json_value_sql(".metadata.article_id")} AS article_id, event AS event_json
FROM messages
WHERE json_type(event) <> 'NULL'
"""

UNDECODABLE_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, offset_no, message_value FROM messages WHERE coalesce(json_type(event), 'NULL') = 'NULL'
"""

MESSAGE_QUARANTINE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, offset_no, sent_at AT TIME ZONE 'UTC' AS sent_at, message_key,
       CASE WHEN message_value IS NULL THEN 'no_value'
            WHEN body IS NULL THEN 'bad_utf8'
            WHEN event IS NULL THEN 'bad_json'
            WHEN json_type(event) = 'NULL' THEN 'json_null' END AS reason,
       octet_length(message_value) AS byte_count
FROM messages
WHERE reason IS NOT NULL
"""

STREAM_FIRST_SEEN_URLS = f"""
WITH {_EVENTS}
SELECT url, sent_at AT TIME ZONE 'UTC' AS first_sent_at, article_id, source, title,
       count(*) OVER (PARTITION BY url) AS message_count
FROM sent_events
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY sent_at, partition_no, offset_no) = 1
"""

STREAM_SILVER_AND_GOLD = f"""
WITH {_EVENTS},
articles AS (
    SELECT * FROM sent_events WHERE article_id <> '' AND url <> '' AND title <> ''
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY sent_at, partition_no, offset_no) = 1
),
{RANKED_METRICS_CTE}
SELECT metric_name, value, rank::INTEGER AS rank, article_count FROM ranked_metrics WHERE rank <= 10
"""

STREAM_TOPIC_WINDOWS = f"""
WITH {_EVENTS}
SELECT date_trunc('hour', scraped_at) AS window_start, coalesce(topic, 'unknown') AS topic, count(*) AS event_count,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       avg(sentiment_score) AS mean_sentiment
FROM sent_events
WHERE scraped_at IS NOT NULL
GROUP BY 1, 2
"""

STREAM_COMPANY_BURSTS = f"""
WITH {_EVENTS},
mentions AS (
    SELECT scraped_at, source, unnest(list_distinct(companies_mentioned)) AS company
    FROM sent_events WHERE scraped_at IS NOT NULL
),
gaps AS (
    SELECT *, scraped_at - lag(scraped_at) OVER (PARTITION BY company ORDER BY scraped_at) AS gap
    FROM mentions WHERE trim(company, ' ') <> ''
),
bursts AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 6 HOUR) OVER (PARTITION BY company ORDER BY scraped_at) AS burst
    FROM gaps
)
SELECT company, min(scraped_at) AS first_at, max(scraped_at) AS last_at, count(*) AS event_count,
       count(DISTINCT source) AS source_count
FROM bursts
GROUP BY company, burst
HAVING count(*) >= 2
"""
