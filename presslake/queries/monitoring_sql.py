"""DuckDB SQL for the monitoring reports."""

from presslake.queries.texts_sql import ARTICLE_TOPICS, SENTIMENT_AND_IMPORTANCE

SOURCE_FETCH_HEALTH = """
WITH fetches AS (
    SELECT source, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, 'page' AS kind, body IS NULL AS failed,
           CASE WHEN failed AND fetch_error <> '' THEN fetch_error END AS error
    FROM page_fetches
    UNION ALL SELECT source, (polled_at AT TIME ZONE 'UTC')::DATE, kind, body IS NULL, NULL FROM index_fetches
)
SELECT source, day, kind, count(*) AS fetch_count, count(*) FILTER (failed) AS failed_count,
       first(error ORDER BY occurrences DESC, error) AS top_error
FROM (SELECT *, count(error) OVER (PARTITION BY source, day, kind, error) AS occurrences FROM fetches)
GROUP BY ALL
"""

TOPIC_PARTITION_FLOW = """
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       max(sent_at AT TIME ZONE 'UTC') AS last_sent_at, count(DISTINCT offset_no) AS message_count,
       count(*) - message_count AS redelivery_count,
       count(DISTINCT offset_no) FILTER (coalesce(try(json_type(decode(message_value))), 'NULL') = 'NULL')
           AS undecodable_count
FROM news_messages
GROUP BY topic, partition_no
"""

WORD_LIST_AGREEMENT = f"""
WITH labels AS (
    SELECT unnest(['topic', 'tone']) AS aspect, unnest([editor_topic, editor_tone]) AS editor_label,
           unnest([topic, sentiment]) AS rule_label
    FROM article_texts JOIN ({ARTICLE_TOPICS}) USING (text_id) JOIN ({SENTIMENT_AND_IMPORTANCE}) USING (text_id)
)
SELECT *, count(*) AS article_count,
       count(*) / sum(count(*)) OVER (PARTITION BY aspect, editor_label) AS share_of_label
FROM labels
WHERE editor_label IS NOT NULL
GROUP BY aspect, editor_label, rule_label
"""
