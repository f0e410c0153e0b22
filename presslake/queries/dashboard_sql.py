"""DuckDB reference SQL for the dashboard queries."""

from presslake.queries.common_sql import ARTICLES, to_decimal_sql
from presslake.queries.warehouse_sql import CHECKS, ENTRIES

GOLD_TO_DASHBOARD = f"""
WITH {ENTRIES}, {CHECKS}
SELECT delivery_id, count(*) AS total_checks, count(*) FILTER (checks.status = 'passed') AS passed_checks,
       count(*) FILTER (checks.status = 'failed' AND severity = 'error') AS failed_errors,
       count(*) FILTER (checks.status = 'failed' AND severity = 'warning') AS failed_warnings,
       CASE WHEN failed_errors > 0 THEN 'failed' WHEN failed_warnings > 0 THEN 'warning' ELSE 'passed' END AS status
FROM checks
GROUP BY delivery_id
"""

DASHBOARD_KPIS = f"""
SELECT delivery_id, coalesce(record_count, 0) AS record_count,
       floor({to_decimal_sql("coalesce(average_quality_score, 0)")} * 100 + 0.5)::BIGINT AS quality_percent,
       coalesce(len(articles_by_source), 0)::INTEGER AS source_count,
       coalesce(nullif(articles_by_topic[1].value, ''), 'n/a') AS top_topic,
       passed_checks, total_checks, total_checks - passed_checks AS failed_checks
FROM gold_snapshots JOIN ({GOLD_TO_DASHBOARD}) USING (delivery_id)
"""

DASHBOARD_BARS = f"""
WITH {ENTRIES}
SELECT delivery_id, section, position, value, article_count, (sum(article_count) OVER chart)::BIGINT AS section_total,
       greatest(2, 100 * article_count / greatest(1, max(article_count) OVER chart)) AS width_percent
FROM count_entries
WINDOW chart AS (PARTITION BY delivery_id, section)
"""

DASHBOARD_DONUT = f"""
WITH {ENTRIES},
slices AS (
    SELECT *, sum(article_count) OVER (PARTITION BY delivery_id ORDER BY position) AS so_far,
           coalesce(nullif(sum(article_count) OVER (PARTITION BY delivery_id), 0), 1) AS whole
    FROM count_entries WHERE metric_name = 'sentiment'
)
SELECT delivery_id, position, value AS sentiment, article_count,
       100 * (so_far - article_count) / whole AS start_percent, 100 * so_far / whole AS end_percent
FROM slices
"""

DASHBOARD_CHECK_LIST = f"""
WITH {ENTRIES}, {CHECKS}
SELECT * EXCLUDE (family) FROM checks
QUALIFY if(bool_or(status = 'failed') OVER (PARTITION BY delivery_id),
           status = 'failed',
           dimension IN ('completeness', 'articles_by_source', 'articles_by_topic'))
"""

DASHBOARD_SOURCE_SCORES = f"""
WITH {ENTRIES}
SELECT delivery_id, position, coalesce(source, '') AS source, coalesce(article_count, 0) AS article_count,
       round({to_decimal_sql("coalesce(average_sentiment_score, 0)")}, 3)::DOUBLE AS score
FROM source_entries
"""

ARTICLE_SEARCH = f"""
WITH {ARTICLES}
SELECT term, article_id, source, topic, sentiment, title, url, quality_score
FROM (SELECT *, unnest(['oil', 'banking negative', 'écho', '& co.']) AS term FROM articles)
WHERE contains(lower(concat(source, ' ', topic, ' ', sentiment, ' ', title)), term)
"""

LATEST_ARTICLES_BY_SOURCE_TOPIC = f"""
WITH {ARTICLES}
SELECT source, topic, (row_number() OVER newest_first)::INTEGER AS rank,
       article_id, title, url, publication_timestamp, sentiment, quality_score
FROM (SELECT * REPLACE (coalesce(source, 'unknown') AS source, coalesce(topic, 'unknown') AS topic) FROM articles)
WINDOW newest_first AS (
    PARTITION BY source, topic ORDER BY coalesce(publication_timestamp, scraping_timestamp) DESC NULLS LAST, article_id)
QUALIFY rank <= 10
"""
