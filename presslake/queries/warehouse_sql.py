"""DuckDB SQL for the snapshot checks, warehouse tables and marts. Checks omit the diagnostic columns."""

from presslake.queries.common_sql import to_decimal_sql, parse_iso_timestamp_sql
from presslake.schemas import COUNT_SECTIONS

ENTRIES = f"""
sections AS (
    SELECT delivery_id, record_count, unnest({list(COUNT_SECTIONS)}) AS section,
           unnest({list(COUNT_SECTIONS.values())}) AS metric_name, unnest([{", ".join(COUNT_SECTIONS)}]) AS entries
    FROM gold_snapshots
),
count_entries AS (
    SELECT delivery_id, section, metric_name, position, entry.value, coalesce(entry.count, 0) AS article_count
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS position FROM sections)
),
source_entries AS (
    SELECT delivery_id, generate_subscripts(average_sentiment_by_source, 1)::INTEGER AS position,
           unnest(average_sentiment_by_source, recursive := true)
    FROM gold_snapshots
),
article_entries AS (
    SELECT delivery_id, generate_subscripts(latest_articles, 1)::INTEGER AS position,
           unnest(latest_articles, recursive := true)
    FROM gold_snapshots
)"""

CHECKS = f"""
header_verdicts (delivery_id, check_name, dimension, position, passes) AS (
    SELECT delivery_id, 'required_header_fields', 'completeness', 0, generated_at <> '' AND record_count IS NOT NULL
    FROM gold_snapshots
    UNION ALL SELECT delivery_id, 'non_empty_snapshot', 'completeness', 0, record_count > 0 FROM gold_snapshots
    UNION ALL SELECT delivery_id, 'section_present', section, 0, entries IS NOT NULL FROM sections
    UNION ALL
    SELECT delivery_id, 'average_quality_score_range', 'validity', 0, average_quality_score BETWEEN 0 AND 1
    FROM gold_snapshots
    UNION ALL
    SELECT delivery_id, 'language_codes_valid', 'articles_by_language', 0, delivery_id NOT IN (
        SELECT delivery_id FROM count_entries
        WHERE metric_name = 'language' AND (value IN ('en', 'fr', 'ar', 'es', 'de', 'it', 'pt', 'unknown')) IS NOT TRUE)
    FROM gold_snapshots
),
counted_sources AS (
    SELECT delivery_id AS counted_in, value, arg_max(article_count, position) AS counted
    FROM count_entries WHERE metric_name = 'source' GROUP BY ALL
),
coherence_verdicts AS (
    SELECT delivery_id, 'count_total_matches_record_count', section, 0,
           coalesce(list_sum([entry.count FOR entry IN entries]), 0) = record_count
    FROM sections WHERE section LIKE 'articles_by%' AND record_count IS NOT NULL
    UNION ALL
    SELECT delivery_id, unnest(['source_sentiment_count_matches_source_count', 'average_sentiment_score_range']),
           'average_sentiment_by_source', position,
           unnest([coalesce(article_count, 0) = counted, average_sentiment_score BETWEEN -1 AND 1])
    FROM source_entries LEFT JOIN counted_sources ON delivery_id = counted_in AND source IS NOT DISTINCT FROM value
),
article_verdicts AS (
    SELECT delivery_id,
           'latest_article_' || unnest(['required_fields', 'unique_id', 'url_valid', 'sentiment_valid',
                                        'quality_score_range', 'timestamp_parseable']),
           'latest_articles', position,
           unnest([article_id <> '' AND source <> '' AND title <> '' AND url <> '',
                   article_id <> '' AND position = first_position,
                   regexp_matches(url, '^https?://'),
                   sentiment IN ('positive', 'neutral', 'negative'),
                   quality_score BETWEEN 0 AND 1,
                   publication_timestamp IS NULL OR {parse_iso_timestamp_sql("publication_timestamp")} IS NOT NULL])
    FROM (SELECT *, min(position) OVER (PARTITION BY delivery_id, article_id) AS first_position FROM article_entries)
),
checks AS (
    SELECT * EXCLUDE (passes), if(passes, 'passed', 'failed') AS status,
           if(check_name IN ('language_codes_valid', 'latest_article_timestamp_parseable'), 'warning', 'error')
               AS severity
    FROM (SELECT 'header' AS family, * FROM header_verdicts
          UNION ALL SELECT 'coherence', * FROM coherence_verdicts
          UNION ALL SELECT 'articles', * FROM article_verdicts)
)"""

_VIOLATIONS = """
violations (delivery_id, table_name, rule) AS (
    SELECT delivery_id, 'dw_gold_runs', 'negative_count' FROM gold_snapshots WHERE record_count < 0
    UNION ALL SELECT delivery_id, 'dw_gold_runs', 'score_range' FROM gold_snapshots
              WHERE average_quality_score NOT BETWEEN 0 AND 1
    UNION ALL SELECT delivery_id, 'dw_metric_counts', 'negative_count' FROM count_entries WHERE article_count < 0
    UNION ALL SELECT delivery_id, 'dw_source_sentiment', 'negative_count' FROM source_entries WHERE article_count < 0
    UNION ALL SELECT delivery_id, 'dw_source_sentiment', 'score_range' FROM source_entries
              WHERE average_sentiment_score NOT BETWEEN -1 AND 1
    UNION ALL SELECT delivery_id, 'dw_source_sentiment', 'duplicate_key' FROM source_entries
              QUALIFY row_number() OVER (PARTITION BY delivery_id, coalesce(nullif(source, ''), 'unknown')) > 1
    UNION ALL SELECT delivery_id, 'dw_latest_articles', 'score_range' FROM article_entries
              WHERE quality_score NOT BETWEEN 0 AND 1
    UNION ALL SELECT delivery_id, 'dw_latest_articles', 'duplicate_key' FROM article_entries
              QUALIFY row_number() OVER (PARTITION BY delivery_id, coalesce(article_id, '')) > 1
)"""


def _round_score_sql(name: str) -> str:
    return f"round({to_decimal_sql(name)}, 4)::DECIMAL(8, 4)"


_WAREHOUSE = f"""{ENTRIES}, {_VIOLATIONS},
runs AS (
    SELECT run_time AS generated_at, delivery_id, coalesce(nullif(engine, ''), 'unknown') AS engine,
           coalesce(record_count, 0) AS record_count,
           {_round_score_sql("coalesce(average_quality_score, 0)")} AS average_quality_score
    FROM (SELECT *, coalesce({parse_iso_timestamp_sql("generated_at")}, delivered_at AT TIME ZONE 'UTC') AS run_time
          FROM gold_snapshots ANTI JOIN violations USING (delivery_id))
    QUALIFY row_number() OVER (PARTITION BY run_time ORDER BY delivery_id DESC) = 1
),
facts AS (
    SELECT * REPLACE (article_count::BIGINT AS article_count),
           (((article_count * 20000 + record_count) // nullif(2 * record_count, 0))::DECIMAL(24, 0) * 0.0001)
               ::DECIMAL(24, 4) AS share_of_articles
    FROM (SELECT delivery_id, generated_at, record_count, metric_name, coalesce(nullif(value, ''), 'unknown') AS value,
                 sum(article_count) AS article_count
          FROM runs JOIN count_entries USING (delivery_id) GROUP BY 1, 2, 3, 4, 5)
)"""


def _family_checks_sql(family: str) -> str:
    return f"WITH {ENTRIES}, {CHECKS} SELECT * EXCLUDE (family) FROM checks WHERE family = '{family}'"


def _metric_shares_sql(metric: str) -> str:
    return f"""
WITH {_WAREHOUSE}
SELECT generated_at, value AS {metric}, article_count, share_of_articles FROM facts WHERE metric_name = '{metric}'
"""


SNAPSHOT_HEADER_CHECKS = _family_checks_sql("header")
SNAPSHOT_COHERENCE_CHECKS = _family_checks_sql("coherence")
SNAPSHOT_ARTICLE_CHECKS = _family_checks_sql("articles")

WAREHOUSE_CONSTRAINT_VIOLATIONS = f"""
WITH {ENTRIES}, {_VIOLATIONS}
SELECT *, count(*) AS violation_count FROM violations GROUP BY ALL
"""

GOLD_TO_WAREHOUSE = f"""
WITH {_WAREHOUSE}, {CHECKS}
SELECT generated_at, epoch_us(generated_at) AS run_id, * EXCLUDE (generated_at),
       (SELECT count(*) FROM facts WHERE delivery_id = runs.delivery_id) AS metric_rows,
       (SELECT count(*) FROM source_entries WHERE delivery_id = runs.delivery_id) AS sentiment_rows,
       (SELECT count(*) FROM article_entries WHERE delivery_id = runs.delivery_id) AS article_rows,
       (SELECT count(*) FROM checks WHERE delivery_id = runs.delivery_id) AS check_rows
FROM runs
"""

WAREHOUSE_METRIC_COUNTS = f"WITH {_WAREHOUSE} SELECT generated_at, metric_name, value, article_count FROM facts"

MART_LATEST_RUN = f"WITH {_WAREHOUSE} SELECT * EXCLUDE (delivery_id) FROM runs ORDER BY generated_at DESC LIMIT 1"

MART_SOURCE_PERFORMANCE = f"""
WITH {_WAREHOUSE},
tones AS (
    SELECT delivery_id, coalesce(nullif(source, ''), 'unknown') AS value,
           {_round_score_sql("coalesce(average_sentiment_score, 0)")} AS average_sentiment_score
    FROM source_entries SEMI JOIN runs USING (delivery_id)
)
SELECT generated_at, value AS source, article_count, average_sentiment_score, share_of_articles
FROM facts LEFT JOIN tones USING (delivery_id, value)
WHERE metric_name = 'source'
"""

MART_TOPIC_DISTRIBUTION = _metric_shares_sql("topic")
MART_SENTIMENT_MIX = _metric_shares_sql("sentiment")

MART_ENTITY_LEADERBOARD = f"""
{WAREHOUSE_METRIC_COUNTS} WHERE metric_name IN ('tag', 'company', 'currency', 'country_mentioned')
"""

MART_LATEST_ARTICLES = f"""
WITH {_WAREHOUSE}
SELECT generated_at, coalesce(article_id, '') AS article_id, source, title, url,
       {parse_iso_timestamp_sql("publication_timestamp")} AS publication_timestamp, sentiment, topic,
       {_round_score_sql("quality_score")} AS quality_score
FROM runs JOIN article_entries USING (delivery_id)
"""

MART_QUALITY_SUMMARY = f"""
WITH {_WAREHOUSE}, {CHECKS}
SELECT generated_at, dimension, severity, status, count(*) AS check_count
FROM runs JOIN checks USING (delivery_id)
GROUP BY ALL
"""

LEADERBOARD_CHANGES = f"""
WITH {_WAREHOUSE},
steps AS (SELECT generated_at, lag(generated_at) OVER (ORDER BY generated_at) AS earlier FROM runs),
boards AS (SELECT generated_at AS moment, value AS company, article_count FROM facts WHERE metric_name = 'company'),
present AS (SELECT generated_at, company, article_count FROM steps JOIN boards ON moment = generated_at
            WHERE earlier IS NOT NULL),
past AS (SELECT generated_at, company, article_count AS previous_count FROM steps JOIN boards ON moment = earlier)
SELECT *, CASE WHEN previous_count IS NULL THEN 'entered'
               WHEN article_count IS NULL THEN 'left'
               ELSE ['down', 'same', 'up'][sign(article_count - previous_count) + 2] END AS movement
FROM present FULL JOIN past USING (generated_at, company)
"""

WAREHOUSE_LOAD_JOURNAL = f"""
WITH {ENTRIES}, {_VIOLATIONS}, {CHECKS},
details AS (
    SELECT delivery_id
    FROM (SELECT DISTINCT delivery_id, section, coalesce(nullif(value, ''), 'unknown') FROM count_entries)
    UNION ALL SELECT delivery_id FROM source_entries
    UNION ALL SELECT delivery_id FROM article_entries
    UNION ALL SELECT delivery_id FROM checks
),
deliveries AS (
    SELECT delivery_id, coalesce({parse_iso_timestamp_sql("generated_at")}, delivered_at AT TIME ZONE 'UTC') AS generated_at, size
    FROM gold_snapshots JOIN (SELECT delivery_id, count(*) AS size FROM details GROUP BY ALL) USING (delivery_id)
)
SELECT delivery_id, generated_at, if(row_number() OVER run = 1, 'insert', 'replace') AS action,
       lag(delivery_id) OVER run AS replaced_delivery_id, lag(size, 1, 0) OVER run AS rows_deleted,
       size AS rows_inserted
FROM deliveries ANTI JOIN violations USING (delivery_id) WINDOW run AS (PARTITION BY generated_at ORDER BY delivery_id)
UNION ALL
SELECT delivery_id, generated_at, 'reject', NULL, 0, 0 FROM deliveries SEMI JOIN violations USING (delivery_id)
"""


def _view_totals_sql(stage: int, name: str, view_sql: str, count_expr: str) -> str:
    return f"""(
WITH loaded AS (
    FROM gold_snapshots QUALIFY row_number() OVER (ORDER BY delivery_id) <= ceil(count(*) OVER () * {stage} / 2)
)
SELECT {stage} AS stage, '{name}' AS view_name, count(*) AS row_count, count(DISTINCT generated_at) AS run_count,
       max(generated_at) AS newest_run, coalesce(sum({count_expr}), 0)::BIGINT AS count_total
FROM ({view_sql.replace("gold_snapshots", "loaded")})
)"""


PERSISTENT_MARTS = " UNION ALL ".join(
    _view_totals_sql(stage, *view_spec)
    for stage in range(3)
    for view_spec in [
        ("mart_latest_run", MART_LATEST_RUN, "record_count"),
        ("mart_source_performance", MART_SOURCE_PERFORMANCE, "article_count"),
        ("mart_topic_distribution", MART_TOPIC_DISTRIBUTION, "article_count"),
        ("mart_sentiment_mix", MART_SENTIMENT_MIX, "article_count"),
        ("mart_entity_leaderboard", MART_ENTITY_LEADERBOARD, "article_count"),
        ("mart_latest_articles", MART_LATEST_ARTICLES, "0"),
        ("mart_quality_summary", MART_QUALITY_SUMMARY, "check_count"),
    ]
)
