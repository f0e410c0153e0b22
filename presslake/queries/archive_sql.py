"""DuckDB reference SQL for the archive's trend and graph queries, plus exact baselines for its approximations."""

from presslake.queries.common_sql import ARTICLES, parse_utc_timestamp_sql

_DATED_ARTICLES_CTE = f"""{ARTICLES},
dated AS (
    SELECT *, coalesce({parse_utc_timestamp_sql("publication_timestamp")}, {parse_utc_timestamp_sql("scraping_timestamp")})::DATE AS day
    FROM articles WHERE day IS NOT NULL
)"""

DAILY_TOPIC_TRENDS = f"""
WITH {_DATED_ARTICLES_CTE},
daily AS (
    SELECT day, coalesce(topic, 'unknown') AS topic, count(*) AS article_count, avg(sentiment_score) AS mean_sentiment
    FROM dated GROUP BY 1, 2
)
SELECT day, topic, article_count, article_count / sum(article_count) OVER (PARTITION BY day) AS share_of_day,
       mean_sentiment,
       (SELECT sum(article_count) FROM daily AS other
        WHERE other.topic = daily.topic AND daily.day - other.day BETWEEN 0 AND 6)::BIGINT AS week_count,
       row_number() OVER (PARTITION BY day ORDER BY article_count DESC, topic) = 1 AS is_dominant
FROM daily
"""

TRENDING_TAGS = f"""
WITH {_DATED_ARTICLES_CTE},
daily AS (
    SELECT day, tag, count(*) AS article_count
    FROM (SELECT day, unnest(list_distinct(tags)) AS tag FROM dated)
    WHERE trim(tag, ' ') <> '' GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(article_count), 0) FROM daily AS other
               WHERE other.tag = daily.tag AND daily.day - other.day BETWEEN 1 AND 7)::BIGINT AS prior_count
    FROM daily WHERE article_count >= 2
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY lift DESC, article_count DESC, tag)::INTEGER AS rank,
       tag, article_count, prior_count, lift
FROM (SELECT *, 7 * article_count / (prior_count + 7) AS lift FROM compared)
QUALIFY rank <= 10
"""

COMPANY_SENTIMENT_SERIES = f"""
WITH {_DATED_ARTICLES_CTE},
weekly AS (
    SELECT company, date_trunc('week', day)::DATE AS week_start, count(*) AS article_count,
           count(DISTINCT source) AS source_count,
           sum(sentiment_score * importance_score) FILTER (importance_score > 0)
               / sum(importance_score) FILTER (importance_score > 0 AND sentiment_score IS NOT NULL)
               AS weighted_sentiment
    FROM (SELECT *, unnest(list_distinct(companies_mentioned)) AS company FROM dated)
    WHERE trim(company, ' ') <> '' GROUP BY 1, 2
)
SELECT weekly.*, earlier.weighted_sentiment AS previous_sentiment
FROM weekly LEFT JOIN weekly AS earlier
     ON earlier.company = weekly.company AND earlier.week_start = weekly.week_start - 7
"""

SOURCE_TONE_BIAS = f"""
WITH {_DATED_ARTICLES_CTE},
scored AS (
    SELECT coalesce(source, 'unknown') AS source, coalesce(topic, 'unknown') AS topic, day, sentiment_score
    FROM dated WHERE sentiment_score IS NOT NULL
),
gaps AS (
    SELECT *, sentiment_score - (
        SELECT avg(sentiment_score) FROM scored AS peer
        WHERE peer.topic = scored.topic AND peer.day = scored.day AND peer.source <> scored.source) AS gap
    FROM scored
)
SELECT source, count(*) AS article_count, avg(sentiment_score) AS mean_sentiment, count(gap) AS compared_count,
       avg(gap) AS mean_gap
FROM gaps
GROUP BY source
"""

ENTITY_CO_MENTIONS = f"""
WITH {ARTICLES},
named AS (
    SELECT article_id, 'company:' AS kind, unnest(companies_mentioned) AS name FROM articles
    UNION SELECT article_id, 'person:', unnest(people_mentioned) FROM articles
    UNION SELECT article_id, 'country:', unnest(countries_mentioned) FROM articles
    UNION SELECT article_id, 'currency:', unnest(currencies_mentioned) FROM articles
),
mentions AS (
    SELECT article_id, kind || name AS entity, count(*) OVER (PARTITION BY kind, name) AS total
    FROM named WHERE trim(name, ' ') <> ''
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS pair_count, a.total AS count_a, b.total AS count_b,
       count(*) * (SELECT count(*) FROM articles) / (a.total * b.total) AS lift
FROM mentions AS a JOIN mentions AS b ON a.article_id = b.article_id AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.total, b.total
HAVING count(*) >= 2
"""

VALUES_PER_SOURCE = """
SELECT grouping(name) = 1 AS is_total, coalesce(name, 'all') AS source, count(*) AS row_count, list(url) AS url,
       flatten(list(companies_mentioned)) AS company, flatten(list(people_mentioned)) AS people
FROM (SELECT coalesce(source, 'unknown') AS name, * FROM silver_articles)
GROUP BY ROLLUP (name)
"""

LAGS_PER_SOURCE = f"""
WITH {ARTICLES}
SELECT coalesce(source, 'unknown') AS source, list(seconds ORDER BY seconds) AS lags
FROM (SELECT *, date_diff('second', {parse_utc_timestamp_sql("publication_timestamp")}, {parse_utc_timestamp_sql("scraping_timestamp")})
                    AS seconds
      FROM articles)
WHERE seconds IS NOT NULL
GROUP BY 1
"""

KEYWORD_WEIGHTS = f"""
WITH {ARTICLES}
SELECT topic, key AS keyword, sum(value)::BIGINT AS weight, sum(weight) OVER (PARTITION BY topic)::BIGINT AS total
FROM (SELECT coalesce(topic, 'unknown') AS topic, unnest(map_entries(keyword_frequency), recursive := true)
      FROM articles)
WHERE value > 0
GROUP BY topic, key
"""
