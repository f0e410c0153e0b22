"""DuckDB reference SQL for the discovery queries that do not require HTML parsing."""

SOURCE_ENDPOINTS = """
WITH lists AS (
    SELECT source, country, language, 'feed' AS kind, coalesce(extra_feed_urls, [feed_url]) AS urls FROM news_sources
    UNION ALL
    SELECT source, country, language, 'listing', coalesce(extra_listing_urls, [listing_url]) FROM news_sources
),
endpoints AS (
    SELECT source, kind, url, min(place)::INTEGER AS url_rank, country, language
    FROM (SELECT *, unnest(urls) AS url, generate_subscripts(urls, 1) AS place FROM lists)
    WHERE url IS NOT NULL
    GROUP BY ALL
)
SELECT endpoints.*, count(fetch_id) AS fetch_count, count(fetch_id) - count(body) AS failed_count,
       max(polled_at AT TIME ZONE 'UTC') FILTER (body IS NOT NULL) AS last_success_at
FROM endpoints LEFT JOIN index_fetches USING (source, kind, url)
GROUP BY ALL
"""

ARTICLE_URL_RULES = r"""
WITH paths AS (
    SELECT fetch_id, url_rule,
           regexp_extract(ltrim(url, ' '), '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS written,
           lower(regexp_replace(written, ';[^/]*$', '')) AS path,
           string_split(trim(path, '/'), '/') AS segments
    FROM page_fetches LEFT JOIN news_sources USING (source)
)
SELECT fetch_id, url_rule,
       CASE url_rule
           WHEN 'dated' THEN path LIKE '/business/%' AND regexp_matches(path, '-\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}/?$')
           WHEN 'flash' THEN (path LIKE '%/article/%' OR path LIKE '%/flash-infos/_%')
                             AND NOT regexp_matches(path, '/archive/|/newsletter|/abonnement')
                             AND rtrim(path, '/') <> '/flash-infos'
           WHEN 'portal' THEN path LIKE '%.html' AND path LIKE '%/articles/%'
                              OR path LIKE '/news/%' AND len(segments) >= 2
           WHEN 'section' THEN path LIKE '/news/%' AND len(segments) >= 3 AND segments[-1] LIKE '%-%'
           ELSE false
       END AS is_article
FROM paths
"""
