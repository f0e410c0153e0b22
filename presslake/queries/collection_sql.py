"""DuckDB reference SQL for the collector's state merge."""

SEEN_URLS_MERGE = """
SELECT url, url NOT IN (SELECT url FROM seen_urls) AS is_new, row_number() OVER (ORDER BY url) AS position
FROM (SELECT url FROM seen_urls UNION SELECT url FROM page_fetches)
"""
