"""DuckDB SQL for the enrichment steps that need no HTML decoding or regex lookbehind."""

from presslake import lexicon

_TEXTS_CTE = """
texts AS (
    SELECT text_id, lower(concat(title, ' ', subtitle, ' ', content)) AS lowered,
           regexp_extract_all(lowered, '[a-zÀ-ÿ]{3,}') AS tokens
    FROM article_texts
)"""


def _ranked_words_cte(min_length: int) -> str:
    return f"""{_TEXTS_CTE},
ranked AS (
    SELECT text_id, word, count(*)::INTEGER AS occurrences,
           row_number() OVER (PARTITION BY text_id ORDER BY count(*) DESC, min(place))::INTEGER AS rank
    FROM (SELECT text_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)
    WHERE length(word) >= {min_length} AND NOT list_contains({lexicon.STOPWORDS}, word)
    GROUP BY text_id, word
)"""


def _mentions_sql(terms: list[str]) -> str:
    boundary = r"[^\pL\pN_]"
    match_exprs = (
        f"if(regexp_matches(lowered, '(^|{boundary}){term.lower()}({boundary}|$)'), '{term}', NULL)"
        for term in terms
    )
    return f"list_sort(list_distinct([{', '.join(match_exprs)}]))"


ARTICLE_TAGS = f"WITH {_ranked_words_cte(4)} SELECT text_id, rank, word AS tag, occurrences FROM ranked WHERE rank <= 8"

ARTICLE_KEYWORDS = f"""
WITH {_ranked_words_cte(3)}
SELECT text_id, coalesce(list(struct_pack(word, occurrences) ORDER BY rank) FILTER (rank <= 15), []) AS keywords
FROM texts LEFT JOIN ranked USING (text_id)
GROUP BY text_id
"""

SENTIMENT_AND_IMPORTANCE = f"""
WITH {_TEXTS_CTE}
SELECT text_id, len(tokens)::INTEGER AS token_count,
       len([word FOR word IN tokens IF list_contains({lexicon.POSITIVE_WORDS}, word)])::INTEGER AS positive_count,
       len([word FOR word IN tokens IF list_contains({lexicon.NEGATIVE_WORDS}, word)])::INTEGER AS negative_count,
       round_even(100 * (positive_count - negative_count) / greatest(positive_count + negative_count, 1), 0)::INTEGER
           / 100 AS sentiment_score,
       CASE WHEN sentiment_score > 0.15 THEN 'positive'
            WHEN sentiment_score < -0.15 THEN 'negative'
            ELSE 'neutral' END AS sentiment,
       least(round_even((300 + token_count + 60 * (positive_count + negative_count)) / 12, 0), 100) / 100
           AS importance_score
FROM texts
"""

_TOPICS = ", ".join(
    f"({position}, '{topic}', {list(keywords)})"
    for position, (topic, keywords) in enumerate(
        {"Business": (), **lexicon.TOPIC_KEYWORDS}.items()
    )
)

ARTICLE_TOPICS = f"""
WITH {_TEXTS_CTE},
scores AS (
    SELECT text_id, choice[1] AS place, choice[2] AS topic,
           len([word FOR word IN choice[3] IF contains(lowered, word)])::INTEGER AS topic_score
    FROM (SELECT *, unnest([{_TOPICS}]) AS choice FROM texts)
)
SELECT text_id, topic, topic_score FROM scores
QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY topic_score DESC, place) = 1
"""

COUNTRY_CURRENCY_MENTIONS = f"""
WITH {_TEXTS_CTE}
SELECT text_id,
       {_mentions_sql(lexicon.COUNTRIES)} AS countries_mentioned,
       {_mentions_sql(lexicon.CURRENCIES)} AS currencies_mentioned
FROM texts
"""

ARTICLE_IDENTIFIERS = """
WITH named AS (
    SELECT text_id, scraped_at AT TIME ZONE 'UTC' AS moment,
           trim(regexp_replace(lower(source), '[^a-z0-9]+', '_', 'g'), '_') AS slug,
           concat_ws('_', slug, strftime(moment, '%Y%m%d'), sha1(url)[:6]) AS article_id
    FROM article_texts
)
SELECT text_id, article_id, 'lineage_' || sha1(article_id)[:12] AS lineage_id,
       concat_ws('/', '/bronze', slug, strftime(moment, '%Y/%m/%d/%H'), article_id || '.json') AS raw_storage_path,
       strftime(moment, '%Y-%m-%dT%H:%M:%SZ') AS scraping_timestamp
FROM named
"""
