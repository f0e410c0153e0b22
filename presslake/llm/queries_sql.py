"""DuckDB equivalents of the queries that can be expressed in SQL, written for clarity rather than scale."""

_WORDS_SQL_TEMPLATE = r"coalesce(regexp_extract_all({}, '[^\x20\x09-\x0D]+'), [])"

DOCUMENT_QUALITY_SQL = f"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL_TEMPLATE.format("text")} AS words FROM documents),
windows AS (SELECT doc_id, at_word, words[at_word:at_word + 4] AS run FROM texts, range(1, len(words) - 3) r(at_word)),
repeats AS (
    SELECT doc_id, count(DISTINCT at_word + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) r(step) GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len({_WORDS_SQL_TEMPLATE.format("line")}) > 0 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format("text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS at_word,
        unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS run
    FROM texts
),
removed AS (
    SELECT DISTINCT doc_id, at_word + step AS at_word
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)), range(50) r(step)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY at_word) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS at_word FROM texts)
    ANTI JOIN removed USING (doc_id, at_word) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
