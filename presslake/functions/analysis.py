"""Article keywords, sentiment, importance and topic. All are computed per row, without a shuffle.

Parameters named ``lower_text`` expect lowercased text, so several functions can share one lowercasing pass.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    contains,
    element_at,
    least,
    lit,
    regexp_extract_all,
    rint,
    size,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from presslake.functions.batches import map_values, stream_values
from presslake.functions.text import clean
from presslake.functions.values import let, text_array
from presslake.lexicon import FINANCE, Lexicon
from presslake.schemas import INT, STRING, STRING_ARRAY, record

TAG_LIMIT = 8
KEYWORD_LIMIT = 15
NEUTRAL_BAND = 0.15

_TOKEN_LENGTH = 3
_TAG_LENGTH = 4
_LETTERS = "a-zÀ-ÿ"
# All these letters are in Latin-1, so a byte translation table tokenizes faster than a regex.
_BLANK_NON_LETTERS = re.sub(f"[^{_LETTERS}]".encode("latin-1"), b" ", bytes(range(256)))
_RANKED_WORDS = ArrayType(record(word=STRING, occurrences=INT))
_PROFILE = record(
    parts=STRING_ARRAY,
    cleaned=STRING_ARRAY,
    tags=STRING_ARRAY,
    keywords=_RANKED_WORDS,
    token_count=INT,
    positive_count=INT,
    negative_count=INT,
)


def tokenize(lower_text: Column | str) -> Column:
    """Extract sequences of three or more Latin letters, in order of appearance."""
    return regexp_extract_all(lower_text, lit(f"[{_LETTERS}]{{{_TOKEN_LENGTH},}}"), 0)


def _count_words(lower_text: str) -> Counter:
    return Counter(
        lower_text.encode("latin-1", "replace")
        .translate(_BLANK_NON_LETTERS)
        .decode("latin-1")
        .split()
    )


def _take_top_words(
    ranked: list[tuple[str, int]],
    min_length: int,
    limit: int,
    stopword_set: frozenset[str],
) -> list[tuple]:
    return list(
        islice(
            (
                (word, n)
                for word, n in ranked
                if len(word) >= min_length and word not in stopword_set
            ),
            limit,
        )
    )


def top_words(
    lower_text: Column, min_length: int, limit: int, stopwords: Sequence[str]
) -> Column:
    """Return the most frequent words as ``(word, occurrences)``, breaking ties by first occurrence.

    Spark has no built-in for element frequencies within an array, and exploding and grouping the words is
    several times slower than this UDF.
    """
    stopword_set = frozenset(stopwords)

    def get_most_frequent(text: str) -> list[tuple[str, int]]:
        return _take_top_words(
            _count_words(text).most_common(), min_length, limit, stopword_set
        )

    return map_values(get_most_frequent, _RANKED_WORDS, lower_text)


def rank_tags(lower_text: Column, lexicon: Lexicon = FINANCE) -> Column:
    return top_words(lower_text, _TAG_LENGTH, TAG_LIMIT, lexicon.stopwords)


def rank_keywords(lower_text: Column, lexicon: Lexicon = FINANCE) -> Column:
    return top_words(lower_text, _TOKEN_LENGTH, KEYWORD_LIMIT, lexicon.stopwords)


def build_word_profile(
    parts: Column, tag_text: Column, lexicon: Lexicon = FINANCE, is_raw: bool = False
) -> Column:
    """Compute all Python-side features of an article's title, subtitle and content from a single word count.

    If ``is_raw`` is set, the text is cleaned first and returned as ``parts``. The struct also contains ``cleaned``
    (the parts after another cleaning pass), ``tags`` (taken from ``tag_text`` unless it is null), ``keywords``
    and the fields of ``count_sentiment_words``.
    """
    stopword_set = frozenset(lexicon.stopwords)
    sentiment_sets = [
        {word for word in terms if len(word) >= _TOKEN_LENGTH}
        for terms in (lexicon.positive, lexicon.negative)
    ]

    def build_profile(parts: list[str | None], tag_text: str | None) -> tuple:
        parts = [clean(part or "") if is_raw else part or "" for part in parts]
        counts = _count_words(" ".join(parts).lower())
        ranked = counts.most_common()
        tag_words = (
            ranked if tag_text is None else _count_words(tag_text.lower()).most_common()
        )
        return (
            parts if is_raw else None,
            [part if is_raw and "&" not in part else clean(part) for part in parts],
            [
                word
                for word, _ in _take_top_words(
                    tag_words, _TAG_LENGTH, TAG_LIMIT, stopword_set
                )
            ],
            _take_top_words(ranked, _TOKEN_LENGTH, KEYWORD_LIMIT, stopword_set),
            sum(n for word, n in ranked if len(word) >= _TOKEN_LENGTH),
            *(
                sum(counts[word] for word in terms & counts.keys())
                for terms in sentiment_sets
            ),
        )

    # Raw input has other fields to clean, and those UDFs should share a Python worker with this one.
    apply_udf = map_values if is_raw else stream_values
    return apply_udf(build_profile, _PROFILE, parts, tag_text)


def count_sentiment_words(
    lower_text: Column | str, lexicon: Lexicon = FINANCE
) -> Column:
    """Return a struct of ``token_count``, ``positive_count`` and ``negative_count``."""

    def build_counts(tokens: Column) -> Column:
        def count_matches(terms: Sequence[str]) -> Column:
            return size(F.filter(tokens, lambda token: token.isin(*terms)))

        return struct(
            size(tokens).alias("token_count"),
            count_matches(lexicon.positive).alias("positive_count"),
            count_matches(lexicon.negative).alias("negative_count"),
        )

    return let(tokenize(lower_text), build_counts)


def sentiment_score(positive: Column, negative: Column) -> Column:
    """Compute net sentiment from positive and negative word counts, from -1 to 1 with two decimal places.

    Scores are scaled by 100 before rounding, so ties are exact in binary and round half to even.
    """
    hundredths = rint(
        try_divide((positive - negative) * 100.0, positive + negative)
    ).cast("int")
    return coalesce(hundredths / 100, lit(0.0))


def sentiment_label(score: Column) -> Column:
    return (
        when(score > NEUTRAL_BAND, "positive")
        .when(score < -NEUTRAL_BAND, "negative")
        .otherwise("neutral")
    )


def importance_score(token_count: Column, sentiment_word_count: Column) -> Column:
    """Return 0.25 plus 1/1200 per token and 1/20 per sentiment word, capped at 1 and rounded to two decimals."""
    scaled_score = token_count + sentiment_word_count * 60.0 + 300
    return least(rint(scaled_score / 12), lit(100.0)) / 100


def classify_topic(lower_text: Column, lexicon: Lexicon = FINANCE) -> Column:
    """Return a struct of the ``topic`` with the most matching keywords (by substring) and its ``topic_score``."""
    topic_names = text_array([lexicon.fallback_topic, *lexicon.topics])
    keyword_lists = array(*map(text_array, [(), *lexicon.topics.values()]))

    def score_topics(text: Column) -> Column:
        return transform(
            keyword_lists,
            lambda terms: size(F.filter(terms, lambda word: contains(text, word))),
        )

    def select_top_topic(scores: Column) -> Column:
        max_score = array_max(scores)
        topic_name = element_at(
            topic_names, array_position(scores, max_score).cast("int")
        )
        return struct(topic_name.alias("topic"), max_score.alias("topic_score"))

    return let(let(lower_text, score_topics), select_top_topic)
