"""Functions for cleaning, summarising and truncating article text."""

import html
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_substr,
    rint,
    rtrim,
    signum,
    split,
    substring,
    when,
)

from presslake.functions.batches import map_values
from presslake.functions.values import let
from presslake.schemas import STRING

CONTENT_LIMIT = 1200
SUMMARY_LIMIT = 500
WORDS_PER_MINUTE = 220

# Truncate an excerpt at a sentence boundary only if that retains at least this percentage of the length limit.
_MIN_EXCERPT_PERCENT = 55

WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The literal character above U+FFFF makes Java's lookbehind step back by whole code points.
WORD_CHARACTER = "[\\w\\p{L}\\p{N}\U00010000]"

# Eight digits already exceed the maximum code point, and Python's int conversion rejects thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def unescape(value: str) -> str:
    """Decode HTML character references once. Invalid code points of any length become U+FFFD."""
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", value))
        if "&" in value
        else value
    )


def clean(value: str) -> str:
    """Unescape HTML and normalise whitespace in a Python string. See ``clean_text`` for the column version."""
    return " ".join(unescape(value).split())


def clean_text(text: Column) -> Column:
    """Decode HTML entities once, collapse whitespace and trim. Null becomes ''.

    Runs in Python because Spark cannot decode HTML entities. The helper also collapses whitespace faster than a regex.
    """
    return coalesce(map_values(clean, STRING, text), lit(""))


def join_text(*parts: Column | str) -> Column:
    """Join the parts with single spaces, treating nulls as ''."""
    return array_join(array(*parts), " ", "")


def summary(cleaned: Column | str, sentences: int = 2) -> Column:
    """Return the leading sentences of cleaned text, up to ``SUMMARY_LIMIT`` characters."""
    segments = split(
        substring(cleaned, 1, SUMMARY_LIMIT), " (?<=[.!?] )", sentences + 1
    )
    return array_join(F.slice(segments, 1, sentences), " ")


def excerpt(cleaned: Column, limit: int = CONTENT_LIMIT) -> Column:
    """Truncate cleaned text to ``limit`` characters, preferring a sentence boundary near the limit.

    Falls back to a word boundary followed by '...'. A limit of zero or less disables truncation.
    """
    if limit <= 0:
        return cleaned
    min_length = -(-limit * _MIN_EXCERPT_PERCENT // 100)

    def truncate(prefix: Column) -> Column:
        sentences = regexp_substr(prefix, lit(rf"(?s)\A.{{{min_length},}}[.!?]"))
        words = coalesce(regexp_substr(prefix, lit(r"(?s)\A.+(?= )")), prefix)
        return coalesce(sentences, concat(words, lit("...")))

    truncated = let(rtrim(substring(cleaned, 1, limit)), truncate)
    return when(length(cleaned) > limit, truncated).otherwise(cleaned)


def word_count(text: Column | str) -> Column:
    """Count words, defined as runs of Unicode letters, digits and underscores."""
    return regexp_count(text, lit(f"{WORD_CHARACTER}+"))


def reading_minutes(words: Column) -> Column:
    """Estimate reading time in whole minutes from a word count: 0 for no words, otherwise at least 1."""
    return let(
        words, lambda count: greatest(signum(count), rint(count / WORDS_PER_MINUTE))
    ).cast("int")
