"""Extract country, currency, company and person mentions from text as sorted, deduplicated arrays."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    concat,
    exists,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rlike,
    sort_array,
    startswith,
)

from presslake.functions.text import WHITESPACE_PATTERN, WORD_CHARACTER
from presslake.functions.values import let, text_array
from presslake.lexicon import FINANCE, Lexicon

MENTION_LIMIT = 20

_WORD_END = f"(?!{WORD_CHARACTER})"
# Place the lookbehind after the capital letter so it is not evaluated at every position.
_INITIAL_CAPITAL = f"[A-Z](?<!{WORD_CHARACTER}[A-Z])"


def _build_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words)) or '(?!)'})"


def _normalize_mentions(mentions: Column) -> Column:
    return F.slice(sort_array(array_distinct(mentions)), 1, MENTION_LIMIT)


def find_term_matches(text: Column | str, terms: Sequence[str]) -> Column:
    """Return the longest matching term at each word start, lowercased, in one pass for any number of ``terms``."""
    # U+0130 would lowercase to a letter plus a combining mark, and the mark counts as a word boundary.
    lower_text = lower(replace(text, lit("İ"), lit("I")))
    longest_first = sorted(
        {term.lower() for term in terms}, key=lambda term: (-len(term), term)
    )
    pattern = f"[^{WORD_CHARACTER}](?=({_build_alternation(longest_first)}){_WORD_END})"
    return array_distinct(
        regexp_extract_all(concat(lit(" "), lower_text), lit(pattern), 1)
    )


def get_mentioned_terms(term_matches: Column | str, terms: Sequence[str]) -> Column:
    """Return the ``terms``, as spelled, that equal a ``find_term_matches`` result or are a whole-word prefix of one."""

    def is_mentioned(term: Column, matches: Column) -> Column:
        prefix = concat(lower(term), lit(" "))
        return exists(
            matches, lambda match: startswith(concat(match, lit(" ")), prefix)
        )

    return _normalize_mentions(
        let(
            term_matches,
            lambda matches: F.filter(
                text_array(terms), lambda term: is_mentioned(term, matches)
            ),
        )
    )


def companies(text: Column | str, lexicon: Lexicon = FINANCE) -> Column:
    """Extract company names: one to four capitalized words followed by a company suffix."""
    word_tail = "[A-Za-z&.-]++"
    name_tail = f"(?:{WHITESPACE_PATTERN}++[A-Z]{word_tail}){{0,3}}{WHITESPACE_PATTERN}++{_build_alternation(lexicon.company_suffixes)}{_WORD_END}"
    # Consume the first word even if no suffix follows, or 'A.B.C.…' would be rescanned from each letter.
    candidates = regexp_extract_all(
        text, lit(f"{_INITIAL_CAPITAL}{word_tail}(?:{name_tail})?"), 0
    )
    return _normalize_mentions(
        F.filter(
            candidates, lambda candidate: rlike(candidate, lit(WHITESPACE_PATTERN))
        )
    )


def people(text: Column | str, lexicon: Lexicon = FINANCE) -> Column:
    """Extract person names: two or three capitalized words that are not a country and contain no company suffix."""
    pattern = f"{_INITIAL_CAPITAL}[a-z]++(?:{WHITESPACE_PATTERN}++[A-Z][a-z]++){{1,2}}{_WORD_END}"
    names = array_except(
        regexp_extract_all(text, lit(pattern), 0), text_array(lexicon.countries)
    )
    return _normalize_mentions(
        F.filter(
            names,
            lambda name: ~name.rlike(_build_alternation(lexicon.company_suffixes)),
        )
    )
