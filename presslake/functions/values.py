"""General-purpose column expressions for missing values and arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    sort_array,
    struct,
    transform,
    trim,
)

UNKNOWN = "unknown"


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    Spark's common subexpression elimination does not apply to lambda functions or across conditional branches.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def is_non_empty(text: Column | str) -> Column:
    """Check that ``text`` is neither null nor empty."""
    return isnotnull(nullif(text, lit("")))


def first_non_empty(*columns: Column | str, default: str = "") -> Column:
    """Return the first value that is neither null nor empty, or ``default`` if there is none."""
    return coalesce(*(nullif(column, lit("")) for column in columns), lit(default))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with ``unknown``, leaving empty strings unchanged."""
    return coalesce(text, lit(UNKNOWN))


def coalesce_empty_array(items: Column | str) -> Column:
    return coalesce(items, array())


def text_array(values: Iterable[str]) -> Column:
    """Build an array literal typed as ``array<string>``, even when empty."""
    return lit(list(values)).cast("array<string>")


def remove_blanks(items: Column | str) -> Column:
    """Remove null, empty and space-only elements from an array. Remaining elements are not trimmed."""
    return F.filter(coalesce_empty_array(items), lambda item: trim(item) != "")


def distinct_ignoring_case(items: Column) -> Column:
    """Deduplicate an array case-insensitively, keeping first occurrences in their original order.

    Sorting makes duplicates adjacent, which avoids quadratic time on very long arrays.
    """
    sorted_entries = sort_array(
        transform(
            items,
            lambda item, i: struct(
                lower(item).alias("key"), i.alias("at"), item.alias("item")
            ),
        )
    )
    deduplicated = let(
        sorted_entries,
        lambda entries: F.filter(
            entries, lambda x, i: (i == 0) | (x.key != get(entries, i - 1).key)
        ),
    )
    return array_sort(deduplicated, lambda left, right: left.at - right.at)["item"]
