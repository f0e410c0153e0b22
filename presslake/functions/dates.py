"""Date parsing and formatting. All results are independent of the session time zone.

In function names, ``stamp`` means a UTC timestamp string of the form ``YYYY-MM-DDTHH:MM:SSZ``.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    lit,
    lower,
    lpad,
    make_dt_interval,
    regexp_replace,
    replace,
    rlike,
    split,
    str_to_map,
    timestamp_seconds,
    try_element_at,
    try_to_timestamp,
    unix_seconds,
    upper,
    when,
)

from presslake.functions.values import let

TIMESTAMP_FORMAT = "%Y-%m-%dT%H:%M:%SZ"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_UTC_OFFSET_PATTERN = r"([+-](?:[01]\d|2[0-3]))(?::?([0-5]\d))?"
_ISO8601_PATTERN = (
    r"(\d{4})(-?)(\d\d)\2(\d\d)"
    rf"(?:[Tt ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|{_UTC_OFFSET_PATTERN})?)?"
)
_RFC2822_PATTERN = (
    r"(?i:(?:[a-z]+, ?|(?:mon|tue|wed|thu|fri|sat|sun) )?(\d\d?) ([a-z]+) (\d{4}|\d\d)"
    rf" (\d\d?):(\d\d)(?::(\d\d))?(?: ?{_UTC_OFFSET_PATTERN}| ([a-z]+))?(?: \(.*\))?)"
)
_MONTHS = "january february march april may june july august september october november december".split()

# RFC 2822 time zone abbreviations with a nonzero UTC offset.
_US_TIMEZONE_OFFSETS = "EST:-05,EDT:-04,CST:-06,CDT:-05,MST:-07,MDT:-06,PST:-08,PDT:-07"


def parse_stamp(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DDTHH:MM:SSZ`` string into a timestamp; return null for anything else."""
    return when(rlike(text, lit(_TIMESTAMP_PATTERN)), try_to_timestamp(text))


def _parse_with_regex(
    text: Column | str, pattern: str, parse_groups: Callable[..., Column]
) -> Column:
    """Apply ``parse_groups`` to the capture groups of a full match. All groups are '' if the text doesn't match."""
    group_indices = range(re.compile(pattern).groups)
    joined_groups = regexp_replace(
        text, rf"(?s)\A(?:{pattern}|.*)\z", " ".join(f"${i + 1}" for i in group_indices)
    )
    return let(
        split(joined_groups, " "),
        lambda groups: parse_groups(*(groups[i] for i in group_indices)),
    )


def _build_timestamp(
    date: list[Column],
    time: list[Column],
    fraction: Column,
    offset_hours: Column,
    offset_minutes: Column,
) -> Column:
    """Build a timestamp from date and time parts and a signed UTC offset, all given as strings.

    Return null unless they form a valid timestamp in the years 1 to 9999.
    """
    time_str = concat_ws(":", *(lpad(part, 2, "0") for part in time))
    local_ts = try_to_timestamp(
        concat(concat_ws("-", *date), lit("T"), time_str, lit("."), fraction, lit("Z"))
    )
    offset = concat(offset_hours, lpad(offset_minutes, 2, "0")).cast("int")
    utc_ts = local_ts - make_dt_interval(
        hours=(offset / 100).cast("int"), mins=offset % 100
    )
    min_ts = expr("TIMESTAMP '0001-01-01 00:00:00Z'")
    max_ts = expr("TIMESTAMP '9999-12-31 23:59:59.999999Z'")
    return let(utc_ts, lambda ts: when(ts.between(min_ts, max_ts), ts))


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 calendar date or datetime, assuming UTC if it has no offset; return null if invalid."""

    def parse_groups(
        year,
        _,
        month,
        day,
        hour,
        minute,
        second,
        fraction,
        offset_hours,
        offset_minutes,
    ) -> Column:
        return _build_timestamp(
            [year, month, day],
            [hour, minute, second],
            fraction,
            offset_hours,
            offset_minutes,
        )

    return coalesce(
        parse_stamp(text), _parse_with_regex(text, _ISO8601_PATTERN, parse_groups)
    )


def parse_rfc2822_date(text: Column | str) -> Column:
    """Parse an RFC 2822 date such as ``Fri, 08 May 2026 15:20:20 EST``; return null if invalid."""

    def parse_groups(
        day, month, year, hour, minute, second, offset_hours, offset_minutes, zone
    ) -> Column:
        month_names = ",".join(f"{name[:3]},{name}" for name in _MONTHS)
        month_number = ceil(find_in_set(lower(month), lit(month_names)) / 2)
        full_year = lpad(year, 4, when(year >= "69", "19").otherwise("20"))
        tz_hours = coalesce(
            try_element_at(str_to_map(lit(_US_TIMEZONE_OFFSETS)), upper(zone)),
            offset_hours,
        )
        timestamp = _build_timestamp(
            [full_year, month_number, day],
            [hour, minute, second],
            lit(""),
            tz_hours,
            offset_minutes,
        )
        return when(day != "", timestamp)

    return _parse_with_regex(text, _RFC2822_PATTERN, parse_groups)


def parse_published(cleaned: Column | str) -> Column:
    """Parse a cleaned RFC 2822 or ISO-8601 publication date into a timestamp truncated to whole seconds."""
    return timestamp_seconds(
        unix_seconds(coalesce(parse_rfc2822_date(cleaned), parse_iso(cleaned)))
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    since_epoch = make_dt_interval(secs=unix_seconds(timestamp))
    utc_str = (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")
    return concat(replace(utc_str, lit(" "), lit("T")), lit("Z"))


def published_stamp(cleaned: Column | str) -> Column:
    """Normalize a cleaned RFC 2822 or ISO-8601 date to a UTC timestamp string; return null if invalid."""
    return format_timestamp(parse_published(cleaned))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
