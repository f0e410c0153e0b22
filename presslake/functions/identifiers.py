"""Article ids, lineage ids and storage paths. All are deterministic, so re-ingestion produces the same values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
)

DIGEST_LENGTH = 6


def source_slug(source: Column | str) -> Column:
    return btrim(regexp_replace(lower(source), "[^a-z0-9]+", "_"), lit("_"))


def article_id(
    source: Column | str,
    url: Column | str,
    timestamp_str: Column | str,
    digest_length: int = DIGEST_LENGTH,
) -> Column:
    """Build an article id of the form ``<source>_<YYYYMMDD>_<URL digest>``.

    Six hex digits start to collide at a few thousand articles per source per day; raise ``digest_length`` at that scale.
    """
    day = replace(substring(timestamp_str, 1, 10), lit("-"))
    return concat_ws(
        "_", source_slug(source), day, substring(sha1(url), 1, digest_length)
    )


def lineage_id(identifier: Column | str) -> Column:
    return concat(lit("lineage_"), substring(sha1(identifier), 1, 12))


def raw_storage_path(
    source: Column | str, timestamp_str: Column | str, identifier: Column | str
) -> Column:
    """Build the storage path ``/bronze/<source>/YYYY/MM/DD/HH/<article id>.json``."""
    hour_partition = translate(substring(timestamp_str, 1, 13), "-T", "//")
    return concat(
        concat_ws("/", lit("/bronze"), source_slug(source), hour_partition, identifier),
        lit(".json"),
    )
