"""Helpers for adding result columns to DataFrames that may have arbitrary columns, nulls and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from presslake.operators.rows import (
    broadcast_or_salted_join,
    top_n_per_key,
    unique_column_name,
)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any with the same names. The struct is evaluated only once."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    return (
        df.drop(*df.schema[temp_column].dataType.names)
        .select("*", inline(array(temp_column)))
        .drop(temp_column)
    )


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    spread_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``join_key`` to the first column of ``lookup_df`` and add its remaining columns to ``df``.

    If keys may be skewed, set ``spread_by`` to the column to salt by and pass a materialized ``lookup_df``.
    """
    key_column = unique_column_name(df, "key")
    value_column = unique_column_name(df, "found")
    df = df.withColumn(key_column, join_key)
    lookup_df = lookup_df.select(
        lookup_df[0].alias(key_column),
        F.struct(*lookup_df.columns[1:]).alias(value_column),
    )
    if spread_by is None:
        joined = df.join(lookup_df, key_column, how)
    else:
        joined = broadcast_or_salted_join(df, lookup_df, key_column, spread_by, how)
    return with_struct_fields(joined, col(value_column)).drop(key_column, value_column)


def deduplicate_by_id(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per non-null id, keeping the row whose text sorts first (nulls last).

    Ids are usually unique, so check that first: it reads only the id column and avoids shuffling the texts.
    """
    df = df.filter(col(id_column).isNotNull())
    if (
        df.select(col(id_column).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    rank_column = unique_column_name(df, "rank")
    return top_n_per_key(
        df, [id_column], [col(text_column).asc_nulls_last()], 1, rank_column
    ).drop(rank_column)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare host name, without ``www.``. Return null if there is none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return nullif(btrim(regexp_extract(lower(url), pattern, 1), lit(". ")), lit(""))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
