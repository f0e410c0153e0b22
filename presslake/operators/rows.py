"""Skew-tolerant helpers for deduplicating, ranking, numbering and joining rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    spark_partition_id,
    xxhash64,
)

from presslake.session import checkpoint_reliably

type Ordering = Sequence[Column | str]

BROADCAST_BYTES = 16 << 20
SALT = "_salt"
# One salt per bit of a long, so that a group's salts fit in a single bitmask.
_SALTS = 64


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Ordering,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark plans a filter on ``row_number`` as a partial group limit before the shuffle, so a hot key shuffles
    at most ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(f"{rank} <= {limit}")


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, the result is deterministic."""
    return top_n_per_key(df, key, order_by, 1, "_first").drop("_first")


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters, lambda functions and Python UDFs do not recompute them.

    The optimiser inlines a projected expression into each of those consumers, repeating the work. A generator
    acts as an optimisation barrier that prevents this.
    """
    if not columns:
        return df
    names = ", ".join(columns)
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def explode_with_position(
    df: DataFrame, keep: Sequence[str], array_col: Column | str
) -> DataFrame:
    """Explode an array of structs into rows with the ``keep`` columns, a 1-based ``position`` and the struct fields."""
    # A non-outer explode would make Spark evaluate each array a second time just to check that it is non-empty.
    exploded = df.select(*keep, posexplode_outer(array_col)).filter("pos IS NOT NULL")
    return exploded.selectExpr(*keep, "pos + 1 AS position", "col.*")


def _range_partition_and_sort(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort rows into range partitions (``_chunk``) and assign consecutive IDs (``_serial``) within each.

    Range boundaries come from sampling, so the result is checkpointed to give all consumers the same partitioning.
    """
    id_columns = {
        "_chunk": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return checkpoint_reliably(df.orderBy(*order_by).withColumns(id_columns))


def with_row_number(
    df: DataFrame, order_by: Ordering, name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number without shuffling to a single partition. The result stays sorted."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_chunk").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_row_id
        preceding_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        name, F.expr(f"_serial + array({offsets_sql})[_chunk]")
    ).drop("_chunk", "_serial")


def with_row_number_per_key(
    df: DataFrame, key: str, order_by: Ordering, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each non-null key, distributing hot keys across tasks."""
    sorted_df = _range_partition_and_sort(df, [key, *order_by])
    partition_stats = sorted_df.groupBy(key, "_chunk").agg(
        F.max("_serial").alias("_last"), count("*").alias("_size")
    )
    running_count = F.sum("_size").over(Window.partitionBy(key).orderBy("_chunk"))
    offsets = partition_stats.select(
        key, "_chunk", (running_count - col("_last")).alias("_shift")
    )
    return sorted_df.join(offsets, [key, "_chunk"]).selectExpr(
        *df.columns, f"_serial + _shift AS {name}"
    )


def compute_salt(*spread_by: Column | str) -> Column:
    return pmod(xxhash64(*spread_by), lit(_SALTS)).cast("int")


def salted(df: DataFrame, spread_by: str) -> DataFrame:
    """Add the ``SALT`` column, hashed from ``spread_by``, to split each key's rows into buckets."""
    return df.withColumn(SALT, compute_salt(spread_by))


def collect_salts() -> Column:
    """Aggregate a group's salts into a bitmask for ``explode_salts``."""
    return F.expr(f"bit_or(shiftleft(1L, {SALT})) AS _salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group's row once per salt recorded by ``collect_salts``, for joining with the salted rows."""
    replicated = groups.withColumn(SALT, F.expr(f"explode(sequence(0, {_SALTS - 1}))"))
    return replicated.filter(f"bit_get(_salts, {SALT}) = 1").drop("_salts")


def with_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    having: str = "true",
    how: str = "inner",
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Groups that have a null key or fail ``having`` are dropped, or get null aggregates if ``how`` is "left".
    ``df`` is read twice.
    """
    salted_df = salted(df, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted_df.groupBy(*key).agg(collect_salts(), *agg_exprs).filter(having)
    return salted_df.join(explode_salts(groups), [*key, SALT], how).drop(SALT)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key, salting ``df`` by ``spread_by`` to split hot keys."""
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, compute_salt(spread_by))
    salted_lookup = salted_df.select(key, salt_col).distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether ``table`` is at most ``BROADCAST_BYTES`` as JSON. This scans it, so prefer a materialised table."""
    return (
        table.selectExpr("nvl(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialised lookup table if it is small enough; otherwise fall back to ``salted_join``."""
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, spread_by, how)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
