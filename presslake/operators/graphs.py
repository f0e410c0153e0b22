"""Graph algorithms on DataFrames: co-occurrence, connected components and PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from presslake.operators.rows import (
    SALT,
    explode_salts,
    salted,
    salted_join,
    collect_salts,
)
from presslake.session import cached, checkpoint_reliably

# Lists up to this length are paired within a single row. Lists produced by the collector never exceed it.
BLOCK_SIZE = 80
# Maximum number of edges a single task holds for one node.
EDGES_PER_TASK = 200_000
_ITERATIONS_PER_CHECKPOINT = 5


def count_co_occurrences(
    lists: DataFrame, eligible: DataFrame | None = None
) -> DataFrame:
    """Count the lists containing each pair ``a < b``, given ``(list_id, members)`` rows of sorted, distinct members.

    Pairs are generated within each list and partially aggregated before the shuffle, so frequent members
    do not cause skew. Lists are never truncated: an oversized list is filtered to its ``eligible``
    members (column ``member``), if given, and paired block by block across multiple tasks.
    """
    pairs = (
        lists.filter(f"size(members) BETWEEN 2 AND {BLOCK_SIZE}")
        .selectExpr("members", "posexplode(members) AS (at, a)")
        .selectExpr("a", "explode(slice(members, at + 2, size(members))) AS b")
    )
    oversized_lists = lists.filter(f"size(members) > {BLOCK_SIZE}")
    if not oversized_lists.isEmpty():
        pairs = pairs.union(_generate_pairs_by_block(oversized_lists, eligible))
    return pairs.groupBy("a", "b").agg(expr("count(*) AS pair_count"))


def _generate_pairs_by_block(lists: DataFrame, eligible: DataFrame | None) -> DataFrame:
    members = lists.selectExpr("list_id", "posexplode(members) AS (at, member)")
    if eligible is not None:
        members = members.join(eligible, "member", "semi")
    blocks = members.groupBy("list_id", expr(f"at DIV {BLOCK_SIZE}")).agg(
        collect_list("member")
    )
    block_pairs = (
        blocks.toDF("list_id", "i", "left")
        .join(blocks.toDF("list_id", "j", "right"), "list_id")
        .filter("i <= j")
    )
    num_partitions = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = block_pairs.repartition(num_partitions, "list_id", "i", "j")
    return (
        repartitioned.selectExpr("explode(left) AS a", "right")
        .selectExpr("a", "explode(right) AS b")
        .filter("a < b")
    )


def _symmetrize_edges(edges: DataFrame, *keep: str) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *keep)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by a representative node.

    Each iteration contracts every node into its minimum neighbour until no edges remain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Iterations alternate between two orderings: natural order
    collapses a star centred on its minimum node in one step, and a reseeded hash shrinks any path by a constant fraction.
    """
    contractions = []
    edges = checkpoint_reliably(edges.select("a", "b"))
    while not (contractions and edges.isEmpty()):
        directed_edges = salted(_symmetrize_edges(edges), "neighbour")
        contractions.append(
            checkpoint_reliably(
                directed_edges.groupBy("node").agg(
                    _component_representative(len(contractions)), collect_salts()
                )
            )
        )
        # Look up each source node's representative, then group both directions of an edge to relabel its endpoints.
        endpoints = directed_edges.join(explode_salts(contractions[-1]), ["node", SALT])
        contracted_edges = endpoints.groupBy(
            least("node", "neighbour"), greatest("node", "neighbour")
        ).agg(F.min("leader").alias("a"), F.max("leader").alias("b"))
        edges = checkpoint_reliably(
            contracted_edges.filter("a <> b").select("a", "b").distinct()
        )

    labels = contractions.pop().selectExpr("node", "leader AS component")
    for contraction in reversed(contractions):
        propagated = salted_join(
            contraction.select("node", "leader"),
            labels.toDF("leader", "component"),
            "leader",
            "node",
        )
        labels = propagated.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return checkpoint_reliably(labels) if contractions else labels


def _component_representative(iteration: int) -> Column:
    def hashed_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(iteration), column).alias("lot"), col(column).alias("leader")
        )

    if iteration % 2 == 0:
        return F.min(least("node", "neighbour")).alias("leader")
    return F.min(least(hashed_sort_key("node"), hashed_sort_key("neighbour")))[
        "leader"
    ].alias("leader")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    task_links: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the ``degree`` and weighted PageRank ``rank`` of each ``node`` from undirected edges ``(a, b, weight)``.

    Isolated nodes distribute their rank uniformly across all nodes. They all have the same rank, so their
    contribution is computed as a scalar on the driver and no iteration needs a global aggregation.
    """
    directed_edges = salted(
        _symmetrize_edges(checkpoint_reliably(edges), "weight"), "neighbour"
    )
    node_stats = (
        nodes.unionByName(directed_edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("count(neighbour) AS degree"),
            expr("sum(weight) AS strength"),
            collect_salts(),
        )
    )
    # Iterate on numeric IDs instead of names. Shard a high-degree node's edges and replicate its rank to each shard.
    nodes = checkpoint_reliably(
        node_stats.selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"ceil(degree / {task_links}) AS shards",
        )
    )
    node_count, isolated_count = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(degree = 0)"
    ).first()
    salted_nodes = explode_salts(nodes)
    targets = salted_nodes.selectExpr(
        "node AS neighbour", "id AS target", "shards AS target_shards", SALT
    )
    transitions = (
        salted(directed_edges.join(salted_nodes, ["node", SALT]), "node")
        .join(targets, ["neighbour", SALT])
        .selectExpr(
            "id",
            "pmod(xxhash64(target), shards) AS shard",
            "weight / strength AS share",
            "target",
            "explode(sequence(0, target_shards - 1)) AS target_shard",
        )
    )
    base_rank = 1 / node_count
    ranks = nodes.filter("degree > 0").selectExpr(
        "id", "explode(sequence(0, shards - 1)) AS shard"
    )
    ranks = ranks.withColumn("rank", lit(base_rank))
    # Cache the transitions partitioned by source so that each iteration shuffles only partial sums.
    with cached(transitions.repartition("id", "shard")) as transitions:
        for iteration in range(1, iterations + 1):
            base_rank = (
                1 - damping + damping * isolated_count * base_rank
            ) / node_count
            ranks = (
                transitions.join(ranks.hint("shuffle_hash"), ["id", "shard"])
                .groupBy("target", "target_shard")
                .agg(base_rank + damping * expr("sum(rank * share)"))
                .toDF("id", "shard", "rank")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = checkpoint_reliably(ranks)
    ranked = nodes.join(ranks.filter("shard = 0"), "id", "left")
    return ranked.select(
        "node", "degree", coalesce("rank", lit(base_rank)).alias("rank")
    )
