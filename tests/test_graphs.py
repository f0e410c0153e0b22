"""Exercise the large-input code paths of the graph algorithms on small graphs."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from presslake.operators import graphs
from presslake.schemas import LONG, STRING, STRING_ARRAY, record
from tests.support import create_df, collect_sorted_values

pytestmark = pytest.mark.usefixtures("many_tasks")

EDGE_SCHEMA = record(a=STRING, b=STRING, weight=LONG)


def test_co_occurrences_include_all_pairs_when_lists_exceed_block_size(spark):
    names = [f"{i:03d}" for i in range(2 * graphs.BLOCK_SIZE + 5)]
    member_lists = [names, names[::2], names[:3], names[:1], []]
    rows = [
        {"list_id": list_id, "members": members}
        for list_id, members in enumerate(member_lists)
    ]
    pairs = graphs.count_co_occurrences(
        create_df(spark, rows, record(list_id=LONG, members=STRING_ARRAY))
    )
    expected = Counter(
        pair for members in member_lists for pair in combinations(members, 2)
    )
    assert {
        (a, b): count
        for a, b, count in collect_sorted_values(pairs, "a", "b", "pair_count")
    } == expected


def test_connected_components_of_long_chain_and_star(spark):
    chain = [f"c{i}" for i in range(150)]
    star = [f"s{i}" for i in range(50)]
    pairs = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), ("x", "y")]
    edges = create_df(spark, [{"a": a, "b": b} for a, b in pairs], EDGE_SCHEMA).drop(
        "weight"
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_values(
        graphs.connected_components(edges), "node", "component"
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]


def test_page_rank_is_unchanged_when_high_degree_node_is_split(spark):
    num_nodes, iterations = 12, 6
    weighted_edges = [(0, leaf, leaf) for leaf in range(1, 10)] + [(1, 2, 4)]
    adjacency = np.zeros((num_nodes, num_nodes))
    for a, b, weight in weighted_edges:
        adjacency[a, b] = adjacency[b, a] = weight
    adjacency[~adjacency.any(axis=1)] = 1
    transition_matrix = 0.15 / num_nodes + 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    )
    expected = np.linalg.matrix_power(transition_matrix, iterations).mean(axis=0)

    nodes = create_df(
        spark, [{"node": f"{i:02d}"} for i in range(num_nodes)], record(node=STRING)
    )
    edges = create_df(
        spark,
        [
            {"a": f"{a:02d}", "b": f"{b:02d}", "weight": weight}
            for a, b, weight in weighted_edges
        ],
        EDGE_SCHEMA,
    )
    ranks = collect_sorted_values(
        graphs.page_rank(nodes, edges, iterations, task_links=2), "node", "rank"
    )
    assert [rank for _, rank in ranks] == pytest.approx(expected, rel=1e-12)
