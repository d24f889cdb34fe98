"""Tests for graph algorithms with shuffle joins forced, simulating a graph too large to broadcast."""

import random
from itertools import combinations, pairwise

import pytest

from farehouse.operators import graphs, joins
from tests import brute_force
from tests.compare import collect_sorted_tuples
from tests.rows import create_df


@pytest.fixture
def spark(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def edges() -> list[brute_force.Edge]:
    """Return the edges of a graph with a hub, a dangling node, a disconnected component, a cycle and many tied weights."""
    rng = random.Random(5)
    pairs = {(rng.choice([0, rng.randrange(12)]), rng.randrange(12)) for _ in range(70)}
    pairs |= {(3, -1), (90, 91), (91, 90), (2**40, 0)}
    return [(a, b, rng.choice([1, 2, 3, 50])) for a, b in sorted(pairs) if a != b]


def test_pagerank_matches_brute_force(spark, edges):
    edges_df = create_df(
        spark, edges, source="bigint", target="bigint", weight="bigint"
    )
    actual_df = graphs.pagerank(edges_df, damping=0.3, tolerance=1e-6)
    assert dict(actual_df.collect()) == pytest.approx(
        brute_force.pagerank(edges, damping=0.3), abs=1e-6
    )


def test_shortest_paths_minimize_cost_then_hop_count(spark, edges):
    edges_df = create_df(spark, edges, source="bigint", target="bigint", cost="bigint")
    assert collect_sorted_tuples(
        graphs.shortest_paths(edges_df)
    ) == brute_force.shortest_paths(edges)


def test_connected_components_handle_long_permuted_chain_and_hub(spark):
    chain = random.Random(5).sample(range(200), 200)
    edge_pairs = [
        *pairwise(chain),
        *((500, spoke) for spoke in range(400, 500)),
        (-1, -2),
        (-2, -1),
        (900, 900),
    ]
    edge_pairs += [*pairwise(range(2**16 - 5, 2**16 + 5)), (2**16 + 5, 2**16 + 6)]
    actual_df = graphs.connected_components(
        create_df(spark, edge_pairs, a="bigint", b="bigint")
    )
    assert dict(actual_df.collect()) == {
        node: min(component)
        for node, component in brute_force.components(edge_pairs).items()
    }


def test_communities_recover_loosely_connected_cliques(spark):
    cliques = [range(start, start + 5) for start in (0, 10, 20)]
    edges = [(a, b, 9) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 10, 1),
        (11, 21, 1),
    ]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    edges_df = create_df(
        spark, symmetric_edges, node="bigint", other="bigint", weight="bigint"
    )
    labels_df, modularity = graphs.communities(edges_df)
    expected = {node: clique[0] for clique in cliques for node in clique}
    assert dict(labels_df.collect()) == expected
    assert modularity == pytest.approx(brute_force.modularity(edges, expected))


def test_communities_merge_pairs_when_no_single_node_move_improves_modularity(spark):
    clique_edges = [(0, 1, 10), (2, 3, 10), (0, 2, 4), (1, 3, 4), (0, 3, 4), (1, 2, 4)]
    edges = [
        (offset + a, offset + b, weight)
        for offset in (0, 10, 20)
        for a, b, weight in clique_edges
    ]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    labels_df, modularity = graphs.communities(
        create_df(
            spark, symmetric_edges, node="bigint", other="bigint", weight="bigint"
        )
    )
    assert all(community == node // 10 * 10 for node, community in labels_df.collect())
    assert modularity == pytest.approx(2 / 3)
