"""Textbook graph algorithms on dense matrices, used as references for the distributed implementations."""

from collections import Counter

import numpy as np

Edge = tuple[int, int, int]


def _build_adjacency_matrix(
    edges: list[Edge], fill_value: float
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix


def pagerank(edges: list[Edge], damping: float = 0.85) -> dict[int, float]:
    nodes, weights = _build_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def shortest_paths(edges: list[Edge]) -> list[tuple[int, int, int, int]]:
    """Return sorted (source, target, cost, hops) tuples, computed with the Floyd-Warshall algorithm."""
    nodes, cost = _build_adjacency_matrix(edges, np.inf)
    hops = np.ones_like(cost)
    for via in range(len(nodes)):
        new_cost = cost[:, [via]] + cost[via]
        new_hops = hops[:, [via]] + hops[via]
        is_shorter = (new_cost < cost) | ((new_cost == cost) & (new_hops < hops))
        cost, hops = np.where(is_shorter, new_cost, cost), np.where(
            is_shorter, new_hops, hops
        )
    return [
        (nodes[a], nodes[b], int(cost[a, b]), int(hops[a, b]))
        for a, b in np.argwhere(cost < np.inf)
        if a != b
    ]


def modularity(edges: list[Edge], community: dict) -> float:
    """Compute the modularity of a community assignment. Each undirected edge must be listed once."""
    total_weight = sum(weight for _, _, weight in edges)
    degrees = Counter()
    for a, b, weight in edges:
        degrees[community[a]] += weight
        degrees[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node
