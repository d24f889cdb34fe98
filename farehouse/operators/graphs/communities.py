"""Louvain community detection with simultaneous node moves (Lu et al., "Parallel heuristics for scalable
community detection", 2015).

Graphs are (node, other, weight) rows with integer weights and every edge listed in both directions.
"""

import math
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from farehouse.functions.measures import sum_columns
from farehouse.operators.graphs.labels import (
    label_by_min_node,
    compose_labels,
    relabel_edges,
)
from farehouse.operators.scratch import materialize

# Simultaneous moves can cancel out, so stop after this many consecutive rounds without sufficient gain.
_MAX_STALLED_ROUNDS = 3


class CommunityAssignment(NamedTuple):
    """The community label of each node, and the weighted modularity of that assignment at resolution 1."""

    labels: DataFrame
    modularity: float


def _prepare_graph(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the graph with parallel edges merged and self-loops added, and its nodes as (node, degree, label).

    Each node starts in a singleton community. The self-loop makes its current community one of its candidates.
    """
    with_self_loops = graph.selectExpr(
        "node", "stack(2, other, weight, node, 0L) AS (other, weight)"
    )
    graph = materialize(
        with_self_loops.groupBy("node", "other").agg(*sum_columns("weight"))
    )
    return graph, graph.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn(
        "label", col("node")
    )


def _find_best_moves(
    graph: DataFrame, nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's modularity contribution (`share`), best community (`choice`) and the `gain` from moving there.

    `excess` is the edge weight between a node and a community above the weight expected from their degrees.
    """
    nodes = nodes.join(
        nodes.groupBy("label").agg(F.sum("degree").alias("mass")), "label"
    )
    return (
        graph.join(
            nodes.selectExpr("node AS other", "label AS option", "mass AS option_mass"),
            "other",
        )
        .groupBy("node", "option", "option_mass")
        .agg(
            *sum_columns("weight"),
            expr("sum(if(node = other, weight, 0)) AS own_weight"),
        )
        .join(nodes.withColumn("total", lit(total_weight)), "node")
        # Two singletons would swap labels instead of merging, so they only move to a higher (total degree, label).
        .where("mass > degree OR array(option_mass, option) >= array(mass, label)")
        .selectExpr(
            "*",
            "option = label AS at_home",
            "(weight - degree / total * option_mass) / total AS excess",
            "excess - if(at_home, own_weight - degree / total * degree, 0) / total AS appeal",
        )
        .groupBy("node", "degree", "label")
        .agg(
            expr("max(excess) FILTER (WHERE at_home) AS share"),
            expr("max_by(option, (appeal, at_home, option)) AS choice"),
            expr("2 * (max(appeal) - max(appeal) FILTER (WHERE at_home)) AS gain"),
        )
    )


def _optimize_modularity(
    graph: DataFrame, nodes: DataFrame, total_weight: int, least_gain: float
) -> CommunityAssignment:
    """Move nodes between communities until modularity stops improving, and return the best assignment found."""
    best_modularity, stalled_rounds = -math.inf, 0
    for iteration in count():
        moves = materialize(_find_best_moves(graph, nodes, total_weight))
        modularity, gain = moves.selectExpr("sum(share)", "sum(gain)").first()
        stalled_rounds = (
            0 if modularity >= best_modularity + least_gain else stalled_rounds + 1
        )
        if modularity > best_modularity:
            best_moves = moves
            best_modularity = modularity
            best_gain = gain
        if best_gain < least_gain or stalled_rounds == _MAX_STALLED_ROUNDS:
            return CommunityAssignment(
                best_moves.select("node", "label"), best_modularity
            )
        # Each stalled round halves the fraction of nodes allowed to move at once.
        move_condition = f"pmod(xxhash64(node, {iteration}), {2**stalled_rounds}) = 0"
        nodes = best_moves.selectExpr(
            "node", "degree", f"if({move_condition}, choice, label) AS label"
        )


def communities(graph: DataFrame, least_gain: float = 0.001) -> CommunityAssignment:
    """Assign nodes to communities as (node, community) rows, identifying each community by its minimum node id.

    Nodes are clustered first, then communities are merged repeatedly while modularity improves by at least
    `least_gain`. If any were merged, a final refinement phase lets individual nodes move again.
    """
    graph, nodes = _prepare_graph(graph)
    total_weight = graph.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return CommunityAssignment(label_by_min_node(nodes, "community"), 0.0)
    optimize = partial(
        _optimize_modularity, total_weight=total_weight, least_gain=least_gain
    )
    best = initial = optimize(graph, nodes)
    while True:
        coarse = optimize(
            *_prepare_graph(relabel_edges(graph, best.labels, "node", "other"))
        )
        if coarse.modularity < best.modularity + least_gain:
            break
        best = CommunityAssignment(
            compose_labels(best.labels, coarse.labels), coarse.modularity
        )
    if best is not initial:
        best = optimize(graph, nodes.drop("label").join(best.labels, "node"))
    return CommunityAssignment(
        label_by_min_node(best.labels, "community"), best.modularity
    )
