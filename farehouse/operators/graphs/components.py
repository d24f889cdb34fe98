"""Connected components by randomised contraction (Bögeholz et al., "In-database connected component analysis")."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from farehouse.operators.graphs.labels import (
    label_by_min_node,
    compose_labels,
    relabel_edges,
)
from farehouse.operators.scratch import Scratch, materialize

# Runs are detected within blocks of 2^16 ids to bound the size of each sorted window partition.
_BLOCK_BITS = 16


def _runs(edges: DataFrame) -> DataFrame:
    """Label each node with the first id of its run, a sequence of consecutive ids each linked to its predecessor."""
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least("a", "b").alias("lower")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max(col("lower") == col("node") - 1).alias("follows")
    )
    block_window = Window.partitionBy(shiftright("node", _BLOCK_BITS)).orderBy("node")
    run_start = F.max(when(~col("follows"), col("node"))).over(block_window)
    return nodes.select(
        "node", coalesce(run_start, F.min("node").over(block_window)).alias("label")
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the id that has the lowest seeded hash among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(xxhash64(c, lit(seed)).alias("rank"), col(c).alias("id"))
            for c in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.id", "offer.rank").alias("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (a, b), return each `node` with its `component`, identified by the minimum node id.

    Each iteration contracts the nodes that select the same representative. This removes a constant fraction of the
    nodes regardless of topology, so even a long chain takes a logarithmic number of successively smaller iterations.
    The first iteration contracts runs of consecutive ids instead, which resolves most of a graph with time-ordered ids.
    """
    with Scratch() as scratch:
        edges, levels = scratch.keep(edges), []
        while not levels or not edges.isEmpty():
            levels.append(
                scratch.keep(
                    _label_by_min_neighbour(edges, seed=len(levels))
                    if levels
                    else _runs(edges)
                )
            )
            contracted_edges = relabel_edges(edges, levels[-1], "a", "b").where(
                "a != b"
            )
            canonical_edges = contracted_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            edges = scratch.advance(edges, canonical_edges.distinct())
        labels = reduce(lambda acc, level: compose_labels(level, acc), reversed(levels))
        return label_by_min_node(materialize(labels), "component")
