"""All-pairs shortest paths, computed by running Bellman-Ford from every node at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.scratch import Scratch, materialize

_HOPS_PER_PASS = 4


def _relax_edges(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the shortest paths with one more hop allowed. Only paths `improved` in the last step are extended."""
    best_length = F.min(col("length") + col("step"))
    previous_length = F.min(when(col("step") == 0, col("length")))
    return (
        paths.join(transitions, ["node", "improved"])
        .groupBy("origin", col("target").alias("node"))
        .agg(
            best_length.alias("length"),
            (~best_length.eqNullSafe(previous_length)).alias("improved"),
        )
    )


def _run_relaxation_pass(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    paths = paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "origin"
    )
    for _ in range(_HOPS_PER_PASS):
        paths = _relax_edges(paths, transitions)
    return paths


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost` from each `source` to every other reachable `target`, breaking ties by fewest `hops`.

    `edges` is (source, target, cost) with non-negative integer costs, and is scanned several times. Paths are
    partitioned by origin, so a multi-hop pass needs only one shuffle as long as the edges can be broadcast.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    # Encode length as cost * scale + hops, so that lengths order by cost first and hops second.
    scale = nodes.count() + 1
    out_edges = edges.selectExpr(
        "source AS node", "true AS improved", "target", f"cost * {scale} + 1 AS step"
    )
    self_loops = nodes.select("node", explode(lit([True, False])), "node", lit(0))
    transitions = materialize(out_edges.union(self_loops))
    paths = transitions.where("NOT improved").selectExpr(
        "node AS origin", "node", "0L AS length", "true AS improved"
    )
    transitions = broadcast_if_small(transitions, transitions.count())

    with Scratch() as scratch:
        paths = scratch.keep(_run_relaxation_pass(paths, transitions))
        while not paths.where("improved").isEmpty():
            paths = scratch.advance(paths, _run_relaxation_pass(paths, transitions))
        scratch.hand_over(paths)
    return paths.where("origin != node").selectExpr(
        "origin AS source",
        "node AS target",
        f"length DIV {scale} AS cost",
        f"length % {scale} AS hops",
    )
