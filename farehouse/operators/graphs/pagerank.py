"""Weighted PageRank accelerated by reduced rank extrapolation (Sidi, "Vector extrapolation methods with applications to
solution of large systems of equations and to PageRank computations", 2008).

One random walk starts at every node and ends on teleport or at a dangling node. Both cases restart uniformly, so a
node's score is its fraction of all visits, and dangling nodes need no separate handling.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.scratch import Scratch, materialize

_STEPS_PER_PASS = 10
# Extrapolation can stall on unusual graphs. After this many passes, use plain power iteration, which always converges.
_EXTRAPOLATED_PASSES = 10


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (`share`) from each `node` to each `target`.

    Every node also gets one zero-probability self-loop, flagged by `stays`.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    prob = (damping * col("weight") / col("leaving")).alias("share")
    transitions = edges.join(out_weights, "source").select(
        col("source").alias("node"), "target", prob, lit(False)
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return nodes.selectExpr(
        "node", "node AS target", "0D AS share", "true AS stays"
    ).union(transitions)


def _run_power_iterations(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run _STEPS_PER_PASS iterations. Return each node's `visits` as an array of the initial value and each iterate."""
    history = expr(
        "first(if(stays, visits, NULL), true) || array(1 + sum(element_at(visits, -1) * share))"
    )
    state = state.select("node", array("visits").alias("visits"))
    for _ in range(_STEPS_PER_PASS):
        state = (
            state.join(transitions, "node")
            .groupBy("target")
            .agg(history)
            .toDF("node", "visits")
        )
    return state


def _residual_gram_matrix(iterates: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the residuals, the differences between consecutive iterates."""
    residuals = iterates.selectExpr(
        *(
            f"visits[{i + 1}] - visits[{i}] AS change_{i}"
            for i in range(_STEPS_PER_PASS)
        )
    )
    sums = residuals.selectExpr(
        *(f"sum({a} * {b})" for a in residuals.columns for b in residuals.columns)
    ).first()
    return np.array([value or 0.0 for value in sums]).reshape(
        _STEPS_PER_PASS, _STEPS_PER_PASS
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights that sum to 1 and minimize the norm of the combined residual."""
    ridge = 1e-14 * gram_matrix.trace() * np.eye(_STEPS_PER_PASS)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(_STEPS_PER_PASS))
    return weights / weights.sum()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Given edges (source, target, weight), return each `node` with its PageRank `score`. Scores sum to 1.

    Runs passes of several iterations until no score's relative change per iteration exceeds `tolerance`.
    """
    transitions = materialize(_build_transitions(edges, damping))
    state = transitions.where("stays").select(
        "node", lit(1 / (1 - damping)).alias("visits")
    )
    transitions = broadcast_if_small(transitions, transitions.count())
    with Scratch() as scratch:
        iterates = scratch.keep(_run_power_iterations(state, transitions))
        for pass_index in count():
            gram_matrix, weights = (
                _residual_gram_matrix(iterates),
                np.eye(_STEPS_PER_PASS)[-1],
            )
            if pass_index < _EXTRAPOLATED_PASSES and gram_matrix[-1, -1] > tolerance**2:
                weights = _solve_extrapolation_weights(gram_matrix)
            weighted_sum = " + ".join(
                f"{weight!r}D * visits[{i}]"
                for i, weight in enumerate(weights.tolist(), start=1)
            )
            state = iterates.selectExpr("node", f"{weighted_sum} AS visits")
            if weights @ gram_matrix @ weights <= tolerance**2:
                scratch.hand_over(iterates)
                return state.select(
                    "node",
                    (col("visits") / state.agg(F.sum("visits")).scalar()).alias(
                        "score"
                    ),
                )
            iterates = scratch.advance(
                iterates, _run_power_iterations(state, transitions)
            )
