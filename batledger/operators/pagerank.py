"""Weighted PageRank by accelerated power iteration, using joins and aggregations at any scale.

When dangling nodes distribute their score uniformly, PageRank is the solution of
`mass = 1 + damping * inflow(mass)`, normalized to sum to 1. The residual of the current estimate is
pushed along the edges several times per job, with a single shuffle of the edges. Power iteration
would sum these pushes. Here they are weighted to minimize the residual (restarted GMRES), which
requires only their inner products.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from batledger.sources.scratch import Snapshot, materialize, snapshot

ITERATIONS_PER_JOB = 6

_PUSH_COLUMNS = [f"push_{step}" for step in range(ITERATIONS_PER_JOB + 1)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the `score` of each `node`, given distinct edges `src`, `dst` with positive `weight`.

    The total absolute error of the scores is approximately bounded by `tolerance`.
    """
    outflow = materialize(edges.groupBy("src").agg(F.sum("weight").alias("outflow")))
    transitions = edges.join(outflow, "src").select(
        "src", "dst", damping * F.col("weight") / F.col("outflow"), lit(False)
    )
    # Zero-weight self-loops carry each node's own state through the same join.
    self_loops = nodes.select("node", "node", lit(0.0), lit(True))
    estimate = nodes.select("node", lit(0.0), lit(1.0))
    current = None
    with snapshot(
        transitions.union(self_loops).toDF("node", "dst", "share", "is_loop")
    ) as links:
        while True:
            previous, current = current, _push_residuals(estimate, links.rows)
            if previous:
                previous.discard()
            estimate, error, total_mass = _update_estimate(current)
            if error <= tolerance * (1 - damping) * total_mass:
                return estimate.select(
                    "node", (F.col("mass") / total_mass).alias("score")
                )


def _push_residuals(estimate: DataFrame, links: DataFrame) -> Snapshot:
    """Propagate residuals; snapshot each node's mass and `_PUSH_COLUMNS` with inner `products`."""
    state = estimate.toDF("node", "mass", _PUSH_COLUMNS[0])
    for push, next_push in pairwise(_PUSH_COLUMNS):
        carried = (
            expr(f"sum(if(is_loop, {name}, 0)) AS {name}") for name in state.columns[1:]
        )
        inflow = F.sum(F.col("share") * F.col(push)).alias(next_push)
        state = (
            links.join(state, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(*carried, inflow)
        )
    # Adding a push to the mass reduces the residual by (push - next push).
    terms = [
        _PUSH_COLUMNS[0],
        *(f"({col} - {next_col})" for col, next_col in pairwise(_PUSH_COLUMNS)),
    ]
    products = ", ".join(
        f"coalesce(sum({a} * {b}), 0)" for a in terms[1:] for b in terms
    )
    return snapshot(state, products=expr(f"array({products})"))


def _update_estimate(state: Snapshot) -> tuple[DataFrame, float, float]:
    """Return the next estimate, the L1 norm of its residual and its total mass.

    Least squares can stall where power iteration cannot, so the better of the two is used.
    """
    products = np.reshape(state.measured["products"], (ITERATIONS_PER_JOB, -1))
    fitted = np.linalg.lstsq(products[:, 1:], products[:, 0])[0]
    candidates = [
        _combine_pushes(weights)
        for weights in (fitted.tolist(), [1.0] * ITERATIONS_PER_JOB)
    ]
    sums = (
        struct(F.sum(F.abs(residual)), F.sum(mass)) for mass, residual in candidates
    )
    metrics = [
        (error or 0.0, total or 1.0) for error, total in state.rows.agg(*sums).first()
    ]
    mass, residual = candidates[metrics.index(min(metrics))]
    return state.rows.select("node", mass.alias("mass"), residual), *min(metrics)


def _combine_pushes(weights: Sequence[float]) -> tuple[Column, Column]:
    """Return the mass and residual expressions after applying the weighted pushes."""
    mass = F.col("mass")
    residual = F.col(_PUSH_COLUMNS[0])
    for weight, (push, next_push) in zip(weights, pairwise(map(F.col, _PUSH_COLUMNS))):
        mass = mass + weight * push
        residual = residual - weight * (push - next_push)
    return mass, residual
