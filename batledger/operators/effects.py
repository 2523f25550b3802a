"""Ridge regression on two crossed factors: high-cardinality members and their groups.

Minimizes `sum(weight * (value - member effect - group effect) ** 2)` plus `penalty` times the
sum of all squared effects. Given the group effects, each member effect has a closed form, so the
member effects can be eliminated, leaving a linear system over the groups.

Spark aggregates that system in one pass over the members. It has one entry per pair of groups
that share a member, so it does not grow with the member count. It is solved by conjugate gradient.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, sqrt, struct

from batledger.sources.scratch import materialize

_TOLERANCE = 1e-13


def fit_group_effects(
    df: DataFrame, member: str, group_key: list[str], penalty: float
) -> DataFrame:
    """Fit the model and return the `effect` of each group.

    `df` is scanned several times. It must have one row per member and group, with the summed
    `weight` and the summed `weighted_value`.
    """
    member_totals = materialize(
        df.groupBy(member).agg(
            (F.sum("weight") + penalty).alias("member_weight"),
            F.sum("weighted_value").alias("member_value"),
        )
    )
    df = df.join(member_totals, member)
    member_contribution = (
        F.col("weight") / F.col("member_weight") * F.col("member_value")
    )
    system = (
        df.groupBy(*group_key)
        .agg(
            (F.sum("weight") + penalty).alias("diagonal"),
            F.sum(F.col("weighted_value") - member_contribution).alias("target"),
        )
        .toArrow()
    )

    def create_group_df(name: str, values: np.ndarray) -> DataFrame:
        table = system.select(group_key).append_column(name, pa.array(values))
        return df.sparkSession.createDataFrame(table)

    scaled_weight = (F.col("weight") / sqrt("member_weight")).alias("load")
    a, b = F.col("a"), F.col("b")
    couplings = (
        df.join(
            create_group_df("slot", np.arange(len(system), dtype=np.int32)), group_key
        )
        .groupBy(member)
        .agg(collect_list(struct("slot", scaled_weight)).alias("loads"))
        .select("loads", explode("loads").alias("a"))
        .select(a, explode("loads").alias("b"))
        .filter(a.slot <= b.slot)
        .groupBy(a.slot.alias("row"), b.slot.alias("column"))
        .agg(F.sum(a.load * b.load))
        .toArrow()
    )
    inputs = (*couplings.columns, system["diagonal"], system["target"])
    return create_group_df(
        "effect", _solve_conjugate_gradient(*(col.to_numpy() for col in inputs))
    )


def _solve_conjugate_gradient(
    rows: np.ndarray,
    columns: np.ndarray,
    upper: np.ndarray,
    diagonal: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve `(diagonal - C) x = rhs` by preconditioned CG, given symmetric C's `upper` triangle."""
    upper = np.where(rows == columns, upper / 2, upper)
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = rhs @ direction
    while error > initial_error * _TOLERANCE**2:
        matvec = diagonal * direction
        for row_idx, col_idx in ((rows, columns), (columns, rows)):
            matvec -= np.bincount(row_idx, upper * direction[col_idx], len(rhs))
        step = error / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
