"""k-means with multiple restarts, evaluated and refined on the full dataset.

A single initialization can converge to a poor local optimum, so multiple candidates are fitted on
a lightweight coreset (Bachem, Lucic and Krause, KDD 2018). The coreset oversamples outlying points
so that small, distant clusters are not missed. One pass over all points computes every candidate's
cost, and Lloyd's algorithm then runs on all points from the lowest-cost candidate.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    posexplode,
    sqrt,
    xxhash64,
)

SAMPLE_POINTS = 2000
RESTARTS = 24

# Stop when no centre moves by more than this fraction of the RMS point-to-centre distance.
CONVERGENCE_TOLERANCE = 0.005


def k_means(points: DataFrame, k: int, sample_size: int | None = None) -> DataFrame:
    """Cluster rows of `id` and `vector`, adding `cluster` and the `distance` to its centre.

    The vectors should be centred on the origin. All `k` clusters are non-empty unless there are
    fewer than `k` distinct vectors.
    """
    sample, weights = _sample_coreset(points, sample_size or SAMPLE_POINTS)
    if not len(sample):
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    rng = np.random.default_rng(0)
    centres = _select_best_centres(
        points,
        [_fit_candidate_centres(sample, weights, k, rng) for _ in range(RESTARTS)],
    )

    while True:
        assigned = _assign_clusters(points, centres)
        new_centres, converged = _update_centres(assigned, centres)
        if converged:
            distance = sqrt(_squared_distances(new_centres)[col("cluster")])
            return assigned.drop("cost").withColumn("distance", distance)
        centres = new_centres


def _sample_coreset(
    points: DataFrame, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    point_count, squared_norm_sum = points.agg(count("*"), F.sum(squared_norm)).first()
    inclusion_prob = least(
        lit(1.0),
        sample_size
        / 2
        * (1 / max(point_count, 1) + squared_norm / (squared_norm_sum or 1)),
    )
    uniform_hash = xxhash64("id") / 2.0**64 + 0.5
    rows = sorted(
        points.filter(uniform_hash <= inclusion_prob)
        .select("id", "vector", 1 / inclusion_prob)
        .collect()
    )
    return np.array([row[1] for row in rows]), np.array([row[2] for row in rows])


def _select_best_centres(points: DataFrame, candidates: list[np.ndarray]) -> np.ndarray:
    """Return the candidate centres with the lowest sum of squared distances over all points."""
    costs = array(*(array_min(_squared_distances(centres)) for centres in candidates))
    total_costs = (
        points.select(posexplode(costs)).groupBy("pos").agg(F.sum("col").alias("cost"))
    )
    return candidates[total_costs.orderBy("cost", "pos").first().pos]


def _fit_candidate_centres(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with weighted k-means++ and refine them until the cost converges."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(np.subtract.outer(c, x) ** 2 for c, x in zip(centres.T, sample.T))

    centres, sampling_weights = np.empty((0, sample.shape[1])), weights
    for _ in range(k):
        index = rng.choice(
            len(sample),
            p=(
                sampling_weights / sampling_weights.sum()
                if sampling_weights.any()
                else None
            ),
        )
        centres = np.vstack([centres, sample[index]])
        sampling_weights = weights * squared_distances(centres).min(axis=0)

    cost = np.inf
    while True:
        distances = squared_distances(centres)
        cost, previous_cost = weights @ distances.min(axis=0), cost
        if cost >= previous_cost * (1 - 1e-5):
            return centres
        member_weights = (distances.argmin(axis=0) == np.arange(k)[:, None]) * weights
        non_empty = member_weights.any(axis=1)
        centres[non_empty] = (
            member_weights[non_empty]
            @ sample
            / member_weights[non_empty].sum(axis=1, keepdims=True)
        )


def _squared_distances(centres: np.ndarray) -> Column:
    def squared_distance_to(centre: np.ndarray) -> Column:
        diffs = (
            f"(vector[{axis}] - ({value!r}D))"
            for axis, value in enumerate(centre.tolist())
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return array(*map(squared_distance_to, centres))


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    return (
        points.withColumn("_distances", _squared_distances(centres))
        .withColumn("cost", array_min("_distances"))
        .withColumn(
            "cluster", (array_position("_distances", col("cost")) - 1).cast("int")
        )
        .drop("_distances")
    )


def _update_centres(
    assigned: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run one update of Lloyd's algorithm and return the new centres and whether they converged."""
    coordinates = [col("vector")[axis] for axis in range(centres.shape[1])]
    cluster_stats = (
        assigned.groupBy("cluster")
        .agg(
            array(*map(avg, coordinates)).alias("mean"),
            (array(*map(F.min, coordinates)) != array(*map(F.max, coordinates))).alias(
                "is_mixed"
            ),
            F.sum("cost").alias("cost"),
            count("*").alias("size"),
        )
        .collect()
    )
    new_centres = centres.copy()
    new_centres[[row.cluster for row in cluster_stats]] = [
        row.mean for row in cluster_stats
    ]

    empty_clusters = set(range(len(centres))) - {row.cluster for row in cluster_stats}
    splittable_clusters = [row.cluster for row in cluster_stats if row.is_mixed]
    if not splittable_clusters:
        return new_centres, True
    if empty_clusters:
        farthest_point = (
            assigned.filter(col("cluster").isin(splittable_clusters))
            .orderBy(desc("cost"), "id")
            .first()
        )
        new_centres[min(empty_clusters)] = farthest_point.vector
        return new_centres, False
    rms_distance = np.sqrt(
        sum(row.cost for row in cluster_stats) / sum(row.size for row in cluster_stats)
    )
    return (
        new_centres,
        np.linalg.norm(new_centres - centres, axis=1).max()
        <= CONVERGENCE_TOLERANCE * rms_distance,
    )
