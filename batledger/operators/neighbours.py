"""Exact k nearest neighbours of low-dimensional vectors.

A k-d tree built from a bounded sample partitions the space into cells with similar point counts.
Each query vector first computes an upper bound on its neighbour distance within its own cell, then
searches only the cells within that radius. Each task also uses a k-d tree to search within a cell.
Duplicate vectors are queried only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, when

from batledger.operators.keys import top_n_by_row_number
from batledger.operators.sizing import compute_partition_count
from batledger.schemas import INT
from batledger.sources.scratch import materialize, snapshot

CELL_POINTS = 50_000

_LEAF_POINTS = 256
_SAMPLE_PER_CELL = 16
_DISTANCES_PER_BATCH = 2**16

# Prevents floating-point error from excluding a neighbour that lies exactly on the radius.
_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class _Tree:
    """Median-split k-d tree. `cuts` maps each non-leaf node to (axis, split value, left child)."""

    cuts: dict[int, tuple[int, float, int]]

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> "_Tree":
        splits, stack = {}, [(0, points)]
        while stack:
            node, subset = stack.pop()
            if len(subset) <= leaf_size or not np.ptp(subset, axis=0).any():
                continue
            axis = int((subset - subset[0]).var(axis=0).argmax())
            values = subset[:, axis]
            split = max(np.median(values), values[values > values.min()].min())
            left = 2 * len(splits) + 1
            splits[node] = axis, split, left
            stack += [
                (left, subset[values < split]),
                (left + 1, subset[values >= split]),
            ]
        return cls(splits)

    def reach(
        self, points: np.ndarray, radius: np.ndarray | None = None
    ) -> dict[int, np.ndarray]:
        """Map each leaf to the indices of the points inside it or within their `radius` of it."""
        indices_by_leaf = {}
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, idx, gaps = stack.pop()
            if not len(idx):
                continue
            if node not in self.cuts:
                indices_by_leaf[node] = idx
                continue
            axis, split, left = self.cuts[node]
            offset = points[idx, axis] - split
            for child, mask in ((left, offset < 0), (left + 1, offset >= 0)):
                child_gaps = gaps.copy()
                if radius is not None:
                    child_gaps[~mask, axis] = offset[~mask]
                    mask = (
                        np.linalg.norm(child_gaps, axis=1)
                        <= radius[idx] * _TOLERANCE_FACTOR
                    )
                stack.append((child, idx[mask], child_gaps[mask]))
        return indices_by_leaf


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_points: int | None = None
) -> DataFrame:
    """Find the `k` nearest neighbours of each point, given its string `id` and `vector`.

    Returns `id`, `place`, `neighbour` and Euclidean `distance`. Ties are broken by neighbour id.
    """
    # Results include the query vector itself, so at most k + 1 of its duplicates can be selected.
    limit = k + 1
    targets = snapshot(
        top_n_by_row_number(points.select("id", "vector"), ["vector"], ["id"], limit),
        vectors=F.count(when(col("place") == 1, 1)),
    )
    distinct_df = targets.rows.filter(col("place") == 1)
    tree = _build_cell_tree(
        distinct_df, targets.measured["vectors"], cell_points or CELL_POINTS
    )

    @pandas_udf(INT)
    def assign_cell(vectors: pd.Series) -> pd.Series:
        cell_ids = np.empty(len(vectors), np.int64)
        for leaf, idx in tree.reach(np.stack(vectors)).items():
            cell_ids[idx] = leaf
        return pd.Series(cell_ids)

    def route_queries(target_pdf: pd.DataFrame) -> pd.DataFrame:
        query_pdf = target_pdf.loc[target_pdf["place"] == 1, ["id", "vector"]]
        vectors = np.stack(query_pdf["vector"])
        radius = _search_radius(vectors, np.stack(target_pdf["vector"]), limit)
        return pd.concat(
            query_pdf.iloc[idx].assign(cell=leaf, radius=radius[idx])
            for leaf, idx in tree.reach(vectors, radius).items()
        )

    # Cells are compute-heavy for their size, so fix the partition count to prevent coalescing.
    num_tasks = len(tree.cuts) + 1
    indexed = targets.rows.withColumn("cell", assign_cell("vector")).repartition(
        num_tasks, "cell"
    )
    queries = indexed.groupBy("cell").applyInPandas(
        route_queries, "id string, vector array<double>, cell int, radius double"
    )
    candidates = (
        queries.repartition(num_tasks, "cell")
        .groupBy("cell")
        .cogroup(indexed.groupBy("cell"))
        .applyInPandas(
            lambda query_pdf, target_pdf: _search_cell(query_pdf, target_pdf, limit),
            "seeker string, neighbour string, distance double",
        )
    )
    order = ["distance", "neighbour"]
    nearest = materialize(
        top_n_by_row_number(candidates, ["seeker"], order, limit).drop("place")
    )
    pairs = (
        points.join(distinct_df.select(col("id").alias("seeker"), "vector"), "vector")
        .join(nearest, "seeker")
        .filter(col("id") != col("neighbour"))
    )
    return top_n_by_row_number(pairs, ["id"], order, k).select(
        "id", "place", "neighbour", "distance"
    )


def _build_cell_tree(vectors: DataFrame, count: int, cell_points: int) -> _Tree:
    num_cells = compute_partition_count(
        vectors.sparkSession, count, cell_points, _LEAF_POINTS
    )
    size = num_cells * _SAMPLE_PER_CELL
    sample = (
        vectors.select("vector")
        .sample(min(1.0, size / max(count, 1)), seed=0)
        .collect()
    )
    return _Tree.grow(np.array([row.vector for row in sample]), _SAMPLE_PER_CELL)


def _search_radius(queries: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per query that contains at least `k` targets, or infinity if too few."""
    radius = np.full(len(queries), np.inf)
    if len(targets) < k:
        return radius
    tree = _Tree.grow(targets, _LEAF_POINTS)
    leaves = tree.reach(targets)
    for leaf, idx in tree.reach(queries).items():
        candidates = targets[leaves[leaf]] if len(leaves[leaf]) >= k else targets
        for batch, sq_dist, error in _approx_squared_distances(
            queries, idx, candidates
        ):
            radius[batch] = np.sqrt(np.partition(sq_dist, k - 1)[:, k - 1] + error)
    return radius


def _search_cell(
    query_pdf: pd.DataFrame, target_pdf: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's `k` nearest targets within its search radius."""
    if query_pdf.empty or target_pdf.empty:
        return pd.DataFrame()
    target_pdf = target_pdf.sort_values("id")
    queries = np.stack(query_pdf["vector"])
    targets = np.stack(target_pdf["vector"])
    radius = query_pdf["radius"].to_numpy()
    tree = _Tree.grow(targets, _LEAF_POINTS)
    leaves, matches = tree.reach(targets), []
    for leaf, idx in tree.reach(queries, radius).items():
        for batch, sq_dist, error in _approx_squared_distances(
            queries, idx, targets[leaves[leaf]]
        ):
            within_radius = np.flatnonzero(
                sq_dist <= (radius[batch] ** 2 + error)[:, None]
            )
            row, column = np.divmod(within_radius, sq_dist.shape[1])
            matches.append([batch[row], leaves[leaf][column]])
    query_idx, target_idx = np.hstack(matches)
    distance = np.linalg.norm(queries[query_idx] - targets[target_idx], axis=1)
    candidates = pd.DataFrame(
        {"seeker": query_idx, "neighbour": target_idx, "distance": distance}
    )
    nearest = (
        candidates.iloc[np.lexsort((target_idx, distance))].groupby("seeker").head(k)
    )
    return nearest.assign(
        seeker=query_pdf["id"].to_numpy()[nearest["seeker"]],
        neighbour=target_pdf["id"].to_numpy()[nearest["neighbour"]],
    )


def _approx_squared_distances(
    queries: np.ndarray, query_idx: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query indices, squared distances to `targets`, row error bounds).

    Distances are computed with a single matrix product, which is fast but loses precision.
    """
    target_sq_norms = (targets**2).sum(axis=1)
    target_matrix = np.vstack([-2 * targets.T, target_sq_norms, np.ones(len(targets))])
    batch_size = max(1, _DISTANCES_PER_BATCH // len(targets))
    for start in range(0, len(query_idx), batch_size):
        batch = query_idx[start : start + batch_size]
        query_sq_norms = (queries[batch] ** 2).sum(axis=1)
        query_matrix = np.column_stack(
            [queries[batch], np.ones(len(batch)), query_sq_norms]
        )
        yield batch, query_matrix @ target_matrix, 1e-13 * (
            query_sq_norms + target_sq_norms.max()
        )
