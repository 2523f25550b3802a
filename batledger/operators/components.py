"""Connected components by iterative graph contraction.

Edges are range-partitioned into tasks of bounded size, which also splits up high-degree nodes.
Each task finds its local components. Nodes that span partitions link those components, forming a
much smaller graph that is contracted recursively. Roots are chosen by hash, so the number of
iterations is logarithmic in the graph's size rather than growing with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    size,
    sort_array,
    substr,
    to_json,
    xxhash64,
)

from batledger.operators.sizing import compute_partition_count
from batledger.sources.scratch import materialize, snapshot

EDGES_PER_TASK = 1_000_000

_MIN_EDGES_PER_TASK = 20_000

# Members and groups are nodes in one bipartite graph; the prefixes prevent ID collisions.
_MEMBER, _GROUP = "m", "g"


def find_member_components(
    memberships: DataFrame,
    member_col: str,
    group_cols: list[str],
    edges_per_task: int | None = None,
) -> DataFrame:
    """Label each member with its `component`: the smallest member reachable via shared groups."""
    edges = memberships.select(
        concat(
            lit(_GROUP), to_json(array(*(col(c).cast("string") for c in group_cols)))
        ),
        concat(lit(_MEMBER), member_col),
    ).toDF("a", "b")
    roots = find_connected_components(edges, edges_per_task)
    members = roots.filter(col("node").startswith(_MEMBER)).select(
        substr("node", lit(len(_MEMBER) + 1)).alias(member_col), "root"
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min(member_col).alias("component"))
    )
    return members.join(component_ids, "root").drop("root")


def find_connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to the `root` of its connected component."""
    return _find_roots(edges, edges.count(), edges_per_task or EDGES_PER_TASK, depth=0)


def _find_roots(
    edges: DataFrame, edge_count: int, edges_per_task: int, depth: int
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    num_partitions = compute_partition_count(
        edges.sparkSession, edge_count, edges_per_task, _MIN_EDGES_PER_TASK
    )
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.repartition(1)
    )
    ranked = partitioned.withColumns(
        {f"{endpoint}_rank": xxhash64(endpoint, lit(depth)) for endpoint in "ab"}
    )
    local_roots = ranked.mapInArrow(
        _find_local_components, f"node {node_type}, root {node_type}"
    )
    if num_partitions == 1:
        return materialize(local_roots)

    # The collected set is bounded: a node has at most one root per partition.
    roots_by_node = local_roots.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )
    nodes = snapshot(roots_by_node, links=F.sum(size("roots") - 1))
    first_root = col("roots")[0]
    parents = nodes.rows.select("node", first_root.alias("root"))
    if not nodes.measured["links"]:
        return parents
    root_edges = nodes.rows.select(first_root.alias("a"), explode("roots").alias("b"))
    with snapshot(
        root_edges.filter(col("a") != col("b")).distinct(), size=count("*")
    ) as contracted:
        global_roots = _find_roots(
            contracted.rows, contracted.measured["size"], edges_per_task, depth + 1
        )
    with nodes:
        resolved = parents.join(global_roots.toDF("root", "top"), "root", "left")
        return materialize(
            resolved.select("node", coalesce("top", "root").alias("root"))
        )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    # Union-find: link roots to lower adjacent roots and compress paths until no edge spans trees.
    parent = np.arange(len(ranks))
    while (roots_differ := parent[a] != parent[b]).any():
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})
