"""Multi-source breadth-first search over members connected by shared groups."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, xxhash64

from batledger.sources.scratch import create_scratch_folder, snapshot


def find_nearest_sources(
    memberships: DataFrame, member: str, group_key: list[str], sources: DataFrame
) -> DataFrame:
    """Return each reachable member's `degrees` and `nearest_source`, using the lowest id on ties.

    One degree is one shared group. Each iteration expands from the frontier to its groups and then
    to their members, aggregating after each hop, so a group of n members costs n rows. Only newly
    reached members are written, and the search runs until none remain. Whenever half of the
    remaining groups have been visited, their memberships are pruned from the search.
    """
    edges, num_groups = _materialize_and_count_groups(
        memberships.select(member, *group_key), group_key
    )
    seeds = sources.select(member, col(member).alias("nearest_source")).distinct()
    layers_folder = create_scratch_folder(edges.sparkSession, "layers")
    min_source = F.min("nearest_source").alias("nearest_source")

    def materialize_layer(layer: DataFrame, degrees: int) -> DataFrame:
        folder = layers_folder / f"degrees={degrees}"
        layer.write.parquet(folder.path)
        return folder.read_parquet(seeds.schema)

    previous_frontier, frontier, visited = (
        seeds.limit(0),
        materialize_layer(seeds, 0),
        [],
    )
    for degrees in count(1):
        frontier_groups = (
            edges.join(frontier, member).groupBy(*group_key).agg(min_source)
        )
        if visited:
            frontier_groups = frontier_groups.join(
                visited[-1].rows, group_key, "left_anti"
            )
        groups = snapshot(frontier_groups, found=F.count("*"))
        if not groups.measured["found"]:
            break
        # The graph is undirected, so a neighbour is either new or in one of the last two layers.
        neighbours = edges.join(groups.rows, group_key).groupBy(member).agg(min_source)
        new_members = neighbours.join(
            frontier.union(previous_frontier), member, "left_anti"
        )
        previous_frontier = frontier
        frontier = materialize_layer(new_members, degrees)
        visited.append(groups)
        if 2 * sum(step.measured["found"] for step in visited) >= num_groups:
            visited_df = reduce(DataFrame.union, (step.rows for step in visited))
            edges, num_groups = _materialize_and_count_groups(
                edges.join(visited_df, group_key, "left_anti"), group_key
            )
            visited = []
    return layers_folder.read_parquet(seeds.schema).select(
        member, "degrees", "nearest_source"
    )


def _materialize_and_count_groups(
    edges: DataFrame, group_key: list[str]
) -> tuple[DataFrame, int]:
    materialized = snapshot(edges, groups=approx_count_distinct(xxhash64(*group_key)))
    return materialized.rows, materialized.measured["groups"]
