"""Test graph operators, split across many small tasks, against local reference implementations."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from batledger.operators.components import find_member_components
from batledger.operators.pagerank import pagerank
from batledger.operators.separation import find_nearest_sources
from batledger.schemas import INT, TEXT, layout
from tests.support import make_df, session_settings, to_sorted_tuples

MEMBERSHIP_SCHEMA = layout((TEXT, "member"), (INT, "club"))


def make_membership_df(spark, pairs):
    return make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [{"member": member, "club": club} for member, club in pairs],
    )


def make_chain_memberships(names):
    return [
        (name, club)
        for club in range(len(names) - 1)
        for name in names[club : club + 2]
    ]


def distances_from(source, pairs):
    distances, frontier = {source: 0}, {source}
    while frontier:
        clubs = {club for member, club in pairs if member in frontier}
        depth = distances[next(iter(frontier))] + 1
        frontier = {member for member, club in pairs if club in clubs} - set(distances)
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.mark.parametrize("edges_per_task", [150, None])
def test_connected_components_match_bfs_on_skewed_graph(spark, edges_per_task):
    rng = Random(3)
    pairs = make_chain_memberships([f"chain{n:03}" for n in range(200)])
    pairs += [(f"fan{n}", 1000) for n in range(400)] + [
        ("hub", 2000 + n) for n in range(300)
    ]
    pairs += [
        (f"loose{rng.randrange(150)}", rng.randrange(2290, 2440)) for _ in range(200)
    ]
    pairs += [("", 5000), ("é", 5000), ("é", 5000), ("alone", 5001)]
    expected = {}
    for member in sorted({member for member, _ in pairs}):
        if member not in expected:
            expected |= dict.fromkeys(distances_from(member, pairs), member)

    result_df = find_member_components(
        make_membership_df(spark, pairs), "member", ["club"], edges_per_task
    )
    assert to_sorted_tuples(result_df, "member", "component") == sorted(
        expected.items()
    )


def test_nearest_sources_match_bfs_on_chain_and_random_graph(spark):
    rng = Random(4)
    pairs = make_chain_memberships([f"chain{n:02}" for n in range(12)]) + [
        ("cut off", 999)
    ]
    pairs += [(f"m{rng.randrange(80)}", rng.randrange(100, 150)) for _ in range(130)]
    sources = ["chain00", "m1", "m2", "m3", "clubless"]
    paths_by_member = defaultdict(list)
    for source in sources:
        for member, distance in distances_from(source, pairs).items():
            paths_by_member[member].append((distance, source))

    sources_df = make_membership_df(spark, [(source, None) for source in sources])
    result_df = find_nearest_sources(
        make_membership_df(spark, pairs), "member", ["club"], sources_df
    )
    assert to_sorted_tuples(result_df) == sorted(
        (member, *min(paths)) for member, paths in paths_by_member.items()
    )


def test_pagerank_matches_exact_solution_with_multiple_partitions(spark):
    damping, tolerance = 0.85, 1e-10
    rng, num_nodes = Random(5), 40
    weights = np.zeros((num_nodes, num_nodes), int)
    for _ in range(90):
        weights[rng.randrange(30), rng.choice([0, rng.randrange(35)])] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )

    nodes_df = make_df(
        spark, layout((TEXT, "node")), [{"node": f"{n:02}"} for n in range(num_nodes)]
    )
    edges_df = make_df(
        spark,
        layout((TEXT, "src dst"), (INT, "weight")),
        [
            {"src": f"{src:02}", "dst": f"{dst:02}", "weight": weights[src, dst]}
            for src, dst in np.argwhere(weights)
        ],
    )
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        ranks_df = pagerank(nodes_df, edges_df, damping, tolerance)
    scores = [score for _, score in to_sorted_tuples(ranks_df)]
    assert np.abs(scores - expected).sum() <= 2 * tolerance
