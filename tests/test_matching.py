"""Test pair-matching joins against brute-force pairwise comparison."""

from collections import defaultdict
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from batledger.operators import overlaps, spelling, tiling
from batledger.operators.conflicts import find_new_conflicts
from batledger.operators.neighbours import find_nearest_neighbours
from batledger.operators.overlaps import find_shared_groups
from batledger.operators.patches import filter_valid_patches
from batledger.operators.spelling import find_fuzzy_matches
from batledger.plans.networks.teammates import find_teammate_pairs
from batledger.schemas import DOUBLE, INT, TEXT, layout
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    session_settings,
    to_sorted_tuples,
)


@pytest.fixture(autouse=True)
def low_thresholds(monkeypatch):
    """Lower the thresholds so a few hundred rows trigger the skew-handling code paths."""
    monkeypatch.setattr(tiling, "TILE_ROWS", 4)
    monkeypatch.setattr(overlaps, "LONGEST_LIST", 10)
    monkeypatch.setattr(spelling, "SMALL_BLOCK", 40)


@cache
def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fuzzy_matches_equal_brute_force_across_string_lengths(spark):
    rng, alphabet = Random(6), "abé𝒛"

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *alphabet])
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in (1, 3, 7, 15, 16, 17, 18, 19, 40)
    ]
    rows = [
        {
            "id": f"{n:03}",
            "block": int(n % 7 == 0),
            "text": add_typos(rng.choice(base_texts)),
        }
        for n in range(220)
    ]
    expected = [
        (a["id"], b["id"], distance)
        for a, b in combinations(rows, 2)
        if a["block"] == b["block"]
        and (distance := edit_distance(a["text"], b["text"])) <= 2
    ]
    texts_df = make_df(spark, layout((TEXT, "id text"), (INT, "block")), rows)
    assert (
        to_sorted_tuples(find_fuzzy_matches(texts_df, "id", "text", ["block"]))
        == expected
    )


@pytest.mark.parametrize("k", [1, 4])
def test_shared_groups_with_skewed_groups_and_members(spark, k):
    rng = Random(7)
    pairs = [(f"m{rng.randrange(60):02}", rng.randrange(25)) for _ in range(400)]
    pairs += [(f"m{n:02}", club) for n in range(70) for club in (0, 1)]
    pairs += [("everywhere", club) for club in range(40)]
    clubs = defaultdict(set)
    for member, club in pairs:
        clubs[member].add(club)
    shared_by_pair = {
        (a, b): clubs[a] & clubs[b] for a, b in combinations(sorted(clubs), 2)
    }
    expected = [
        (*pair, club)
        for pair, shared in shared_by_pair.items()
        if len(shared) >= k
        for club in shared
    ]

    rows = [{"who": member, "club": club} for member, club in pairs]
    memberships_df = make_df(spark, layout((TEXT, "who"), (INT, "club")), rows)
    assert to_sorted_tuples(
        find_shared_groups(memberships_df, "who", ["club"], k)
    ) == sorted(expected)


def make_stints_df(spark, rows):
    schema = layout((TEXT, "playerid"), (INT, "yearid"), (TEXT, "teamid"))
    return make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


@pytest.mark.parametrize("longest_list", [3, 14, 100])
def test_teammate_pairs_ignore_duplicates_and_nulls(spark, monkeypatch, longest_list):
    monkeypatch.setattr(overlaps, "LONGEST_LIST", longest_list)
    rows = [
        (player, year, "X")
        for player in ("a", "b", "", None)
        for year in range(2000, 2006)
    ]
    rows += [("a", year, "X") for year in range(2000, 2006)] * 2
    rows += [(player, 2000, "Y") for player in "abc"]
    # Five shared rosters in four seasons fall below the minimum, regardless of duplicate rows.
    rows += [("c", year, "X") for year in range(2000, 2004)] * 2
    rows += [
        (player, *roster) for player in "abc" for roster in ((1999, None), (None, "X"))
    ]
    assert to_sorted_tuples(find_teammate_pairs(make_stints_df(spark, rows))) == [
        ("", "a", 6, 2000, 2005, 1),
        ("", "b", 6, 2000, 2005, 1),
        ("a", "b", 6, 2000, 2005, 2),
    ]
    assert find_teammate_pairs(make_stints_df(spark, [])).isEmpty()


def test_teammate_pairs_shuffle_once_for_lists_and_once_for_aggregation(spark):
    rows = [(player, year, "X") for player in "abcdefghi" for year in range(2000, 2008)]
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        pairs_df = find_teammate_pairs(make_stints_df(spark, rows))
        shuffles = [
            line
            for line in get_physical_plan(pairs_df).splitlines()
            if "- Exchange" in line
        ]
        assert to_sorted_tuples(pairs_df, "seasons") == [(8,)] * 36
    assert sum("_row" in line for line in shuffles) == 1
    assert sum("first" in line for line in shuffles) == 1


@pytest.mark.parametrize("size", [1, 4, 5, 30])
def test_tiled_self_join_emits_each_pair_once(spark, size):
    df = spark.range(size).select("id", lit("key"), lit(size))
    left_df, right_df = (df.toDF(side, "key", "size") for side in "ab")
    joined_df = tiling.tiled_join(left_df, right_df, ["key"], "size", same_rows=True)
    assert to_sorted_tuples(joined_df) == [
        ("key", a, b) for a in range(size) for b in range(size)
    ]


def test_hot_cell_conflicts_match_sql_when_tiled(awkward_data, awkward_dir):
    conflicts_df = find_new_conflicts(
        filter_valid_patches(awkward_data.patches).distinct(), is_new=lit(True)
    )
    assert_matches_sql(conflicts_df, "stream_patch_conflicts", awkward_dir)


def make_point_clouds():
    rng = np.random.default_rng(8)
    skewed_points = np.vstack(
        [rng.normal(size=(1500, 6)), np.zeros((700, 6)), np.full((1, 6), 1e6)]
    )
    return {
        "a third are copies": (skewed_points, 200),
        "ties on a grid": (rng.integers(0, 3, (900, 6)).astype(float), None),
        "cells too small to answer": (rng.normal(size=(40, 2)), 2),
        "fewer points than places": (rng.normal(size=(3, 6)), None),
        "one point": (np.ones((1, 6)), None),
    }


@pytest.mark.parametrize("cloud", make_point_clouds())
def test_nearest_neighbours_are_exact(spark, cloud):
    points, points_per_cell = make_point_clouds()[cloud]
    expected = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbour_indices = [
            j for j in np.argsort(distances, kind="stable")[:6] if j != i
        ][:5]
        for rank, j in enumerate(neighbour_indices, start=1):
            expected.append((f"{i:04}", rank, f"{j:04}", distances[j]))

    rows = [
        {"id": f"{n:04}", "vector": point.tolist()} for n, point in enumerate(points)
    ]
    vectors_df = make_df(
        spark, layout((TEXT, "id"), (ArrayType(DOUBLE), "vector")), rows
    )
    actual = to_sorted_tuples(find_nearest_neighbours(vectors_df, 5, points_per_cell))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
