"""Test that skew handling processes hot keys separately without changing results."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id, when

from batledger.catalog import QUERIES
from batledger.operators import hot_keys
from batledger.operators.shaping import conform_to_schema
from batledger.plans.totals.players import aggregate_seasons
from batledger.plans.totals.teams import aggregate_team_seasons
from batledger.schemas import FRANCHISE_SCHEMA, STINT_RECORD_SCHEMA, TEAM_SEASON_SCHEMA
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    session_settings,
    to_sorted_tuples,
)

PER_PLAYER_JOBS = [
    "true_season_totals",
    "career_to_date",
    "peak_five_seasons",
    "stint_collapse_loss",
]
DOWNSTREAM_JOBS = [
    "career_totals",
    "league_rates_rollup",
    "season_leaders",
    "team_season_batting",
]


@pytest.mark.parametrize(
    "hot_key_rows, names",
    [
        (20, PER_PLAYER_JOBS + DOWNSTREAM_JOBS),
        (
            3,
            [
                "midseason_moves",
                "team_flow_rank",
                "stint_revision_history",
                "season_percentiles",
            ],
        ),
    ],
)
def test_queries_match_sql_with_hot_keys(
    spark, awkward_dir, monkeypatch, hot_key_rows, names
):
    def check_query(name):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)

    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", hot_key_rows)
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_settings), ThreadPoolExecutor(
        len(names)
    ) as pool:
        list(pool.map(check_query, names))


@pytest.mark.parametrize("name", PER_PLAYER_JOBS)
def test_per_player_queries_shuffle_once_without_hot_keys(spark, awkward_dir, name):
    assert get_physical_plan(QUERIES[name](spark, awkward_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "most, wanted", [(1, [(False, 200_000), (True, 100_000)]), (0, [(True, 300_000)])]
)
def test_skewed_null_key_is_treated_as_hot(spark, monkeypatch, most, wanted):
    monkeypatch.setattr(hot_keys, "MOST_HOT_KEYS", most)
    skewed_df = spark.range(300_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    flagged_df = hot_keys.transform_with_skew_split(
        skewed_df, ["key"], lambda df, is_hot: df.withColumn("hot", lit(is_hot))
    )
    assert to_sorted_tuples(flagged_df.groupBy("hot").count()) == wanted


def make_skewed_stints(spark, num_players, num_hot_rows):
    """Build one stint per player, plus `num_hot_rows` stints sharing a placeholder player ID."""
    stints_df = spark.range(num_players + num_hot_rows).selectExpr(
        f"if(id < {num_players}, string(id), 'unknown') AS playerid",
        *(
            "2000 AS yearid",
            "int(id) AS stint",
            "'T' AS teamid",
            "4 AS ab",
            "1 AS hits",
        ),
    )
    return conform_to_schema(stints_df, STINT_RECORD_SCHEMA)


@pytest.mark.parametrize("players, unidentified", [(60_000, 0), (120_000, 60_000)])
def test_partition_size_stays_bounded_as_player_count_grows(
    spark, monkeypatch, players, unidentified
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 2000, raising=False)
    totals_df = hot_keys.aggregate_per_player(
        make_skewed_stints(spark, players, unidentified), aggregate_seasons
    )
    partition_stats = to_sorted_tuples(
        totals_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("ab"))
    )
    assert sum(at_bats for _, _, at_bats in partition_stats) == 4 * (
        players + unidentified
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 3000


def test_team_aggregation_bounds_player_partition_size(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 2000, raising=False)
    teams_df = make_df(spark, TEAM_SEASON_SCHEMA, [{"teamid": "T", "yearid": 2000}])
    totals_df = aggregate_team_seasons(
        make_skewed_stints(spark, 60_000, 0),
        teams_df,
        make_df(spark, FRANCHISE_SCHEMA, []),
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(playerid#\d+, (\d+)\)", get_physical_plan(totals_df)
    )
    assert 60_000 / int(num_partitions) < 3000
    assert to_sorted_tuples(totals_df, "players", "ab", "batting_avg") == [
        (60_000, 240_000, 0.25)
    ]


@pytest.mark.parametrize("most_hot_keys", [1, 0])
def test_hot_key_stints_are_split_into_bounded_partitions(
    spark, monkeypatch, most_hot_keys
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(hot_keys, "MOST_HOT_KEYS", most_hot_keys)
    # Vary yearid to mimic a stored column; Spark would optimize a literal out of the key.
    records_df = make_skewed_stints(spark, 1000, 60_000).withColumn(
        "yearid", 2000 + col("stint") % 2
    )
    stints_df = hot_keys.aggregate_per_player(records_df, lambda df: df)
    partition_sizes = to_sorted_tuples(stints_df.groupBy(spark_partition_id()).count())
    assert sum(row_count for _, row_count in partition_sizes) == 61_000
    assert max(row_count for _, row_count in partition_sizes) < 3000


def test_hot_stint_versions_are_partially_deduplicated_before_shuffle(spark):
    versions_df = make_skewed_stints(spark, 0, 61_000).withColumns(
        {
            "record_id": col("stint").cast("long"),
            "hr": when(col("stint") == 60_999, 1),
            "stint": least("stint", lit(999)),
        }
    )
    teams_df = make_df(spark, TEAM_SEASON_SCHEMA, [{"teamid": "T", "yearid": 2000}])
    totals_df = aggregate_team_seasons(
        versions_df, teams_df, make_df(spark, FRANCHISE_SCHEMA, [])
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(totals_df)
    )
    assert to_sorted_tuples(totals_df, "players", "ab", "hr") == [(1, 4000, 1)]
