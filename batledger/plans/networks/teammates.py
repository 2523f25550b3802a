"""Teammate graph analyses. Teammates share a roster, identified by team and year.

Players are linked through their rosters, which avoids generating every player pair per roster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size

from batledger.operators.components import find_member_components
from batledger.operators.keys import get_current_stints
from batledger.operators.overlaps import find_shared_groups
from batledger.operators.separation import find_nearest_sources
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

ROSTER_KEY = ["yearid", "teamid"]


def _get_roster_memberships(batting: DataFrame) -> DataFrame:
    return batting.filter(col("teamid").isNotNull()).select("playerid", *ROSTER_KEY)


def find_teammate_pairs(stints: DataFrame, min_seasons: int = 5) -> DataFrame:
    """Find pairs of players who shared a roster in at least `min_seasons` distinct years."""
    shared_rosters = find_shared_groups(
        _get_roster_memberships(stints), "playerid", ROSTER_KEY, min_seasons
    )
    # Repartition first: the input is partitioned by roster, so map-side aggregation would only
    # make the rows larger without reducing their number.
    return (
        shared_rosters.repartition("first", "second")
        .groupBy(col("first").alias("player_a"), col("second").alias("player_b"))
        .agg(
            size(collect_set("yearid")).alias("seasons"),
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
            size(collect_set("teamid")).alias("teams"),
        )
        .filter(col("seasons") >= min_seasons)
    )


def find_teammate_components(stints: DataFrame) -> DataFrame:
    """Find each player's connected component, labeled by its smallest playerid, and its size."""
    memberships = materialize(stints.select("playerid", *ROSTER_KEY))
    components = find_member_components(
        _get_roster_memberships(memberships), "playerid", ROSTER_KEY
    )
    null_team_players = (
        memberships.filter(col("teamid").isNull()).select("playerid").distinct()
    )
    isolated_players = null_team_players.join(
        components, "playerid", "left_anti"
    ).select("playerid", col("playerid").alias("component"), lit(1).alias("players"))
    component_sizes = materialize(
        components.groupBy("component").agg(count("*").alias("players"))
    )
    return isolated_players.unionByName(components.join(component_sizes, "component"))


def compute_degrees_of_separation(seasons: DataFrame) -> DataFrame:
    """For each player, find the nearest player active in the latest year and the hop count."""
    latest_year = seasons.agg(F.max("yearid")).scalar()
    sources = seasons.filter(col("yearid") == latest_year).select("playerid")
    nearest_sources = find_nearest_sources(
        _get_roster_memberships(seasons), "playerid", ROSTER_KEY, sources
    )
    return (
        seasons.select("playerid").distinct().join(nearest_sources, "playerid", "left")
    )


def long_time_teammates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of players who were teammates for at least five seasons."""
    return find_teammate_pairs(get_current_stints(Datasets(spark, data_dir).records))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teammate graph's connected components, between which no player ever moved."""
    return find_teammate_components(
        get_current_stints(Datasets(spark, data_dir).records)
    )


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's degrees of separation from the players in the latest stored season."""
    return compute_degrees_of_separation(Datasets(spark, data_dir).seasons)
