"""Consistency checks across datasets and between releases."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    inline,
    lit,
    struct,
    when,
)

from batledger.functions.columns import all_not_null, total
from batledger.operators.keys import get_current_stints, get_stint_changes
from batledger.schemas import STINT_VALUE_COLUMNS, STINT_KEY, TEAM_SEASON_KEY
from batledger.sources.datasets import Datasets


def find_orphaned_keys(
    records: DataFrame, people: DataFrame, teams: DataFrame, franchises: DataFrame
) -> DataFrame:
    """Find keys missing from the dataset they reference, with the referencing row count for each."""
    debuted_players = people.filter(col("debut").isNotNull())
    batter_ids = records.select("playerid").distinct()
    record_count = countDistinct("record_id")
    row_count = count("*")
    return (
        _count_orphaned_references(
            "no_biography", records, people, ["playerid"], record_count
        )
        .unionByName(
            _count_orphaned_references(
                "no_team_season", records, teams, TEAM_SEASON_KEY, record_count
            )
        )
        .unionByName(
            _count_orphaned_references(
                "no_franchise", teams, franchises, ["franchid"], row_count
            )
        )
        .unionByName(
            _count_orphaned_references(
                "no_batting", debuted_players, batter_ids, ["playerid"], row_count
            )
        )
    )


def _count_orphaned_references(
    kind: str, child: DataFrame, parent: DataFrame, key: list[str], count_expr: Column
) -> DataFrame:
    year = col("yearid") if "yearid" in key else lit(None).cast("int")
    return (
        child.filter(all_not_null(key))
        .join(parent, key, "left_anti")
        .groupBy(col(key[0]).alias("ref_id"), year.alias("yearid"))
        .agg(count_expr.alias("referrers"))
        .select(lit(kind).alias("kind"), "*")
    )


def reconcile_runs(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Find team seasons whose published runs are missing or differ from the sum of player runs."""
    player_totals = (
        stints.filter(col("teamid").isNotNull())
        .groupBy(*TEAM_SEASON_KEY)
        .agg(count("*").alias("stints"), total("runs").alias("player_runs"))
    )
    published_totals = teams.select(
        *TEAM_SEASON_KEY,
        col("runs").alias("team_runs"),
        lit(True).alias("is_published")
    )
    problem = (
        when(col("is_published").isNull(), "no_team_season")
        .when(col("stints") == 0, "no_stints")
        .when(col("team_runs").isNull(), "no_total")
        .when(col("difference") != 0, "mismatch")
    )
    return (
        player_totals.join(published_totals, TEAM_SEASON_KEY, "full")
        .fillna(0, ["stints", "player_runs"])
        .withColumn("difference", col("player_runs") - col("team_runs"))
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .select(
            *TEAM_SEASON_KEY,
            "problem",
            "stints",
            "player_runs",
            "team_runs",
            "difference"
        )
    )


def diff_stints_since(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per value that differs between the stints as of `cutoff` and the latest ones.

    A stint first delivered at or after `cutoff` produces a single row with the column name `*`.
    """
    is_before_cutoff = col("delivered_at") < cutoff
    versions = get_stint_changes(
        records, struct(*STINT_VALUE_COLUMNS), is_before_cutoff
    )
    cell_diffs = [
        _cell_diff(name, col("old")[name], col("new")[name])
        for name in STINT_VALUE_COLUMNS
    ]
    insert_marker = _cell_diff("*", lit(None), lit(None))
    diffs = when(col("old").isNull(), array(insert_marker)).otherwise(
        array(*cell_diffs)
    )
    return versions.select(*STINT_KEY, inline(diffs)).filter(
        (col("column_name") == "*") | ~col("old_value").eqNullSafe(col("new_value"))
    )


def _cell_diff(col_name: str, old_value: Column, new_value: Column) -> Column:
    return struct(
        lit(col_name).alias("column_name"),
        old_value.cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referential integrity violations for players, team seasons and franchises."""
    datasets = Datasets(spark, data_dir)
    return find_orphaned_keys(
        datasets.records, datasets.people, datasets.teams, datasets.franchises
    )


def team_runs_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team seasons where player runs do not sum to the published total."""
    datasets = Datasets(spark, data_dir)
    return reconcile_runs(get_current_stints(datasets.records), datasets.teams)


def release_diff(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2018, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the cell-level diff between the mid-year release and the latest one."""
    return diff_stints_since(Datasets(spark, data_dir).records, cutoff)
