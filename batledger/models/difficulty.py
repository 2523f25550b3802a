"""Estimate the difficulty of each league season, controlling for batter skill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from batledger.functions.rates import has_valid_average, pooled_ratio
from batledger.operators.effects import fit_group_effects
from batledger.operators.hot_keys import aggregate_per_player
from batledger.schemas import LEAGUE_SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import snapshot

# Prior strength, in at-bats, for shrinking players and league seasons toward the overall average.
PRIOR_AT_BATS = 300


def compute_neutral_averages(records: DataFrame) -> DataFrame:
    """Return each league season's raw average and the expected average of a typical batter.

    A stint's average is modelled as the overall average plus a player effect plus a league-season
    effect. Players who appear in multiple league seasons put the effects on a common scale.
    """
    totals = snapshot(
        aggregate_per_player(records, _aggregate_player_league_totals),
        average=pooled_ratio("hits", "ab"),
    )
    overall_avg = totals.measured["average"] or 0.0
    residual_cols = {
        "weight": col("ab"),
        "weighted_value": col("hits") - overall_avg * col("ab"),
    }
    league_effects = fit_group_effects(
        totals.rows.withColumns(residual_cols),
        "playerid",
        LEAGUE_SEASON_KEY,
        PRIOR_AT_BATS,
    )
    return (
        totals.rows.groupBy(*LEAGUE_SEASON_KEY)
        .agg(
            F.sum("stints").alias("stints"), pooled_ratio("hits", "ab").alias("raw_avg")
        )
        .join(league_effects, LEAGUE_SEASON_KEY)
        .withColumn("neutral_avg", overall_avg + col("effect"))
        .drop("effect")
    )


def _aggregate_player_league_totals(stints: DataFrame) -> DataFrame:
    return (
        stints.filter(col("lgid").isNotNull() & has_valid_average())
        .groupBy("playerid", *LEAGUE_SEASON_KEY)
        .agg(
            count("*").alias("stints"),
            F.sum("ab").alias("ab"),
            F.sum("hits").alias("hits"),
        )
    )


def league_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what an average batter would hit in each league and season."""
    return compute_neutral_averages(Datasets(spark, data_dir).records)
