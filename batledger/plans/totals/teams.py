"""Team batting aggregates and their relationship to postseason results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from batledger.functions.columns import all_not_null, as_long
from batledger.functions.eras import decade
from batledger.functions.rates import (
    RATE_NAMES,
    pooled_slugging,
    rate_components,
    rates_from_components,
)
from batledger.operators.hot_keys import aggregate_per_player
from batledger.operators.keys import get_current_stints
from batledger.schemas import TEAM_SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize


def aggregate_team_seasons(
    records: DataFrame, teams: DataFrame, franchises: DataFrame
) -> DataFrame:
    """Compute batting totals, rates and winning percentage for each team season in `teams`."""
    count_cols = ["ab", "hits", "hr"]
    measures = {name: col(name) for name in count_cols} | rate_components()

    def aggregate_player_totals(stints: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
        return stints.groupBy("playerid", *TEAM_SEASON_KEY).agg(*sum_exprs)

    team_batting = (
        aggregate_per_player(records, aggregate_player_totals)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("players"), *(F.sum(name).alias(name) for name in measures)
        )
        .withColumns(rates_from_components())
    )
    win_pct = try_divide("wins", as_long("wins") + as_long("losses")).alias("win_pct")
    return (
        teams.join(franchises, "franchid", "left")
        .join(team_batting, TEAM_SEASON_KEY, "left")
        .fillna(0, ["players", *count_cols])
        .select(
            *TEAM_SEASON_KEY, "franchname", "players", *count_cols, *RATE_NAMES, win_pct
        )
    )


def compute_slugging_edge(stints: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the share of series won by the higher-slugging team per decade and playoff round."""
    team_slugging = materialize(
        stints.groupBy("yearid", "teamid").agg(pooled_slugging().alias("slg"))
    )
    winners = team_slugging.toDF("yearid", "teamidwinner", "winner_slg")
    losers = team_slugging.toDF("yearid", "teamidloser", "loser_slg")
    return (
        series.distinct()
        .join(winners, ["yearid", "teamidwinner"], "left")
        .join(losers, ["yearid", "teamidloser"], "left")
        .groupBy(decade().alias("decade"), "round_code")
        .agg(
            count("*").alias("series"),
            count_if(all_not_null(["winner_slg", "loser_slg"])).alias("rated"),
            count_if(col("winner_slg") > col("loser_slg")).alias("better_won"),
        )
        .withColumn("better_share", try_divide("better_won", "rated"))
    )


def team_season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team season's batting stats, franchise name and winning percentage."""
    datasets = Datasets(spark, data_dir)
    return aggregate_team_seasons(datasets.records, datasets.teams, datasets.franchises)


def postseason_batting_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often the team with the higher regular-season slugging won its series."""
    datasets = Datasets(spark, data_dir)
    return compute_slugging_edge(get_current_stints(datasets.records), datasets.series)
