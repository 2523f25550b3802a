"""Top-ten leaderboards. Tied players share a rank and are all included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from batledger.functions.columns import total, as_long
from batledger.functions.rates import RATE_NAMES, pooled_rates
from batledger.operators.hot_keys import aggregate_per_player
from batledger.operators.keys import get_current_stints, top_n_by_rank
from batledger.schemas import HEADLINE_COUNTS, LEAGUE_SEASON_KEY, TEAM_SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

# The counting stats that sum to plate appearances.
PLATE_APPEARANCE_COUNTS = ["ab", "bb", "hbp", "sh", "sf"]

# A batter qualifies for a title with 3.1 plate appearances per scheduled game.
QUALIFYING_PA_PER_TEN_GAMES = 31


def _aggregate_player_league_stats(stints: DataFrame) -> DataFrame:
    return (
        stints.filter(col("lgid").isNotNull())
        .groupBy(*LEAGUE_SEASON_KEY, "playerid")
        .agg(sum(map(total, PLATE_APPEARANCE_COUNTS)).alias("pa"), *pooled_rates())
    )


def rank_rate_leaders(
    records: DataFrame, teams: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the top qualified batters in each rate stat, per league and season."""
    scheduled_games = teams.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.max("games").alias("scheduled")
    )
    qualified = (
        aggregate_per_player(records, _aggregate_player_league_stats)
        .join(materialize(scheduled_games), LEAGUE_SEASON_KEY)
        .filter(10 * col("pa") >= QUALIFYING_PA_PER_TEN_GAMES * as_long("scheduled"))
    )
    rates = qualified.unpivot(
        [*LEAGUE_SEASON_KEY, "playerid", "pa"], RATE_NAMES, "metric", "rate"
    )
    leaderboard_key = [*LEAGUE_SEASON_KEY, "metric"]
    leaders = top_n_by_rank(
        rates.filter(col("rate").isNotNull()), leaderboard_key, [desc("rate")], top_n
    )
    return leaders.select(*leaderboard_key, "playerid", "pa", "rate", "place")


def rank_franchise_leaders(
    stints: DataFrame, teams: DataFrame, franchises: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the top players in each headline counting stat for every franchise in `franchises`."""
    totals = (
        stints.join(teams.select(*TEAM_SEASON_KEY, "franchid"), TEAM_SEASON_KEY)
        .groupBy("franchid", "playerid")
        .agg(*(F.sum(name).alias(name) for name in HEADLINE_COUNTS))
        .unpivot(["franchid", "playerid"], HEADLINE_COUNTS, "stat", "total")
        .filter(col("total") > 0)
    )
    return (
        top_n_by_rank(totals, ["franchid", "stat"], [desc("total")], top_n)
        .join(franchises, "franchid")
        .select("franchid", "stat", "playerid", "franchname", "total", "place")
    )


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league season's top ten in batting average, slugging and on-base percentage."""
    datasets = Datasets(spark, data_dir)
    return rank_rate_leaders(datasets.records, datasets.teams)


def franchise_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's all-time top ten in hits, home runs, RBIs and stolen bases."""
    datasets = Datasets(spark, data_dir)
    return rank_franchise_leaders(
        get_current_stints(datasets.records), datasets.teams, datasets.franchises
    )
