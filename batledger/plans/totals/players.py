"""Season and career aggregates built from all of a player's stints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, countDistinct, lit

from batledger.functions.columns import all_of
from batledger.functions.eras import is_early_era
from batledger.functions.rates import (
    RATE_OPERANDS,
    batting_avg,
    obp_all_eras,
    ops_plus,
    obp_denominator,
    pooled_rates,
    slugging,
)
from batledger.operators.hot_keys import aggregate_per_player, transform_with_skew_split
from batledger.operators.keys import get_current_stints
from batledger.operators.sequences import add_window_measures, running_sum
from batledger.plans.totals.leagues import compute_league_baselines
from batledger.schemas import (
    COUNTS,
    LEAGUE_SEASON_KEY,
    PLAYER_KEY,
    SEASON_KEY,
    STINT_KEY,
    TEAM_SEASON_KEY,
)
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

NEUTRAL_PARK_FACTOR = 100


def _batting_aggregates() -> list[Column]:
    """Return aggregates for each counting stat (null if never recorded) and the three rates."""
    return [*(F.sum(name).alias(name) for name in COUNTS), *pooled_rates()]


def aggregate_seasons(stints: DataFrame) -> DataFrame:
    """Sum all stints into one row per player and year."""
    return stints.groupBy(*SEASON_KEY).agg(
        count("*").alias("stints"),
        countDistinct("teamid").alias("teams"),
        *_batting_aggregates(),
    )


def aggregate_careers(stints: DataFrame) -> DataFrame:
    """Sum all stints into one row per player. Careers spanning 1954 mix both OBP formulas."""
    return stints.groupBy("playerid").agg(
        F.min("yearid").alias("first_year"),
        F.max("yearid").alias("last_year"),
        countDistinct("yearid").alias("seasons"),
        *_batting_aggregates(),
    )


def compute_running_career_totals(records: DataFrame) -> DataFrame:
    """Compute each player's cumulative at-bats, hits, home runs and average after every stint."""
    count_cols = ["ab", "hits", "hr"]
    running_sums = {"stint_no": running_sum(lit(1))}
    running_sums |= {f"career_{name}": running_sum(name) for name in count_cols}

    def add_running_totals(df: DataFrame, is_hot: bool) -> DataFrame:
        stints = get_current_stints(df).select(*STINT_KEY, *count_cols)
        return add_window_measures(
            stints, PLAYER_KEY, ["yearid", "stint"], is_hot, **running_sums
        )

    return transform_with_skew_split(records, PLAYER_KEY, add_running_totals).select(
        *STINT_KEY,
        *running_sums,
        batting_avg("career_hits", "career_ab").alias("career_avg"),
    )


def compute_park_adjusted_ops_plus(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute league- and park-adjusted OPS+ per season, weighting stints by OBP denominator.

    Only stints with a league, at-bats and valid counting stats are included. A missing park
    factor defaults to neutral.
    """
    has_valid_counts = all_of(col(name) >= 0 for name in RATE_OPERANDS if name != "sf")
    valid_stints = materialize(
        stints.filter(col("lgid").isNotNull() & (col("ab") > 0))
        .filter(has_valid_counts & (is_early_era() | (col("sf") >= 0)))
        .select(*SEASON_KEY, "teamid", "lgid", *RATE_OPERANDS)
    )
    baselines = compute_league_baselines(valid_stints).filter(
        (col("lg_obp") > 0) & (col("lg_slg") > 0)
    )
    park_factors = teams.filter(col("bpf") > 0).select(*TEAM_SEASON_KEY, "bpf")
    base_ops_plus = ops_plus(obp_all_eras(), slugging(), "lg_obp", "lg_slg")
    adjusted_ops_plus = (
        base_ops_plus * NEUTRAL_PARK_FACTOR / coalesce("bpf", lit(NEUTRAL_PARK_FACTOR))
    )
    weight = obp_denominator()
    return (
        valid_stints.join(materialize(baselines), LEAGUE_SEASON_KEY)
        .join(park_factors, TEAM_SEASON_KEY, "left")
        .groupBy(*SEASON_KEY)
        .agg(
            count("*").alias("stints"),
            F.sum(weight).alias("trips"),
            (F.sum(adjusted_ops_plus * weight) / F.sum(weight)).alias("ops_plus"),
        )
    )


def true_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-season totals per player, summing the stints of traded players."""
    return aggregate_per_player(Datasets(spark, data_dir).records, aggregate_seasons)


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career span, counting stat totals and rates."""
    datasets = Datasets(spark, data_dir)
    names = datasets.people.select("playerid", "namelast")
    return names.join(
        aggregate_per_player(datasets.records, aggregate_careers), "playerid", "right"
    )


def career_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's running career totals after every stint."""
    return compute_running_career_totals(Datasets(spark, data_dir).records)


def park_adjusted_ops_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OPS+ for each player season, adjusted for league and home park."""
    datasets = Datasets(spark, data_dir)
    return compute_park_adjusted_ops_plus(
        get_current_stints(datasets.records), datasets.teams
    )
