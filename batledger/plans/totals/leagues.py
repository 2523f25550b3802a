"""Batting aggregates by league and other large groups, with subtotals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    grouping_id,
    lit,
    row_number,
    trim,
    upper,
    when,
)

from batledger.functions.columns import all_not_null, total
from batledger.functions.eras import decade
from batledger.functions.people import BATTING_HANDS
from batledger.functions.rates import (
    pooled_ratio,
    pooled_obp,
    pooled_slugging,
    rate_components,
    rates_from_components,
)
from batledger.operators.hot_keys import aggregate_per_player
from batledger.schemas import LEAGUE_SEASON_KEY
from batledger.sources.datasets import Datasets

# Grouping columns for each level of the (yearid, lgid) cube, ordered by grouping ID.
ROLLUP_LEVELS = {
    "league_season": ["yearid", "lgid"],
    "season": ["yearid"],
    "league": ["lgid"],
    "all": [],
}

_SUMMED_COUNTS = ["ab", "hits", "hr"]

UNKNOWN = "unknown"


def compute_league_baselines(batting: DataFrame) -> DataFrame:
    """Compute the OPS+ baselines: on-base percentage and slugging per league and season."""
    return (
        batting.filter(col("lgid").isNotNull())
        .groupBy(*LEAGUE_SEASON_KEY)
        .agg(pooled_obp().alias("lg_obp"), pooled_slugging().alias("lg_slg"))
    )


def compute_league_subtotals(records: DataFrame) -> DataFrame:
    """Aggregate distinct players, counting stats and rates by league and year, with subtotals.

    The `level` column distinguishes subtotals from null leagues. Each player is flagged on one
    row per group, which makes the distinct player count additive. The cube then only has to
    process the small set of pre-aggregated league seasons.
    """
    player_totals = aggregate_per_player(records, _aggregate_with_distinct_flags)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in (*ROLLUP_LEVELS, *_SUMMED_COUNTS, *rate_components())
    ]
    level_index = col("grouping").cast("int")
    return (
        player_totals.groupBy(*LEAGUE_SEASON_KEY)
        .agg(*sum_exprs)
        .cube(*LEAGUE_SEASON_KEY)
        .agg(grouping_id().alias("grouping"), *sum_exprs)
        .select(
            lit(list(ROLLUP_LEVELS))[level_index].alias("level"),
            *LEAGUE_SEASON_KEY,
            array(*ROLLUP_LEVELS)[level_index].alias("players"),
            *_SUMMED_COUNTS,
            *(rate.alias(name) for name, rate in rates_from_components().items()),
        )
    )


def _aggregate_with_distinct_flags(stints: DataFrame) -> DataFrame:
    """Sum stats per player and league season, flagging each player's first row in every group."""
    player_totals = stints.groupBy("playerid", *LEAGUE_SEASON_KEY).agg(
        *(total(name).alias(name) for name in _SUMMED_COUNTS),
        *(
            F.sum(component).alias(name)
            for name, component in rate_components().items()
        ),
    )

    def flag_first_row(group_cols: list[str]) -> Column:
        order_cols = [name for name in LEAGUE_SEASON_KEY if name not in group_cols]
        if not order_cols:
            return lit(1)
        window = Window.partitionBy("playerid", *group_cols).orderBy(*order_cols)
        return (row_number().over(window) == 1).cast("int")

    return player_totals.withColumns(
        {level: flag_first_row(cols) for level, cols in ROLLUP_LEVELS.items()}
    )


def compute_origin_subtotals(seasons: DataFrame, people: DataFrame) -> DataFrame:
    """Cube players, seasons, home runs and batting average by country, batting hand and decade."""
    hand = upper(trim("bats"))
    dimensions = {
        "country": coalesce("birthcountry", lit(UNKNOWN)),
        "hand": when(hand.isin(BATTING_HANDS), hand).otherwise(UNKNOWN),
    }
    has_hits_and_ab = all_not_null(["hits", "ab"])
    is_first_decade = (
        row_number().over(Window.partitionBy("playerid").orderBy("decade")) == 1
    )
    # One row per player and year rules out skew, so the groupBy, window and join share one shuffle.
    player_decades = (
        seasons.repartition("playerid")
        .groupBy("playerid", decade().alias("decade"))
        .agg(
            count("*").alias("seasons"),
            total("hr").alias("hr"),
            *(
                F.sum(when(has_hits_and_ab, col(name))).alias(name)
                for name in ("hits", "ab")
            ),
        )
        .withColumns({"players": lit(1), "newcomers": is_first_decade.cast("int")})
        .join(people, "playerid", "left")
        .withColumns(dimensions)
    )
    # A player has one country and one hand. Across decades, count only the first to avoid duplicates.
    player_count = when(grouping("decade") == 1, F.sum("newcomers")).otherwise(
        F.sum("players")
    )
    sum_cols = ["players", "newcomers", "seasons", "hr", "hits", "ab"]
    return (
        player_decades.groupBy(*dimensions, "decade")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .cube(*dimensions, "decade")
        .agg(
            player_count.alias("players"),
            F.sum("seasons").alias("seasons"),
            F.sum("hr").alias("hr"),
            pooled_ratio("hits", "ab").alias("batting_avg"),
        )
    )


def league_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting totals and rates per league season, per league, per season and overall."""
    return compute_league_subtotals(Datasets(spark, data_dir).records)


def origin_handedness_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting stats by birth country, batting hand and decade, with all subtotals."""
    datasets = Datasets(spark, data_dir)
    return compute_origin_subtotals(datasets.seasons, datasets.people)
