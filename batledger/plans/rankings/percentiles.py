"""League-season slugging percentiles and all-time slugging ranks for regulars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from batledger.functions.rates import slugging
from batledger.operators.hot_keys import transform_with_skew_split
from batledger.operators.sequences import (
    add_window_measures,
    remaining_sum,
    running_sum,
)
from batledger.operators.shaping import filter_regulars
from batledger.schemas import LEAGUE_SEASON_KEY, SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize


def rank_slugging(seasons: DataFrame) -> DataFrame:
    """Compute the exact slugging percentile per league season and the exact all-time rank.

    Both use cumulative counts over the distinct values, joined back to the seasons. This keeps a
    large league or a frequent value from sending all its rows to a single task.
    """
    season_slugging = (
        filter_regulars(seasons)
        .select(*SEASON_KEY, "lgid", slugging().alias("slg"))
        .dropna(subset=["lgid", "slg"])
    )
    value_counts = materialize(
        season_slugging.groupBy(*LEAGUE_SEASON_KEY, "slg").agg(count("*").alias("tied"))
    )
    percentiles = transform_with_skew_split(
        value_counts, LEAGUE_SEASON_KEY, _compute_league_percentiles
    )
    return (
        season_slugging.join(materialize(percentiles), [*LEAGUE_SEASON_KEY, "slg"])
        .join(materialize(_compute_all_time_ranks(value_counts)), "slg")
        .select(*SEASON_KEY, "lgid", "slg", "peers", "percentile", "all_time_place")
    )


def _compute_league_percentiles(value_counts: DataFrame, is_hot: bool) -> DataFrame:
    measures = {"at_most": running_sum("tied"), "at_least": remaining_sum("tied")}
    cumulative_counts = add_window_measures(
        value_counts, LEAGUE_SEASON_KEY, ["slg"], is_hot, **measures
    )
    count_below = col("at_most") - col("tied")
    peer_count = count_below + col("at_least")
    percentile = coalesce(try_divide(count_below, peer_count - 1), lit(0.0))
    return cumulative_counts.select(
        *LEAGUE_SEASON_KEY,
        "slg",
        peer_count.alias("peers"),
        percentile.alias("percentile")
    )


def _compute_all_time_ranks(value_counts: DataFrame) -> DataFrame:
    global_counts = value_counts.groupBy("slg").agg(F.sum("tied").alias("tied"))
    cumulative_counts = add_window_measures(
        global_counts, [], ["slg"], are_long=True, at_least=remaining_sum("tied")
    )
    return cumulative_counts.select(
        "slg", (col("at_least") - col("tied") + 1).alias("all_time_place")
    )


def season_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular's league-season slugging percentile and all-time rank."""
    return rank_slugging(Datasets(spark, data_dir).seasons)
