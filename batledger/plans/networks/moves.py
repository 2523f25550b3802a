"""Player moves between teams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if

from batledger.operators.hot_keys import transform_with_skew_split
from batledger.operators.keys import get_current_stints
from batledger.operators.pagerank import pagerank
from batledger.operators.sequences import add_window_measures, lag_struct
from batledger.schemas import PLAYER_KEY, SEASON_KEY, STINT_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize


def _with_previous_team(
    records: DataFrame,
    partition_cols: list[str],
    get_stints: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each stint's team as `to_team` and the previous stint's team as `from_team`."""
    order_cols = [name for name in STINT_KEY if name not in partition_cols]

    def add_previous_team(df: DataFrame, is_hot: bool) -> DataFrame:
        stints = get_stints(df).select(*STINT_KEY, "teamid")
        return add_window_measures(
            stints, partition_cols, order_cols, is_hot, before=lag_struct("teamid")
        )

    return transform_with_skew_split(records, partition_cols, add_previous_team).select(
        *SEASON_KEY,
        col("before.teamid").alias("from_team"),
        col("teamid").alias("to_team")
    )


def _get_stints_with_team(records: DataFrame) -> DataFrame:
    return get_current_stints(records).filter(col("teamid").isNotNull())


def count_franchise_moves(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Count midseason team changes per pair of franchises. Unknown franchises are null."""
    franchise_lookup = teams.select("yearid", "teamid", "franchid")
    return (
        _with_previous_team(records, SEASON_KEY, get_current_stints)
        .filter(col("from_team") != col("to_team"))
        .join(
            franchise_lookup.toDF("yearid", "from_team", "from_franchid"),
            ["yearid", "from_team"],
            "left",
        )
        .join(
            franchise_lookup.toDF("yearid", "to_team", "to_franchid"),
            ["yearid", "to_team"],
            "left",
        )
        .groupBy("from_franchid", "to_franchid")
        .agg(
            count("*").alias("moves"),
            countDistinct("playerid").alias("players"),
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
        )
    )


def compute_team_pagerank(records: DataFrame) -> DataFrame:
    """Compute each team's inbound and outbound move counts and its PageRank in the move graph."""
    # Keep stints without a team change as zero-weight edges so that every team becomes a node.
    edges = materialize(
        _with_previous_team(records, PLAYER_KEY, _get_stints_with_team)
        .groupBy(col("from_team").alias("src"), col("to_team").alias("dst"))
        .agg(count_if(col("from_team") != col("to_team")).alias("weight"))
    )
    moves_in = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    moves_out = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        pagerank(moves_in.select("node"), edges.filter(col("weight") > 0))
        .join(moves_in, "node")
        .join(moves_out, "node", "left")
        .fillna(0, ["moves_out"])
        .select(col("node").alias("teamid"), "moves_in", "moves_out", "score")
    )


def midseason_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of players who moved midseason between each pair of franchises."""
    datasets = Datasets(spark, data_dir)
    return count_franchise_moves(datasets.records, datasets.teams)


def team_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's PageRank score based on player moves."""
    return compute_team_pagerank(Datasets(spark, data_dir).records)
