"""Career peaks and streaks. Window inputs have at most one row per player and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, try_divide

from batledger.functions.columns import total, as_long
from batledger.functions.rates import batting_avg, total_bases
from batledger.operators.hot_keys import aggregate_per_player
from batledger.operators.keys import top_n_by_row_number
from batledger.sources.datasets import Datasets

STREAK_AT_BATS = 300


def find_peak_windows(stints: DataFrame, years: int = 5) -> DataFrame:
    """Find each player's span of calendar years with the most total bases (earliest if tied)."""
    season_bases = total_bases(
        total("hits"), total("doubles"), total("triples"), total("hr")
    )
    rolling_window = (
        Window.partitionBy("playerid")
        .orderBy(as_long("yearid"))
        .rangeBetween(0, years - 1)
    )
    rolling_totals = (
        stints.groupBy("playerid", "yearid")
        .agg(season_bases.alias("total_bases"), total("ab").alias("ab"))
        .select(
            "playerid",
            col("yearid").alias("start_year"),
            count("*").over(rolling_window).cast("int").alias("seasons"),
            F.sum("total_bases").over(rolling_window).alias("total_bases"),
            F.sum("ab").over(rolling_window).alias("ab"),
        )
    )
    peaks = top_n_by_row_number(
        rolling_totals, ["playerid"], [desc("total_bases"), "start_year"], 1
    )
    return peaks.drop("place").withColumn("slg", try_divide("total_bases", "ab"))


def find_hitting_streaks(seasons: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive years with at least 300 at-bats and a .300 average."""
    is_qualifying = (col("ab") >= STREAK_AT_BATS) & (
        10 * as_long("hits") >= 3 * as_long("ab")
    )
    # Gaps and islands: the year minus the row number is constant within a streak.
    streak_id = as_long("yearid") - row_number().over(
        Window.partitionBy("playerid").orderBy("yearid")
    )
    return (
        seasons.filter(is_qualifying)
        .withColumn("streak", streak_id)
        .groupBy("playerid", "streak")
        .agg(
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
            count("*").cast("int").alias("seasons"),
            F.sum("ab").alias("ab"),
            F.sum("hits").alias("hits"),
        )
        .filter(col("seasons") > 1)
        .drop("streak")
        .withColumn("batting_avg", batting_avg())
    )


def peak_five_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's best five-year window by total bases."""
    return aggregate_per_player(Datasets(spark, data_dir).records, find_peak_windows)


def season_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaks of consecutive stored seasons in which a player batted .300 or better."""
    return find_hitting_streaks(Datasets(spark, data_dir).seasons)
