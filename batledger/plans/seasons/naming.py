"""Seasons enriched with player details."""

from pyspark.sql import DataFrame, SparkSession

from batledger.functions.people import display_name, season_age
from batledger.functions.rates import batting_avg
from batledger.schemas import SEASON_KEY
from batledger.sources.datasets import Datasets


def with_player_details(seasons: DataFrame, people: DataFrame) -> DataFrame:
    """Return each season's team and average with player name, age on June 30 and batting hand."""
    return seasons.join(people, "playerid", "left").select(
        *SEASON_KEY,
        "teamid",
        display_name().alias("name"),
        season_age().alias("age"),
        "bats",
        batting_avg().alias("batting_avg"),
    )


def named_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored season with the player's name, age and batting hand."""
    datasets = Datasets(spark, data_dir)
    return with_player_details(datasets.seasons, datasets.people)
