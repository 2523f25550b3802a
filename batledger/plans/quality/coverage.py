"""Completeness of counting stats by league and season, showing where rates can be computed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from batledger.schemas import COUNTS, LEAGUE_SEASON_KEY
from batledger.sources.datasets import Datasets


def compute_count_coverage(seasons: DataFrame) -> DataFrame:
    """Return one profile row per league, season and stat, aggregating before unpivoting."""
    profiles = array(*map(_profile_column, COUNTS)).alias("profiles")
    league_profiles = seasons.groupBy(*LEAGUE_SEASON_KEY).agg(profiles)
    return league_profiles.select(*LEAGUE_SEASON_KEY, inline("profiles"))


def _profile_column(count: str) -> Column:
    row_count = F.count("*")
    non_null_count = F.count(count)
    return struct(
        lit(count).alias("stat"),
        row_count.alias("seasons"),
        (row_count - non_null_count).alias("null_rows"),
        count_if(col(count) == 0).alias("zero_rows"),
        F.min(count).alias("min_value"),
        F.max(count).alias("max_value"),
        (non_null_count / row_count).alias("known_share"),
    )


def stat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counting stat's null count, zero count and range, per league and season."""
    return compute_count_coverage(Datasets(spark, data_dir).seasons)
