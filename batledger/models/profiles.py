"""Career profiles of established batters for similarity search and clustering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop, try_divide, when

from batledger.functions.columns import zero_if_null
from batledger.operators.clustering import k_means
from batledger.operators.neighbours import find_nearest_neighbours
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import snapshot

PROFILE_COUNTS = ["hits", "doubles", "triples", "hr", "bb", "sb"]
MIN_CAREER_AT_BATS = 1000


def build_career_profiles(seasons: DataFrame) -> DataFrame:
    """Return each established batter's `id`, `ab` and `vector` of standardized per-at-bat rates.

    Seasons with a null in any required count are dropped. Zero-variance rates are set to 0.
    """
    rates = (
        try_divide(F.sum(name), F.sum("ab")).alias(name) for name in PROFILE_COUNTS
    )
    careers = snapshot(
        seasons.dropna(subset=["ab", *PROFILE_COUNTS])
        .groupBy(col("playerid").alias("id"))
        .agg(F.sum("ab").alias("ab"), *rates)
        .filter(col("ab") >= MIN_CAREER_AT_BATS),
        means=array(*(zero_if_null(avg(name)) for name in PROFILE_COUNTS)),
        scales=array(*map(_inverse_stddev, PROFILE_COUNTS)),
    )
    scaling_params = zip(
        PROFILE_COUNTS, careers.measured["means"], careers.measured["scales"]
    )
    vector = array(
        *((col(name) - mean) * scale for name, mean, scale in scaling_params)
    )
    return careers.rows.select("id", "ab", vector.alias("vector"))


def _inverse_stddev(rate: str) -> Column:
    return when(F.min(rate) < F.max(rate), 1 / stddev_pop(rate)).otherwise(0.0)


def find_similar_careers(seasons: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact `k` nearest neighbours of each established batter by career profile."""
    neighbours = find_nearest_neighbours(build_career_profiles(seasons), k)
    return neighbours.toDF("playerid", "place", "similar_id", "distance")


def cluster_batters(seasons: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each established batter's `archetype` cluster and the distance to its centre."""
    clustered = k_means(build_career_profiles(seasons), num_clusters).select(
        "id", "ab", "cluster", "distance"
    )
    return clustered.toDF("playerid", "ab", "archetype", "distance")


def similar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar careers for every established batter."""
    return find_similar_careers(Datasets(spark, data_dir).seasons)


def batter_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established batters into four archetypes."""
    return cluster_batters(Datasets(spark, data_dir).seasons)
