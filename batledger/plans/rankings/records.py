"""Progression of each league's single-season records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from batledger.functions.columns import zero_if_null
from batledger.schemas import HEADLINE_COUNTS
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize


def find_record_seasons(seasons: DataFrame) -> DataFrame:
    """Find the seasons that led their league that year and exceeded its previous record.

    The progression is computed from the yearly maximums, one row per year, and then joined back
    to the seasons to identify the record holders.
    """
    stat_values = seasons.filter(col("lgid").isNotNull()).unpivot(
        ["lgid", "yearid", "playerid"], HEADLINE_COUNTS, "stat", "record_value"
    )
    year_window = Window.partitionBy("lgid", "stat").orderBy("yearid")
    prior_years_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    league_records = (
        stat_values.groupBy("lgid", "stat", "yearid")
        .agg(F.max("record_value").alias("record_value"))
        .filter(col("record_value") > 0)
        .withColumn("previous_record", F.max("record_value").over(prior_years_window))
        .filter(col("record_value") > zero_if_null("previous_record"))
        .withColumn("broken_in", lead("yearid").over(year_window))
    )
    return stat_values.join(
        materialize(league_records), ["lgid", "stat", "yearid", "record_value"]
    ).select(
        "lgid",
        "stat",
        "yearid",
        "playerid",
        "record_value",
        "previous_record",
        "broken_in",
    )


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored season that set a league record and the year the record was broken."""
    return find_record_seasons(Datasets(spark, data_dir).seasons)
