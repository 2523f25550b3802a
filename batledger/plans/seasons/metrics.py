"""Read-only queries that each apply one metric or era filter to the stored seasons."""

from pyspark.sql import DataFrame, SparkSession

from batledger.functions import printing, rates
from batledger.operators import shaping
from batledger.sources.datasets import Datasets


def project_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's OPS as a patch containing the key and the target column."""
    ops = rates.obp_all_eras() + rates.slugging()
    return shaping.project_metric(Datasets(spark, data_dir).seasons, "ops", ops)


def filter_modern_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored seasons from 1954 onward."""
    return shaping.filter_modern_era(Datasets(spark, data_dir).seasons)


def filter_early_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored seasons through 1953."""
    return shaping.filter_early_era(Datasets(spark, data_dir).seasons)


def zero_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored seasons with null hits and at-bats filled with 0, as in the report."""
    return shaping.zero_fill_counts(Datasets(spark, data_dir).seasons)


def batting_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's unrounded batting average."""
    seasons = Datasets(spark, data_dir).seasons
    return shaping.project_metric(seasons, "batting_avg", rates.batting_avg())


def slugging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's slugging percentage."""
    return shaping.project_metric(
        Datasets(spark, data_dir).seasons, "slg", rates.slugging()
    )


def obp_modern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-base percentage for seasons from 1954 onward."""
    return shaping.project_metric(
        filter_modern_era(spark, data_dir), "obp", rates.obp_modern()
    )


def obp_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-base percentage for seasons through 1953."""
    return shaping.project_metric(
        filter_early_era(spark, data_dir), "obp", rates.obp_early()
    )


def obp_all_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's on-base percentage, covering both eras in a single scan."""
    return shaping.project_metric(
        Datasets(spark, data_dir).seasons, "obp", rates.obp_all_eras()
    )


def batting_avg_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's batting average rounded to three decimal places."""
    seasons = Datasets(spark, data_dir).seasons
    return shaping.project_metric(
        seasons, "batting_avg", printing.batting_avg_rounded()
    )


def format_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's batting average formatted as in the report."""
    avg_text = printing.format_avg(printing.batting_avg_rounded())
    return shaping.project_metric(
        Datasets(spark, data_dir).seasons, "avg_text", avg_text
    )
