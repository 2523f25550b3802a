"""Impact of the season table's conventions: its grain, two averages and two on-base formulas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, when

from batledger.functions.columns import all_of, zero_if_null, total
from batledger.functions.printing import batting_avg_half_up, batting_avg_rounded
from batledger.functions.rates import batting_avg, obp_early, obp_modern, pooled_ratio
from batledger.operators.hot_keys import aggregate_per_player
from batledger.operators.shaping import filter_modern_era, filter_regulars
from batledger.schemas import SEASON_KEY
from batledger.sources.datasets import Datasets


def compute_collapse_losses(stints: DataFrame) -> DataFrame:
    """Compare the last stint (`kept_`) with earlier stints (`lost_`) in each multi-stint season."""
    seasons = stints.groupBy(*SEASON_KEY).agg(
        count("*").alias("stints"),
        F.max("stint").alias("kept_stint"),
        max_by("ab", "stint").alias("kept_ab"),
        max_by("hits", "stint").alias("kept_hits"),
        (total("ab") - zero_if_null(max_by("ab", "stint"))).alias("lost_ab"),
        (total("hits") - zero_if_null(max_by("hits", "stint"))).alias("lost_hits"),
        max_by(batting_avg(), "stint").alias("kept_avg"),
        pooled_ratio("hits", "ab").alias("full_avg"),
    )
    return seasons.filter(col("stints") > 1)


def find_average_mismatches(seasons: DataFrame) -> DataFrame:
    """Find seasons whose reported average differs from the raw average rounded half-up.

    `null_vs_zero` marks an undefined average reported as 0. `rounding` marks a tie or near tie
    that rounds the other way under single precision and half-even rounding.
    """
    raw_avg = col("plain_avg")
    reported_avg = col("rounded_avg")
    mismatch_kind = when(raw_avg.isNull() & (reported_avg == 0), "null_vs_zero").when(
        reported_avg != batting_avg_half_up(), "rounding"
    )
    return (
        seasons.select(*SEASON_KEY, "hits", "ab")
        .withColumns({"plain_avg": batting_avg(), "rounded_avg": batting_avg_rounded()})
        .withColumn("kind", mismatch_kind)
        .filter(col("kind").isNotNull())
    )


def compare_obp_formulas(seasons: DataFrame) -> DataFrame:
    """Compute how much the early-era formula overstates regulars' OBP in each modern season."""
    input_columns = ["hits", "bb", "hbp", "ab", "sf"]
    sums = [F.sum(name) for name in input_columns]
    obp_gap = obp_early() - obp_modern()
    return (
        filter_regulars(filter_modern_era(seasons))
        .filter(all_of(col(name) >= 0 for name in input_columns))
        .groupBy("yearid")
        .agg(
            count("*").alias("seasons"),
            obp_early(*sums[:-1]).alias("obp_early"),
            obp_modern(*sums).alias("obp_modern"),
            avg(obp_gap).alias("mean_gap"),
            F.max(obp_gap).alias("max_gap"),
        )
    )


def stint_collapse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats lost for traded players when only a season's last stint is stored."""
    return aggregate_per_player(
        Datasets(spark, data_dir).records, compute_collapse_losses
    )


def batting_avg_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored seasons where the two `batting_avg` jobs differ beyond ordinary rounding."""
    return find_average_mismatches(Datasets(spark, data_dir).seasons)


def obp_formula_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much the pre-1954 formula overstates on-base percentage, by year."""
    return compare_obp_formulas(Datasets(spark, data_dir).seasons)
