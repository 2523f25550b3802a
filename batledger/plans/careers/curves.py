"""Batter aging curves and career survival curves."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lead,
    least,
    product,
    struct,
    try_subtract,
)

from batledger.functions.eras import decade
from batledger.functions.rates import slugging
from batledger.operators.shaping import filter_regulars
from batledger.sources.datasets import Datasets


def compute_aging_curve(seasons: DataFrame, people: DataFrame) -> DataFrame:
    """Compute the change in slugging from each age to the next, for regulars in both years.

    Comparing each player's own seasons keeps the attrition of weak batters from biasing the curve.
    Each pair of seasons is weighted by the smaller of its two at-bat counts.
    """
    career_window = Window.partitionBy("playerid").orderBy("yearid")
    season_pairs = (
        filter_regulars(seasons)
        .select("playerid", "yearid", "ab", slugging().alias("slg"))
        .filter(col("slg").isNotNull())
        .withColumn("next", lead(struct("yearid", "ab", "slg")).over(career_window))
        .filter(col("next.yearid") - 1 == col("yearid"))
        .join(people.filter(col("birthyear").isNotNull()), "playerid")
    )
    weight = least("ab", "next.ab")

    def weighted_mean(col_name: str) -> Column:
        return F.sum(weight * col(col_name)) / F.sum(weight)

    stats_by_age = season_pairs.groupBy(
        try_subtract("yearid", "birthyear").alias("age")
    ).agg(
        count("*").alias("pairs"),
        weighted_mean("slg").alias("slg_before"),
        weighted_mean("next.slg").alias("slg_after"),
    )
    slg_change = col("slg_after") - col("slg_before")
    # An unpartitioned window is safe here because there is only one row per age.
    cumulative_change = F.sum(slg_change).over(Window.orderBy("age"))
    return stats_by_age.withColumns(
        {"slg_change": slg_change, "cumulative_change": cumulative_change}
    )


def compute_survival_curves(seasons: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival by debut decade, censoring careers active in the latest year."""
    latest_year = seasons.agg(F.max("yearid")).scalar()
    first_year = col("first_year")
    last_year = col("last_year")
    career_length_counts = (
        seasons.groupBy("playerid")
        .agg(F.min("yearid").alias("first_year"), F.max("yearid").alias("last_year"))
        .withColumn("is_open", last_year == latest_year)
        .groupBy(
            decade(first_year).alias("cohort"),
            (last_year - first_year + 1).alias("career_years"),
        )
        .agg(
            count_if(~col("is_open")).alias("ended"),
            count_if("is_open").alias("still_open"),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    player_count = col("ended") + col("still_open")
    survival_rate = 1 - col("ended") / col("at_risk")
    return (
        career_length_counts.withColumn(
            "at_risk",
            F.sum(player_count).over(cohort_window.orderBy(desc("career_years"))),
        )
        .withColumn(
            "survival",
            product(survival_rate).over(cohort_window.orderBy("career_years")),
        )
        .select("cohort", "career_years", "at_risk", "ended", "still_open", "survival")
    )


def aging_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in slugging by age."""
    datasets = Datasets(spark, data_dir)
    return compute_aging_curve(datasets.seasons, datasets.people)


def career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career survival curves by debut decade, treating active players as censored."""
    return compute_survival_curves(Datasets(spark, data_dir).seasons)
