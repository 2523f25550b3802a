"""Predict each player's next-season slugging and retirement risk.

Both models train on seasons before `first_year` and score the rest. Features use only birth data,
body weight and seasons up to the current one, so nothing leaks from later seasons.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnull,
    lead,
    lit,
    log,
    tanh,
    try_divide,
    when,
)

from batledger.functions.columns import (
    robust_weight,
    zero_if_null,
    record_magnitude,
    outlier_threshold,
    as_long,
)
from batledger.functions.people import season_age
from batledger.functions.rates import pooled_ratio, slugging
from batledger.models.regression import fit_linear, fit_logistic
from batledger.operators.shaping import REGULAR_AT_BATS
from batledger.schemas import SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

FIRST_SCORED_YEAR = 2000

# Window start for each form feature, in calendar years relative to the current season.
FORM_WINDOW_STARTS = {
    "season_form": 0,
    "recent_form": -2,
    "career_form": Window.unboundedPreceding,
}

# Prior strength, in at-bats, for shrinking form toward the league average.
FORM_PRIOR_AT_BATS = 300

PEAK_AGE = 27
LAST_PRIME_AGE = 29
DEFAULT_BODY_WEIGHT = 185.0

# Scale, in years, of the tanh transform that bounds the age features so that a mistyped birth
# year cannot dominate a fit.
AGE_SCALE = 20


def build_season_features(
    seasons: DataFrame, people: DataFrame, first_year: int
) -> DataFrame:
    """Build point-in-time features as of each season's end, with labels `next_slg` and `was_last`.

    Form is slugging above that year's average. Playing time is also relative to the year's average,
    since seasons have grown longer. A player has at most one row per year, which bounds the window
    size. Seasons are weighted by at-bats and by `robust_weight`, calibrated on the training years.
    """
    threshold = (
        seasons.filter(col("yearid") < first_year)
        .agg(outlier_threshold(record_magnitude()))
        .first()[0]
    )
    weighted_seasons = seasons.withColumn(
        "credence", robust_weight(record_magnitude(), lit(threshold))
    ).withColumns(
        {"slg": slugging(), "at_bats": col("credence") * greatest("ab", lit(0))}
    )
    yearly_averages = weighted_seasons.groupBy("yearid").agg(
        pooled_ratio(col("slg") * col("at_bats"), "at_bats").alias("level"),
        avg("at_bats").alias("usual_at_bats"),
    )

    career_window = Window.partitionBy("playerid").orderBy(as_long("yearid"))
    bases_above_avg = (col("slg") - col("level")) * col("at_bats")
    valid_at_bats = when(bases_above_avg.isNotNull(), col("at_bats"))

    def rolling_form(start: int) -> Column:
        form_window = career_window.rangeBetween(start, 0)
        at_bats = F.sum(valid_at_bats).over(form_window) + FORM_PRIOR_AT_BATS
        return zero_if_null(F.sum(bases_above_avg).over(form_window) / at_bats)

    # Pitchers and substitutes stay on the roster despite having few at-bats.
    seldom_bats = F.sum("at_bats").over(career_window) < 2 * zero_if_null(
        F.sum("games").over(career_window)
    )
    regular_slg = when(col("ab") >= REGULAR_AT_BATS, col("slg"))
    scaled_body_weight = zero_if_null(tanh(log(col("weight") / DEFAULT_BODY_WEIGHT)))
    return materialize(
        weighted_seasons.join(materialize(yearly_averages), "yearid")
        .join(people, "playerid", "left")
        .select(
            *SEASON_KEY,
            "level",
            zero_if_null(try_divide("at_bats", "usual_at_bats")).alias("playing_time"),
            seldom_bats.cast("int").alias("seldom_bats"),
            season_age().alias("age"),
            scaled_body_weight.alias("build"),
            *(
                rolling_form(start).alias(name)
                for name, start in FORM_WINDOW_STARTS.items()
            ),
            regular_slg.alias("slg"),
            F.max(regular_slg).over(career_window.rangeBetween(1, 1)).alias("next_slg"),
            F.max("credence")
            .over(career_window.rangeBetween(1, 1))
            .alias("next_credence"),
            lead("yearid").over(career_window).isNull().alias("was_last"),
        )
    )


def forecast_slugging(
    seasons: DataFrame, people: DataFrame, first_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return next year's slugging `forecast` and actual value for each regular player's season."""
    regulars = build_season_features(seasons, people, first_year).filter(
        col("slg").isNotNull()
    )
    train = regulars.filter((col("yearid") < first_year) & col("next_slg").isNotNull())
    past_peak = _scaled_years_past(PEAK_AGE)
    base_features = map(col, [*FORM_WINDOW_STARTS, "playing_time", "build"])
    features = [*base_features, past_peak, past_peak**2, _age_missing_indicator()]
    label = col("next_slg") - col("level")
    slg_above_avg = fit_linear(train, features, label, col("next_credence"))
    return regulars.filter(col("yearid") >= first_year).select(
        *SEASON_KEY, "slg", "next_slg", (col("level") + slg_above_avg).alias("forecast")
    )


def predict_retirement_risk(
    seasons: DataFrame,
    people: DataFrame,
    first_year: int = FIRST_SCORED_YEAR,
    years_to_return: int = 3,
) -> DataFrame:
    """Return the `risk` that each season is the player's last, with the actual label `was_last`.

    The latest `years_to_return` years are excluded as censored: their players may still return.
    """
    latest_year = seasons.agg(F.max(as_long("yearid"))).scalar()
    has_final_label = col("yearid") <= latest_year - years_to_return
    labelled = build_season_features(seasons, people, first_year).filter(
        has_final_label
    )
    past_prime = greatest(_scaled_years_past(LAST_PRIME_AGE), lit(0))
    base_features = map(col, ["playing_time", "seldom_bats", "career_form"])
    features = [*base_features, past_prime, _age_missing_indicator()]
    risk = fit_logistic(
        labelled.filter(col("yearid") < first_year), features, col("was_last")
    )
    return labelled.filter(col("yearid") >= first_year).select(
        *SEASON_KEY, "was_last", risk.alias("risk")
    )


def _scaled_years_past(age: int) -> Column:
    return zero_if_null(tanh((as_long("age") - age) / AGE_SCALE))


def _age_missing_indicator() -> Column:
    return isnull("age").cast("int")


def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-season slugging for every regular from 2000 on, training on earlier years."""
    datasets = Datasets(spark, data_dir)
    return forecast_slugging(datasets.seasons, datasets.people)


def last_season_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict retirement risk for seasons from 2000 on, training on earlier years."""
    datasets = Datasets(spark, data_dir)
    return predict_retirement_risk(datasets.seasons, datasets.people)
