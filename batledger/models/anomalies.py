"""Flag probable data errors: seasons with counts that are outliers for the player, age and era."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from batledger.functions.columns import (
    all_not_null,
    robust_weight,
    zero_if_null,
    outlier_threshold,
)
from batledger.functions.people import season_age
from batledger.operators.sizing import repartition_by_key
from batledger.plans.quality.rules import count_rules
from batledger.schemas import COUNTS, PLAYER_KEY, SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

# Pseudo-count added to observed and expected events to shrink each scale factor toward 1.
PRIOR_EVENTS = 4

# In standard deviations. Valid seasons rarely reach this threshold in any count.
ANOMALY_THRESHOLD = 4.5

# Seasons sorted per task for the career windows, which takes a few hundred MB.
SEASONS_PER_TASK = 400_000


def score_seasons(seasons: DataFrame, people: DataFrame) -> DataFrame:
    """Return each season's most anomalous count and flag the seasons that need review.

    All 17 counts are scored. A count's expected value is its exposure times scale factors for the
    year, age and player, with the player factor fitted on the player's other seasons only. Exposure
    is at-bats, or games when at-bats are missing or are the count being scored. `score` is the
    absolute z-score of the `observed` value of `stat` against its `expected` value.
    `broken_rules` lists violated validation rules; such seasons are always flagged and are excluded
    from the fit. All other seasons are weighted by `robust_weight`.
    """
    violations = concat_ws(
        ",", *(when(rule, name) for name, rule in count_rules().items())
    )
    season_counts = materialize(
        seasons.join(people, "playerid", "left").select(
            *SEASON_KEY,
            *COUNTS,
            season_age().alias("age"),
            nullif(violations, lit("")).alias("broken_rules"),
        )
    )
    thresholds = season_counts.agg(
        *(outlier_threshold(name).alias(name) for name in COUNTS)
    ).first()
    factors = []

    def with_expected_counts(df: DataFrame) -> DataFrame:
        return reduce(_apply_scale_factors, factors, _with_exposure(df, thresholds))

    for group_col in (lit(0), "yearid", "age"):
        factors.append(
            _fit_scale_factors(with_expected_counts(season_counts), group_col)
        )
    # The deviations are several times larger than the counts, so recomputing beats materializing.
    careers = repartition_by_key(
        season_counts, PLAYER_KEY, season_counts.count(), SEASONS_PER_TASK
    )
    deviations = _with_deviation(with_expected_counts(careers))
    return (
        deviations.join(_estimate_dispersion(deviations), "batted")
        .select(*SEASON_KEY, _most_anomalous_count().alias("top"), "broken_rules")
        .withColumn("top", F.max("top").over(Window.partitionBy(*SEASON_KEY)))
        .withColumn("top", when(all_not_null(SEASON_KEY), col("top")))
        .select(*SEASON_KEY, "top.*", "broken_rules")
        .fillna(0.0, ["score"])
        .withColumn(
            "is_suspect",
            col("broken_rules").isNotNull() | (col("score") >= ANOMALY_THRESHOLD),
        )
    )


def _per_count_columns(
    prefix: str, value: Callable[[str], Column]
) -> dict[str, Column]:
    """Build a `<prefix>_<count>` column for each count, keeping the data at one row per season."""
    return {f"{prefix}_{name}": value(name) for name in COUNTS}


def _with_exposure(seasons: DataFrame, thresholds: Row) -> DataFrame:
    """Initialize each non-null count's expected value to its exposure and add a sample `weight`."""
    # Seasons with and without at-bats are modelled separately.
    batted = zero_if_null("ab") > 0
    games = greatest("games", lit(1))

    def exposure(name: str) -> Column:
        fallback = 1 if name == "games" else games
        opportunities = (
            games if name == "ab" else when(batted, col("ab")).otherwise(fallback)
        )
        return when(isnotnull(name), opportunities)

    min_weight = least(*(robust_weight(name, lit(thresholds[name])) for name in COUNTS))
    weight = when(isnull("broken_rules"), min_weight).otherwise(0)
    expected = _per_count_columns("expected", exposure)
    return seasons.withColumns({"batted": batted, "weight": weight, **expected})


def _observed_and_expected(name: str) -> tuple[Column, Column]:
    """Return a count's weighted observed value and its weighted current expected value."""
    return col("weight") * col(name), col("weight") * col(f"expected_{name}")


def _fit_scale_factors(
    seasons: DataFrame, group_col: Column | str
) -> tuple[Column, DataFrame]:
    """Return a null-safe join key and the smoothed observed-to-expected ratios for each key."""

    def scale_factor(name: str) -> Column:
        observed, expected = (
            F.sum(term) + PRIOR_EVENTS for term in _observed_and_expected(name)
        )
        return (observed / expected).alias(name)

    join_key = struct("batted", group_col)
    factors = struct(*map(scale_factor, COUNTS))
    return join_key, materialize(
        seasons.groupBy(join_key.alias("key")).agg(factors.alias("factor"))
    )


def _apply_scale_factors(
    seasons: DataFrame, keyed_factors: tuple[Column, DataFrame]
) -> DataFrame:
    join_key, factors = keyed_factors
    scaled = _per_count_columns(
        "expected", lambda name: col(f"expected_{name}") * col("factor")[name]
    )
    return (
        seasons.join(factors, join_key == col("key"))
        .withColumns(scaled)
        .drop("key", "factor")
    )


def _with_deviation(seasons: DataFrame) -> DataFrame:
    """Apply leave-one-out player factors and add each count's standardized residual."""
    career_window = Window.partitionBy("playerid", "batted")
    leave_one_out_totals = {
        f"{prefix}_{name}": F.sum(term).over(career_window) - term + PRIOR_EVENTS
        for name in COUNTS
        for prefix, term in zip(("seen", "foreseen"), _observed_and_expected(name))
    }

    def expected_count(name: str) -> Column:
        return col(f"expected_{name}") * col(f"seen_{name}") / col(f"foreseen_{name}")

    def deviation(name: str) -> Column:
        expected = col(f"expected_{name}")
        # The Anscombe transform gives Poisson counts unit variance; player uncertainty adds more.
        residual = 2 * (sqrt(F.abs(col(name) + 0.375)) - sqrt(expected + 0.375))
        return residual / sqrt(1 + expected / col(f"seen_{name}"))

    return (
        seasons.withColumns(leave_one_out_totals)
        .withColumns(_per_count_columns("expected", expected_count))
        .withColumns(_per_count_columns("deviation", deviation))
    )


def _estimate_dispersion(seasons: DataFrame) -> DataFrame:
    """Estimate each count's residual variance empirically, since ability varies between years."""

    def variance(name: str) -> Column:
        weight = when(isnotnull(name), col("weight"))
        sum_of_squares = F.sum(weight * col(f"deviation_{name}") ** 2)
        return try_divide(sum_of_squares, F.sum(weight)).alias(f"variance_{name}")

    return materialize(seasons.groupBy("batted").agg(*map(variance, COUNTS)))


def _most_anomalous_count() -> Column:
    """Return the non-null count with the highest score, breaking ties by name descending."""

    def score_count(name: str) -> Column:
        stddev = sqrt(greatest(f"variance_{name}", lit(0.5)))
        score_struct = struct(
            (F.abs(f"deviation_{name}") / stddev).alias("score"),
            lit(name).alias("stat"),
            col(name).alias("observed"),
            col(f"expected_{name}").alias("expected"),
        )
        return when(isnotnull(name), score_struct)

    return greatest(*map(score_count, COUNTS))


def suspect_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every stored season."""
    datasets = Datasets(spark, data_dir)
    return score_seasons(datasets.seasons, datasets.people)
