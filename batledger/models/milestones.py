"""Project each active player's remaining career from the outcomes of comparable past players.

A player's pace is their per-season average over the last three years. For past players, remaining
production is known and is expressed as a multiple of pace. Its distribution among peers of the
same age and similar pace gives the projection and the odds. Small peer groups are smoothed toward
all players of the same age. Players of unknown age form separate cohorts by seasons played.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    log2,
    sort_array,
    struct,
    try_divide,
    when,
)

from batledger.functions.columns import (
    robust_weight,
    zero_if_null,
    outlier_threshold,
    as_long,
)
from batledger.functions.people import season_age
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

MILESTONES = {
    "hits": [2000, 3000],
    "hr": [300, 500],
    "rbi": [1000, 1500],
    "sb": [300, 500],
}

# Train only on seasons at least this many years old, since nearly all those careers are complete.
MIN_FOLLOW_UP_YEARS = 15

# Strength of the same-age prior, as an equivalent number of peers of the same age and pace.
PRIOR_PLAYERS = 10

# Remaining career length is projected once per player, from the pace in this stat.
PLAYING_TIME_STAT = "games"

_PEER_GROUP_KEY = ["stat", "cohort", "tier"]

# Remaining production, in seasons at the current pace, is bucketed on a log scale.
_BUCKETS_PER_DOUBLING = 16


def estimate_milestone_odds(
    seasons: DataFrame,
    people: DataFrame,
    milestones: Mapping[str, Sequence[int]] = MILESTONES,
) -> DataFrame:
    """Return the career total, projections and probability per latest-year player and milestone.

    `age` is the actual age, or null if unknown. Projections and the probability of an unreached
    milestone are null when there is no historical player of that age.
    """
    latest_year = seasons.agg(F.max(as_long("yearid"))).scalar()
    stats = list(dict.fromkeys([*milestones, PLAYING_TIME_STAT]))
    progress = materialize(_build_career_progress(seasons, people, stats)).select(
        "playerid", "yearid", "cohort", "seasons_left", inline("counts")
    )
    progress = progress.withColumn("tier", floor(2 * log2(col("pace") + 1)))
    outcomes = materialize(
        _aggregate_peer_outcomes(
            progress.filter(col("yearid") <= latest_year - MIN_FOLLOW_UP_YEARS)
        )
    )
    peers = outcomes.withColumnRenamed("fate", "peers")
    same_age = (
        outcomes.filter(isnull("tier"))
        .drop("tier")
        .withColumnRenamed("fate", "same_age")
    )

    seasons_left = when(
        col("stat") == PLAYING_TIME_STAT,
        _smoothed_mean(lambda outcome: outcome.seasons),
    )
    milestone_map = create_map(
        *(lit(item) for pair in milestones.items() for item in pair)
    )
    return _project_career_totals(
        progress.filter(col("yearid") == latest_year)
        .join(peers, _PEER_GROUP_KEY, "left")
        .join(same_age, ["stat", "cohort"], "left")
        .withColumn(
            "projected_seasons",
            F.max(seasons_left).over(Window.partitionBy("playerid")),
        )
        .withColumn("milestone", explode(milestone_map[col("stat")]))
    )


def _smoothed_mean(weighted_sum: Callable[[Column], Column]) -> Column:
    """Return the weighted mean outcome of `peers`, smoothed toward the `same_age` mean."""
    peers = col("peers")
    same_age = col("same_age")
    prior_weight = PRIOR_PLAYERS * (col("pace") + 1)
    smoothed_sum = (
        zero_if_null(weighted_sum(peers))
        + prior_weight * weighted_sum(same_age) / same_age.weight
    )
    return smoothed_sum / (zero_if_null(peers.weight) + prior_weight)


def _steps(seasons_at_pace: Column) -> Column:
    return _BUCKETS_PER_DOUBLING * log2(1 + seasons_at_pace)


def _project_career_totals(player_milestones: DataFrame) -> DataFrame:
    pace = col("pace")
    shortfall = col("milestone") - col("career_total")

    def weight_reaching_milestone(outcome: Column) -> Column:
        bucket = col("steps_needed").cast("int")
        bucket_weight, next_weight = (
            zero_if_null(get(outcome.lasting, index)) for index in (bucket, bucket + 1)
        )
        # Interpolate linearly within the bucket. At zero pace the milestone is unreachable.
        return zero_if_null(
            bucket_weight
            + (next_weight - bucket_weight) * (col("steps_needed") - bucket)
        )

    projected_total = col("career_total") + pace * _smoothed_mean(
        lambda outcome: outcome.worth
    )
    return player_milestones.withColumn(
        "steps_needed", _steps(try_divide(shortfall, pace))
    ).select(
        "playerid",
        "stat",
        "milestone",
        "cohort.age",
        "career_total",
        "projected_seasons",
        projected_total.alias("projected_total"),
        when(shortfall <= 0, 1.0)
        .otherwise(F.round(_smoothed_mean(weight_reaching_milestone), 9))
        .alias("chance"),
    )


def _build_career_progress(
    seasons: DataFrame, people: DataFrame, stats: list[str]
) -> DataFrame:
    """Return each season's age cohort and, per stat, the running total, pace and future total."""
    career_window = Window.partitionBy("playerid").orderBy(as_long("yearid"))
    full_window = career_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def remaining(agg_expr: Column) -> Column:
        return zero_if_null(agg_expr.over(full_window)) - zero_if_null(
            agg_expr.over(career_window)
        )

    def stat_progress(stat: str) -> Column:
        return struct(
            lit(stat).alias("stat"),
            zero_if_null(F.sum(stat).over(career_window)).alias("career_total"),
            greatest(avg(stat).over(career_window.rangeBetween(-2, 0)), lit(0)).alias(
                "pace"
            ),
            remaining(F.sum(stat)).alias("remaining"),
        )

    experience = when(season_age().isNull(), count("*").over(career_window)).alias(
        "experience"
    )
    return seasons.join(people, "playerid", "left").select(
        "playerid",
        "yearid",
        struct(season_age().alias("age"), experience).alias("cohort"),
        remaining(count("*")).alias("seasons_left"),
        array(*map(stat_progress, stats)).alias("counts"),
    )


def _aggregate_peer_outcomes(examples: DataFrame) -> DataFrame:
    """Aggregate rest-of-career outcomes by stat, age cohort and pace tier (null for all tiers).

    `lasting[n]` is the total weight of examples whose remaining production is in bucket n or above.
    Examples are weighted by `robust_weight` and by pace, since the ratios of marginal players are
    mostly noise.
    """
    seasons_at_pace = col("remaining") / col("pace")
    weight = col("weight")
    # Players with no remaining production go in bucket -1, so they never count toward a milestone.
    bucket = when(col("remaining") > 0, floor(_steps(seasons_at_pace))).otherwise(-1)
    magnitude = col("pace") + F.abs("remaining")
    examples = examples.filter(col("pace") > 0)
    thresholds = materialize(
        examples.groupBy("stat").agg(outlier_threshold(magnitude).alias("top"))
    )
    sum_cols = ["weight", "worth", "seasons"]
    group_cols = ["stat", "cohort", "step"]
    histogram = (
        examples.join(thresholds, "stat")
        .withColumns(
            {
                "step": bucket,
                "weight": col("pace") * robust_weight(magnitude, col("top")),
            }
        )
        .groupingSets([[*group_cols, "tier"], group_cols], *group_cols, "tier")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * seasons_at_pace).alias("worth"),
            F.sum(weight * col("seasons_left")).alias("seasons"),
        )
    )
    descending_window = Window.partitionBy(*_PEER_GROUP_KEY).orderBy(desc("step"))
    buckets_covered = (col("step") - lead("step", 1, -1).over(descending_window)).cast(
        "int"
    )
    segment = array_repeat(F.sum("weight").over(descending_window), buckets_covered)
    survival_weights = flatten(
        sort_array(collect_list(struct("step", "stretch"))).stretch
    )
    outcome = struct(
        *(F.sum(name).alias(name) for name in sum_cols),
        survival_weights.alias("lasting")
    )
    return (
        histogram.withColumn("stretch", segment)
        .groupBy(*_PEER_GROUP_KEY)
        .agg(outcome.alias("fate"))
    )


def career_milestone_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career projections and standard milestone probabilities for every active player."""
    datasets = Datasets(spark, data_dir)
    return estimate_milestone_odds(datasets.seasons, datasets.people)
