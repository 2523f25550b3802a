"""Impute missing sacrifice fly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

from batledger.functions.columns import (
    robust_weight,
    record_magnitude,
    outlier_threshold,
)
from batledger.functions.eras import is_modern_era
from batledger.functions.rates import (
    pooled_ratio,
    times_on_base,
    obp_denominator_without_sf,
)
from batledger.models.regression import fit_linear
from batledger.schemas import COUNTS, SEASON_KEY
from batledger.sources.datasets import Datasets

PREDICTORS = [name for name in COUNTS if name != "sf"]

# Hold out every fifth year to evaluate the model on unseen seasons.
HOLDOUT_MODULUS = 5


def estimate_sacrifice_flies(seasons: DataFrame) -> DataFrame:
    """Predict `sf_estimate` from a season's other counts and derive an OBP comparable across 1954.

    `split` marks each season as training data (`train`), held out (`test`) or lacking a valid count
    (`unknown`). `obp_comparable` uses the estimate only for `unknown` seasons. Null predictors are
    imputed from their mean rate per at-bat.
    """
    split = when(
        is_modern_era() & (col("sf") >= 0),
        when(col("yearid") % HOLDOUT_MODULUS == 0, "test").otherwise("train"),
    ).otherwise("unknown")
    valid_seasons = seasons.filter(col("ab") >= 0).withColumn("split", split)
    train = valid_seasons.filter(col("split") == "train")
    threshold = train.agg(outlier_threshold(record_magnitude())).first()[0]
    train = train.withColumn(
        "weight", robust_weight(record_magnitude(), lit(threshold))
    )
    weight = col("weight")

    mean_rates = train.agg(
        *(pooled_ratio(weight * col(name), weight * col("ab")) for name in PREDICTORS)
    )
    fill_values = (col("ab") * (rate or 0.0) for rate in mean_rates.first())
    features = list(map(coalesce, PREDICTORS, fill_values))
    estimate = greatest(fit_linear(train, features, col("sf"), weight), lit(0.0))

    imputed_sf = when(col("split") == "unknown", col("sf_estimate")).otherwise(
        col("sf")
    )
    comparable_obp = try_divide(
        times_on_base(), obp_denominator_without_sf() + imputed_sf
    )
    return valid_seasons.withColumn("sf_estimate", estimate).select(
        *SEASON_KEY,
        "split",
        "sf",
        "sf_estimate",
        comparable_obp.alias("obp_comparable")
    )


def impute_sacrifice_flies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sacrifice flies and a comparable on-base percentage for every stored season."""
    return estimate_sacrifice_flies(Datasets(spark, data_dir).seasons)
