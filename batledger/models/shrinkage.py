"""Empirical Bayes batting averages, using a prior fitted to each year's batters."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from batledger.functions.rates import has_valid_average
from batledger.schemas import SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize

# Minimum argument for Stirling's series. Arguments are shifted up using the gamma recurrence.
_STIRLING_THRESHOLD = 6


def compute_shrunk_averages(seasons: DataFrame) -> DataFrame:
    """Shrink each season's average toward its year's beta prior, more so with fewer at-bats."""
    valid_seasons = seasons.filter(has_valid_average()).select(
        *SEASON_KEY, "ab", "hits"
    )
    alpha, beta = col("alpha"), col("beta")
    posterior_mean = (col("hits") + alpha) / (col("ab") + alpha + beta)
    return valid_seasons.join(
        materialize(fit_yearly_priors(valid_seasons)), "yearid"
    ).select(*valid_seasons.columns, alpha, beta, posterior_mean.alias("shrunk_avg"))


def fit_yearly_priors(seasons: DataFrame) -> DataFrame:
    """Fit each year's beta-binomial `alpha` and `beta` by maximum likelihood.

    The likelihood depends only on the histograms of hits, outs and at-bats. Spark pre-aggregates
    them, so each fit receives about 2,000 rows regardless of input size.
    """
    return (
        seasons.withColumn("outs", col("ab") - col("hits"))
        .unpivot("yearid", ["hits", "outs", "ab"], "kind", "value")
        .groupBy("yearid", "kind", "value")
        .count()
        .repartition(seasons.sparkSession.sparkContext.defaultParallelism, "yearid")
        .groupBy("yearid")
        .applyInPandas(_fit_prior, "yearid int, alpha double, beta double")
    )


def _fit_prior(histograms: pd.DataFrame) -> pd.DataFrame:
    """Run a coarse-to-fine grid search over alpha + beta, optimizing the mean at each point."""
    hits, outs, ab = (
        histograms.loc[histograms["kind"] == kind, ["value", "count"]].to_numpy(float).T
        for kind in ("hits", "outs", "ab")
    )
    low, high = 1e-6, 1e5 * ab[0].max()
    mean = (hits[0] @ hits[1] + 0.5) / (ab[0] @ ab[1] + 1)
    for _ in range(4):
        concentration = np.geomspace(low, high, 13)
        for _ in range(8):
            hit_term = mean * _log_rising_factorial_derivative(
                mean * concentration, *hits
            )
            out_term = (1 - mean) * _log_rising_factorial_derivative(
                (1 - mean) * concentration, *outs
            )
            mean = np.clip(hit_term / (hit_term + out_term), 1e-14, 1 - 1e-14)
        alpha = mean * concentration
        beta = (1 - mean) * concentration
        best_idx = np.argmax(
            _log_rising_factorial(alpha, *hits)
            + _log_rising_factorial(beta, *outs)
            - _log_rising_factorial(concentration, *ab)
        )
        low = concentration[max(best_idx - 1, 0)]
        high = concentration[min(best_idx + 1, len(concentration) - 1)]
        mean = mean[best_idx]
    return (
        histograms[["yearid"]]
        .head(1)
        .assign(alpha=alpha[best_idx], beta=beta[best_idx])
    )


def _log_rising_factorial(
    start: np.ndarray, n: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum over n of log Gamma(x + n) - log Gamma(x) for each x in `start`."""
    x = start[:, None]
    z = x + _STIRLING_THRESHOLD
    terms = (
        (z - 0.5) * np.log1p(n / z)
        + n * (np.log(z + n) - 1)
        + (1 / (z + n) - 1 / z) / 12
    )
    return (
        terms - sum(np.log1p(n / (x + offset)) for offset in range(_STIRLING_THRESHOLD))
    ) @ weights


def _log_rising_factorial_derivative(
    start: np.ndarray, n: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the derivative of `_log_rising_factorial` with respect to `start`."""
    x = start[:, None]
    z = x + _STIRLING_THRESHOLD
    terms = np.log1p(n / z) + n / (2 * z * (z + n)) + (1 / z**2 - 1 / (z + n) ** 2) / 12
    correction = sum(
        n / ((x + offset) * (x + offset + n)) for offset in range(_STIRLING_THRESHOLD)
    )
    return (terms + correction) @ weights


def shrunk_batting_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true-talent batting average for every stored season."""
    return compute_shrunk_averages(Datasets(spark, data_dir).seasons)
