"""Fit MLlib regression models and return their predictions as plain column expressions."""

from collections.abc import Sequence
from operator import mul

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

# Ridge penalty as an equivalent number of training rows, enough to stabilize small-sample fits.
_L2_PENALTY_ROWS = 1.0


def fit_linear(
    train: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Predict `label` by weighted least squares, or 0 if `train` is empty. No input may be null."""
    row_count, min_label, max_label = _get_label_stats(train, label)
    if min_label == max_label:
        return lit(min_label or 0.0)
    estimator = LinearRegression(solver="normal", regParam=_L2_PENALTY_ROWS / row_count)
    return _fit_linear_predictor(estimator, train, features, label, weight)


def fit_logistic(train: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Return the predicted probability that `label` is true, or 0.5 if `train` is empty."""
    row_count, min_label, max_label = _get_label_stats(train, label)
    if min_label == max_label:
        return lit(((min_label or 0.0) * row_count + 1) / (row_count + 2))
    estimator = LogisticRegression(regParam=_L2_PENALTY_ROWS / row_count, tol=1e-4)
    return 1 / (
        1 + exp(-_fit_linear_predictor(estimator, train, features, label, lit(1.0)))
    )


def _get_label_stats(
    train: DataFrame, label: Column
) -> tuple[int, float | None, float | None]:
    numeric_label = label.cast("double")
    return train.agg(count("*"), F.min(numeric_label), F.max(numeric_label)).first()


def _fit_linear_predictor(
    estimator: Estimator,
    train: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    feature_vector = array_to_vector(array(*features).cast("array<double>"))
    examples = train.select(feature_vector, label.cast("double"), weight)
    model = estimator.setWeightCol("weight").fit(
        examples.toDF("features", "label", "weight")
    )
    coefficients = model.coefficients.toArray().tolist()
    return sum(map(mul, features, coefficients), lit(model.intercept))
