"""Regression models, fitted by Spark and scored as plain column expressions."""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, all_of, as_column, finite, total
from skyledger.operators.reshape import unpivot_groups

log = logging.getLogger(__name__)

# Treat features as collinear when the determinant of their correlation matrix is within rounding error of zero.
_SINGULARITY_TOLERANCE = 1e-12

# A sample's weight is halved when its magnitude reaches this multiple of the median magnitude.
_OUTLIER_FACTOR = 50


def _fit_and_score(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit on labelled rows and return the linear predictor. Missing features are imputed with 0.

    Outliers are down-weighted rather than clipped, so a few extreme values cannot dominate the fit.
    """
    features = [
        F.coalesce(finite(feature.cast("double")), F.lit(0.0)) for feature in features
    ]
    label = finite(label.cast("double"))
    magnitude = F.greatest(*map(F.abs, (*features, label)))
    labelled_df = train_df.filter(F.isnotnull(label))
    median_magnitude = labelled_df.agg(F.percentile_approx(magnitude, 0.5)).first()[0]
    if median_magnitude is None:
        return F.lit(0.0)
    weight = 1 / (
        1 + F.pow(magnitude / (_OUTLIER_FACTOR * max(median_magnitude, 1.0)), 4)
    )
    weighted_df = labelled_df.filter(weight > 0).select(
        array_to_vector(F.array(*features)), label, weight
    )
    model = estimator.setWeightCol("weight").fit(
        weighted_df.toDF("features", "label", "weight")
    )
    return (
        total(
            feature * float(coef) for feature, coef in zip(features, model.coefficients)
        )
        + model.intercept
    )


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    reg_param: float = 0.01,
) -> Column:
    """Fit a ridge regression and return its prediction expression, or 0 if there is no training data."""
    return _fit_and_score(
        LinearRegression(solver="normal", regParam=reg_param), train_df, features, label
    )


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    reg_param: float = 0.01,
) -> Column:
    """Fit a logistic regression and return the probability of ``label``, or 0.5 if there is no training data."""
    estimator = LogisticRegression(family="binomial", regParam=reg_param, tol=1e-4)
    return 1 / (1 + F.exp(-_fit_and_score(estimator, train_df, features, label)))


def compute_forecast_errors(
    df: DataFrame, actual: ColumnOrName, forecasts: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return the sample count (``cases``), MAE and RMSE for each named forecast."""
    errors = {
        name: {"error": as_column(value) - as_column(actual).cast("double")}
        for name, value in forecasts.items()
    }
    return (
        df.select(unpivot_groups("forecast", errors))
        .groupBy("forecast")
        .agg(
            F.count("error").alias("cases"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
        )
    )


def log_forecast_errors(
    title: str, df: DataFrame, actual: str, model: str, baseline: str
) -> None:
    """Log error metrics for a model and its baseline on held-out data."""
    for row in sorted(
        compute_forecast_errors(
            df, actual, {"model": model, "baseline": baseline}
        ).collect()
    ):
        log.info(
            "%s, %s: %d cases, MAE %s, RMSE %s",
            title,
            row.forecast,
            row.cases,
            row.mae,
            row.rmse,
        )


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = (
        _determinant([row[:i] + row[i + 1 :] for row in other_rows])
        for i in range(len(first_row))
    )
    return total((-1) ** i * first_row[i] * minor for i, minor in enumerate(minors))


def fit_ols_per_key(
    df: DataFrame, key_cols: Sequence[str], label: str, feature_map: Mapping[str, str]
) -> DataFrame:
    """Fit one ordinary least squares model per key on a small number of non-null features.

    ``feature_map`` maps coefficient names to feature columns. Returns the key, ``size``, ``intercept``, the
    coefficients and ``r_squared``; estimates are null if there is no unique solution. Only means and covariances
    are shuffled, and each system is solved inline with Cramer's rule, so this scales to groups of any size.
    """
    features = list(feature_map.values())
    variables = [*features, label]
    moments_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(*(F.min(name) < F.max(name) for name in variables)).alias("varies"),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in variables))
                for a in variables
            )
        ).alias("covariance"),
    )
    means = F.col("means")
    has_variance = F.col("varies")
    covariance = F.col("covariance")
    indices, y = range(len(features)), len(features)

    def compute_determinant(columns: Sequence[int]) -> Column:
        return _determinant([[covariance[i][j] for j in columns] for i in indices])

    determinant = compute_determinant(indices)
    variance_product = math.prod(covariance[i][i] for i in indices)
    is_full_rank = all_of(has_variance[i] for i in indices) & (
        determinant > _SINGULARITY_TOLERANCE * variance_product
    )
    coefficients = {
        name: compute_determinant([y if j == feature_index else j for j in indices])
        / F.col("divisor")
        for feature_index, name in enumerate(feature_map)
    }
    explained_variance = total(
        F.col(name) * covariance[i][y] for i, name in enumerate(feature_map)
    )
    return (
        moments_df.withColumn("divisor", F.when(is_full_rank, determinant))
        .withColumns(coefficients)
        .select(
            *key_cols,
            "size",
            (
                means[y]
                - total(F.col(name) * means[i] for i, name in enumerate(feature_map))
            ).alias("intercept"),
            *feature_map,
            F.when(
                has_variance[y], F.try_divide(explained_variance, covariance[y][y])
            ).alias("r_squared"),
        )
    )
