"""Shared helpers for the ML jobs: monthly merchant histories, lag features and linear models as column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_keys,
)

from marginbook.functions.amounts import total
from marginbook.functions.codes import parse_numeric_key
from marginbook.functions.periods import period_to_index, month_index
from marginbook.operators.filters import scan_months
from marginbook.operators.reshape import collect_amount_map

# The last digits of a fitted weight depend on task completion order. Rounding them off makes runs reproducible.
_WEIGHT_DECIMALS = 6

log = logging.getLogger(__name__)


def build_merchant_histories(
    detail: DataFrame, measure: str, last_period: int
) -> DataFrame:
    """Build each merchant's ``history``, a map from month index to the measure's total, through ``last_period``."""
    return (
        scan_months(detail, None, last_period)
        .groupBy(
            parse_numeric_key("merchant_code").alias("merchant"),
            month_index(col("period")).alias("month"),
        )
        .agg(total(measure).alias("amount"))
        .where(col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(collect_amount_map("month", "amount").alias("history"))
    )


def build_lag_features(
    histories: DataFrame, first_period: int | None, last_period: int, num_lags: int
) -> DataFrame:
    """Return one row per merchant and month in the range with a positive total, with the month index as ``origin``.

    ``recent`` holds the log totals of the ``num_lags`` months ending at the origin, latest first, with null for missing
    or non-positive totals.
    """
    origin = col("origin")
    in_range = (
        origin <= period_to_index(last_period)
        if first_period is None
        else origin.between(period_to_index(first_period), period_to_index(last_period))
    )
    lags = array(*[F.log(col("history")[origin - lag]) for lag in range(num_lags)])
    return (
        histories.withColumn("origin", explode(map_keys("history")))
        .where(in_range & (col("history")[origin] > 0))
        .withColumn("recent", lags)
    )


def clip_feature(value: Column, limit: float) -> Column:
    """Clip a feature to ``[-limit, limit]`` so that outliers do not dominate a fit. Nulls become 0."""
    return greatest(
        lit(-limit), least(lit(limit), coalesce(value.cast("double"), lit(0.0)))
    )


def fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit on the examples and return the linear predictor as a plain expression over the same columns."""
    model = estimator.fit(
        examples.select(
            array_to_vector(array(*features)).alias("features"), label.alias("label")
        )
    )
    warn_if_not_converged(model.summary.totalIterations, estimator.getMaxIter())
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        lit(intercept),
    )


def warn_if_not_converged(iterations: int, max_iterations: int) -> None:
    """Log a warning if a fit stopped at its iteration limit instead of converging."""
    if iterations >= max_iterations:
        log.warning(
            "the fit has not converged after %d iterations; raise max_iterations",
            max_iterations,
        )
