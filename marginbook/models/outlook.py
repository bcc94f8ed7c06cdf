"""Merchant churn and volume forecasts. Each model trains on earlier months only and is reported alongside actuals."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, lit, log, sort_array

from marginbook.business import CURRENT_PERIOD
from marginbook.functions.amounts import money
from marginbook.functions.periods import add_months
from marginbook.models.features import (
    clip_feature,
    fit_linear_predictor,
    build_merchant_histories,
    build_lag_features,
)
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint

_CHURN_MONTHS = 3
_ESTABLISHED_MONTHS = 6
_LOOKBACK_MONTHS = 12
_MAX_LOG_CHANGE = 3.0

LATEST_TESTABLE_PERIOD = add_months(CURRENT_PERIOD, -_CHURN_MONTHS)


def merchant_churn_scores(
    spark: SparkSession,
    data_dir: str,
    period: int = LATEST_TESTABLE_PERIOD,
    max_iterations: int = 100,
) -> DataFrame:
    """Estimate the probability that each merchant active in the period has no transactions in the next three months.

    A logistic regression is trained on all months whose outcome was known as of the period. Its features capture the
    recent transaction trend and how regularly the merchant was active.
    """
    train_cutoff = add_months(period, -_CHURN_MONTHS)
    detail = Tables(spark, data_dir).detail
    histories = checkpoint(
        build_merchant_histories(detail, "txns", add_months(period, _CHURN_MONTHS))
    )

    lags = [col("recent")[lag] for lag in range(_LOOKBACK_MONTHS)]
    features = [
        *(clip_feature(lags[0] - lagged, _MAX_LOG_CHANGE) for lagged in lags[1:6]),
        *(lagged.isNull().cast("double") for lagged in lags[1:6]),
        sum(lagged.isNull().cast("double") for lagged in lags[6:]),
        lags[0],
    ]
    future_txns = [
        col("history")[col("origin") + lead] for lead in range(1, _CHURN_MONTHS + 1)
    ]
    churned = money(greatest(*future_txns)) <= 0

    examples = build_lag_features(histories, None, train_cutoff, _LOOKBACK_MONTHS)
    churn_rate = examples.agg(avg(churned.cast("double"))).first()[0] or 0.0
    score = lit(churn_rate)
    if 0 < churn_rate < 1:
        estimator = LogisticRegression(regParam=0.001, maxIter=max_iterations, tol=1e-5)
        log_odds = fit_linear_predictor(
            estimator, examples, features, churned.cast("double")
        )
        score = 1 / (1 + exp(-log_odds))
    active_merchants = build_lag_features(histories, period, period, _LOOKBACK_MONTHS)
    return active_merchants.select(
        "merchant", churned.alias("churned"), score.alias("score")
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Forecast the period's volume for each merchant that had volume in all six preceding months.

    The baseline is the median of those months. A ridge regression in log space predicts the next month's deviation
    from the baseline, using twelve monthly lags and month-of-year indicators.
    """
    previous_period = add_months(period, -1)
    train_cutoff = add_months(period, -2)
    histories = checkpoint(
        build_merchant_histories(Tables(spark, data_dir).detail, "volume", period)
    )

    def select_established_merchants(
        first_period: int | None, last_period: int
    ) -> DataFrame:
        sorted_lags = sort_array(F.slice("recent", 1, _ESTABLISHED_MONTHS))
        median = (
            sorted_lags[(_ESTABLISHED_MONTHS - 1) // 2]
            + sorted_lags[_ESTABLISHED_MONTHS // 2]
        ) / 2
        return (
            build_lag_features(histories, first_period, last_period, _LOOKBACK_MONTHS)
            .where(sorted_lags[0].isNotNull())
            .withColumn("level", median)
        )

    history = col("history")
    origin = col("origin")
    level = col("level")
    features = [
        *(
            clip_feature(col("recent")[lag] - level, _MAX_LOG_CHANGE)
            for lag in range(_LOOKBACK_MONTHS)
        ),
        *((origin % 12 == month).cast("double") for month in range(12)),
    ]
    examples = select_established_merchants(None, train_cutoff).where(
        history[origin + 1] > 0
    )
    log_change = lit(0.0)
    if not examples.isEmpty():
        label = clip_feature(log(history[origin + 1]) - level, _MAX_LOG_CHANGE)
        log_change = fit_linear_predictor(
            LinearRegression(regParam=0.001, solver="normal"), examples, features, label
        )
    return select_established_merchants(previous_period, previous_period).select(
        "merchant",
        history[origin].alias("last_volume"),
        money(history[origin + 1]).alias("actual_volume"),
        exp(level + clip_feature(log_change, _MAX_LOG_CHANGE)).alias("forecast"),
    )
