"""Column-level statistics for detecting unused, drifting and duplicated measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import PROFILE_AMOUNT_TYPE
from marginbook.operators.correlation import compute_correlations
from marginbook.operators.filters import scan_months
from marginbook.operators.profile import describe_measures
from marginbook.operators.reshape import (
    fill_missing_months,
    measure_name,
    sum_measures,
    to_long,
)
from marginbook.operators.segments import with_party_keys
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.schema import find_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint

# The quantile sketch's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def measure_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's position, type, populated row counts, total, range, and first and last non-zero period."""
    detail = Tables(spark, data_dir).detail
    measures = find_measures(detail.schema)
    is_nonzero = col("amount") != 0
    statistics = (
        to_long(detail, ["period"], measures)
        .groupBy("measure")
        .agg(
            count("*").alias("filled_rows"),
            count_if(is_nonzero).alias("nonzero_rows"),
            F.sum("amount").cast(PROFILE_AMOUNT_TYPE).alias("total"),
            F.min("amount").cast(PROFILE_AMOUNT_TYPE).alias("smallest"),
            F.max("amount").cast(PROFILE_AMOUNT_TYPE).alias("largest"),
            F.min(when(is_nonzero, col("period"))).alias("first_period"),
            F.max(when(is_nonzero, col("period"))).alias("last_period"),
        )
    )
    summary = describe_measures(detail, measures).join(statistics, "measure", "left")
    return summary.fillna(0, ["filled_rows", "nonzero_rows"])


def measure_drift(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Flag months where a source's measure total changes to or from zero, flips sign, or more than doubles or halves."""
    detail = scan_months(Tables(spark, data_dir, first_period, last_period).detail)
    series_keys = ["source", "measure"]
    totals = sum_measures(detail, ["period", "source"], find_measures(detail.schema))
    lagged_df = fill_missing_months(
        totals, series_keys, "amount", first_period, last_period
    ).withColumn(
        "before", lag("amount").over(Window.partitionBy(*series_keys).orderBy("month"))
    )
    current = col("amount")
    previous = col("before")
    drift_type = (
        when(previous == 0, "APPEARED")
        .when(current == 0, "VANISHED")
        .when((current < 0) != (previous < 0), "SIGN_FLIP")
        .when(F.abs(current) > 2 * F.abs(previous), "JUMP")
        .when(2 * F.abs(current) < F.abs(previous), "DROP")
    )
    return (
        lagged_df.where(current != previous)
        .select(
            "period",
            *series_keys,
            drift_type.alias("finding"),
            current.cast(PROFILE_AMOUNT_TYPE).alias("total"),
            previous.cast(PROFILE_AMOUNT_TYPE).alias("previous_total"),
        )
        .where(col("finding").isNotNull())
    )


def measure_correlations(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    threshold: float = 0.99,
    min_merchants: int = 10,
) -> DataFrame:
    """Return measure pairs that are highly correlated across merchants, suggesting duplicated or redundant columns."""
    detail = Tables(spark, data_dir, period, period).detail
    merchant_detail = with_party_keys(detail).where(col("merchant").isNotNull())
    merchant_totals = sum_measures(
        merchant_detail, ["merchant"], [*find_measures(detail.schema), EACH_ROW]
    )
    pairs = compute_correlations(
        merchant_totals, "merchant", min_merchants
    ).withColumnRenamed("shared", "shared_merchants")
    return pairs.where(F.abs("correlation") >= threshold)


def approx_measure_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each measure's non-zero values, for setting thresholds and detecting outliers.

    Each estimate is an observed value within 0.1 percent of the true rank. The sketch uses doubles, and distinct
    decimals can round to the same double. A second scan therefore counts the values below and at each approximate
    quantile and selects the decimal value by rank.
    """
    detail = Tables(spark, data_dir).detail
    measures = find_measures(detail.schema)
    nonzero_df = to_long(detail, [], measures).where(col("amount") != 0)
    double_amount = col("amount").cast("double")
    exact_amount = col("exact")
    sketch = percentile_approx(
        double_amount, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )

    # Small enough to broadcast: one row per measure column.
    quantiles_df = checkpoint(
        nonzero_df.groupBy("measure_id").agg(
            count("*").alias("value_count"), sketch.alias("marks")
        )
    )
    bucket_bounds = [get("marks", index) for index in range(len(percents))]
    ranked_df = (
        nonzero_df.join(broadcast(quantiles_df), "measure_id")
        .withColumn(
            "mark",
            array_min(
                array(*[when(double_amount <= bound, bound) for bound in bucket_bounds])
            ),
        )
        .groupBy(
            "measure_id",
            "mark",
            when(double_amount == col("mark"), col("amount")).alias("exact"),
        )
        .count()
        .where(col("mark").isNotNull())
        .withColumn(
            "rank",
            F.sum("count").over(
                Window.partitionBy("measure_id").orderBy("mark", exact_amount)
            ),
        )
    )
    targets_df = quantiles_df.select(
        "*",
        explode(map_from_arrays(lit(list(percents)), "marks")).alias("percent", "mark"),
    )
    meets_target_rank = 100 * col("rank") >= col("percent") * col("value_count")
    return (
        targets_df.join(ranked_df, ["measure_id", "mark"])
        .groupBy(measure_name(measures), "percent", "value_count")
        .agg(
            coalesce(F.min(when(meets_target_rank, exact_amount)), F.max(exact_amount))
            .cast(PROFILE_AMOUNT_TYPE)
            .alias("estimate")
        )
    )
