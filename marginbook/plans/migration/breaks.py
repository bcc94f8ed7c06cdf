"""Analysis of reconciliation breaks, so that migration defects can be fixed in bulk.

A *break* is a period, source, merchant and measure whose sums in the two systems differ by more than the tolerance.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from marginbook.business import CURRENT_PERIOD, MATERIAL_DIFFERENCE, TOLERANCE
from marginbook.functions.amounts import total
from marginbook.functions.literals import string_array_literal
from marginbook.functions.periods import has_valid_month, month_index
from marginbook.operators import compare
from marginbook.operators.conform import MERCHANT_KEYS
from marginbook.operators.ranking import with_run_ids
from marginbook.operators.reshape import collect_amount_map
from marginbook.plans.migration.reconciliation import read_systems


def reconcile_scorecard(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return both systems' totals and the break counts by type and size for each month and measure."""
    systems = read_systems(spark, data_dir)
    is_break = compare.exceeds_tolerance(tolerance)
    in_left = col("in_left")
    in_right = col("in_right")
    metrics = {
        "left_total": total("left_value"),
        "right_total": total("right_value"),
        "different": count_if(is_break & in_left & in_right),
        "left_only": count_if(is_break & ~in_right),
        "right_only": count_if(is_break & ~in_left),
        "material": count_if(is_break & compare.exceeds_tolerance(MATERIAL_DIFFERENCE)),
        "absolute_difference": total(F.abs("difference"), is_break),
    }
    period_metrics = (
        compare.align_sides(
            systems.left, systems.right, MERCHANT_KEYS, systems.measures
        )
        .groupBy("period", "measure")
        .agg(
            struct(*[metric.alias(name) for name, metric in metrics.items()]).alias(
                "score"
            )
        )
        .groupBy("period")
        .agg(collect_amount_map("measure", "score").alias("scores"))
    )
    measure = col("measure")
    return period_metrics.withColumn(
        "measure", explode(string_array_literal(systems.measures))
    ).select(
        "period",
        "measure",
        *[
            coalesce(col("scores")[measure][name], lit(0)).alias(name)
            for name in metrics
        ],
        measure.isin(systems.one_sided).alias("expected"),
    )


def reconcile_break_causes(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Summarize breaks by month, measure and likely cause, such as a missing value, sign flip or unit mismatch."""
    systems = read_systems(spark, data_dir)
    left = col("left_value")
    right = col("right_value")
    cause = (
        when(col("measure").isin(systems.one_sided), "EXPECTED")
        .when(compare.any_null(MERCHANT_KEYS), "BAD_KEY")
        .when(~col("in_left") | ~col("in_right"), "MISSING_KEY")
        .when((left == 0) | (right == 0), "ZERO_SIDE")
        .when(right == -left, "SIGN_FLIP")
        .when(right == left * 2, "DOUBLED")
        .when(right == left * 100, "SCALED")
        .when(~compare.exceeds_tolerance(MATERIAL_DIFFERENCE), "SMALL")
        .otherwise("OTHER")
    )
    return (
        compare.reconcile(
            systems.left, systems.right, MERCHANT_KEYS, systems.measures, tolerance
        )
        .groupBy("period", "measure", cause.alias("cause"))
        .agg(
            count("*").alias("breaks"),
            total(F.abs("difference")).alias("absolute_difference"),
        )
    )


def reconcile_break_aging(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return each break in the period with the run of consecutive months for which it has been open."""
    period_col = col("period")
    is_comparable = (
        ~compare.any_null(MERCHANT_KEYS)
        & has_valid_month(period_col)
        & (period_col <= period)
    )
    systems = read_systems(spark, data_dir).where(is_comparable)
    differences = compare.net_differences(
        systems.left, systems.right, MERCHANT_KEYS, systems.paired
    )
    series_keys = ["source", "merchant", "measure"]
    breaks = differences.where(compare.exceeds_tolerance(tolerance)).withColumn(
        "month", month_index(period_col)
    )
    return (
        with_run_ids(breaks, series_keys)
        .groupBy(*series_keys, "run")
        .agg(
            F.max(when(period_col == period, col("difference"))).alias("difference"),
            F.min(period_col).alias("open_since"),
            count("*").cast("int").alias("months_open"),
            total("difference").alias("run_difference"),
        )
        .where(col("difference").isNotNull())
        .drop("run")
    )


def reconcile_offsetting_measures(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Find measure pairs whose breaks offset exactly for a merchant, indicating amounts in the wrong column."""
    systems = read_systems(spark, data_dir).where(~compare.any_null(MERCHANT_KEYS))
    breaks = compare.reconcile(
        systems.left,
        systems.right,
        MERCHANT_KEYS,
        systems.paired,
        tolerance,
        null_safe=True,
    )
    difference = col("difference")

    # Breaks can only offset if they share a key and absolute difference. Collect their measure names into arrays,
    # whose size is bounded by the schema, and aggregate identical patterns per merchant before exploding into pairs.
    patterns = (
        breaks.where(col("in_left") & col("in_right"))
        .groupBy(*MERCHANT_KEYS, F.abs(difference).alias("size"))
        .agg(
            compare.collect_measure_names(difference > 0).alias("short"),
            compare.collect_measure_names(difference < 0).alias("over"),
        )
        .where((size("short") > 0) & (size("over") > 0))
        .groupBy("merchant", "short", "over")
        .agg(count("*").alias("offsets"), F.sum("size").alias("moved"))
    )
    pairs = patterns.withColumn("short", explode("short")).withColumn(
        "over", explode("over")
    )
    sorted_pair = least("short", "over").alias("measure_a"), greatest(
        "short", "over"
    ).alias("measure_b")
    return pairs.groupBy(*sorted_pair).agg(
        F.sum("offsets").alias("offsets"),
        count_distinct("merchant").alias("merchants"),
        total("moved").alias("moved_amount"),
    )
