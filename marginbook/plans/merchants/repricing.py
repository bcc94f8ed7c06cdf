"""Estimate the impact of price changes against a control group of similar merchants with stable prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, size, try_divide, when

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import (
    sum_amount_array,
    to_millionths,
    quotient,
    sign,
    total,
)
from marginbook.functions.periods import month_index
from marginbook.operators.filters import scan_months
from marginbook.operators.neighbours import with_nearest_neighbours
from marginbook.operators.segments import build_code_segment_lookup, with_party_keys
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import staged

_SUM_COLUMNS = [
    "volume_before",
    "volume_after",
    "net_commission_before",
    "net_commission_after",
]


def repricing_impact(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    months: int = 3,
    step: int = 5,
    controls: int = 5,
) -> DataFrame:
    """Detect sustained changes in merchants' commission rates and estimate the net commission gained or lost.

    A change is sustained if every rate in the ``months`` months starting with it is at least ``step`` basis points
    above, or below, every rate in the preceding ``months`` months. Each change is matched to up to ``controls``
    merchants in the same segment with the nearest prior volume, among those whose rates varied by less than ``step``.
    ``effect`` is the net commission after the change minus the counterfactual: the prior net commission scaled by the
    controls' volume growth. It is null when there are no controls.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    rate_stats = _with_before_after_stats(
        _compute_monthly_rates(scan_months(tables.detail)), months
    )
    rate_range = greatest("highest_before", "highest_after") - least(
        "lowest_before", "lowest_after"
    )
    direction = (
        when(col("lowest_after") - col("highest_before") >= step, "UP")
        .when(col("lowest_before") - col("highest_after") >= step, "DOWN")
        .when(rate_range < step, "STEADY")
    )
    classified = staged(
        rate_stats.select(
            "merchant", "period", direction.alias("direction"), *_SUM_COLUMNS
        )
        .where(col("direction").isNotNull())
        .join(build_code_segment_lookup(tables.segments), "merchant", "left")
    )

    is_steady = col("direction") == "STEADY"
    match_keys = ["period", "segment"]
    candidates = classified.where(is_steady).select(
        *match_keys, "merchant", "volume_before", "volume_after"
    )
    matched = with_nearest_neighbours(
        classified.where(~is_steady),
        candidates,
        match_keys,
        "volume_before",
        "merchant",
        controls,
    )
    control_before, control_after = (
        sum_amount_array(col(f"nearest.volume_{side}")).cast("double")
        for side in ("before", "after")
    )
    control_growth = try_divide(control_after, control_before)
    return matched.select(
        *["merchant", "period", "direction", *_SUM_COLUMNS],
        size("nearest").alias("controls"),
        control_growth.alias("control_growth"),
        (
            col("net_commission_after") - col("net_commission_before") * control_growth
        ).alias("effect"),
    )


def _compute_monthly_rates(detail: DataFrame) -> DataFrame:
    """Compute the gross commission ``rate``, in whole basis points, for each merchant-month with positive volume."""
    return (
        with_party_keys(detail)
        .where(col("merchant").isNotNull())
        .groupBy("merchant", "period")
        .agg(
            *[
                total(measure).alias(measure)
                for measure in ("volume", "gross_commission", "net_commission")
            ]
        )
        .where(col("volume") > 0)
        .withColumn("rate", _to_basis_points(col("gross_commission"), col("volume")))
    )


def _to_basis_points(numerator: Column, denominator: Column) -> Column:
    """Return the ratio in basis points, rounded half away from zero. Integer arithmetic avoids double rounding."""
    return sign(numerator) * quotient(
        20_000 * to_millionths(F.abs(numerator)) + to_millionths(denominator),
        2 * to_millionths(denominator),
    )


def _with_before_after_stats(rates: DataFrame, months: int) -> DataFrame:
    """Add sums and min/max rates over the before and after windows, keeping only rows where both are complete."""
    merchant_window = Window.partitionBy("merchant").orderBy(month_index(col("period")))
    frames = {
        "before": merchant_window.rangeBetween(-months, -1),
        "after": merchant_window.rangeBetween(0, months - 1),
    }
    aggs = {"rates": count("rate"), "lowest": F.min("rate"), "highest": F.max("rate")}
    aggs |= {measure: F.sum(measure) for measure in ("volume", "net_commission")}
    window_columns = {
        f"{name}_{side}": agg.over(frame)
        for side, frame in frames.items()
        for name, agg in aggs.items()
    }
    return rates.withColumns(window_columns).where(
        (col("rates_before") == months) & (col("rates_after") == months)
    )
