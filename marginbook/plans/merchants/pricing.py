"""Audit checks on merchant pricing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from marginbook.business import CURRENT_PERIOD
from marginbook.functions.amounts import CENTS_TYPE, prorate, total
from marginbook.operators.filters import scan_periods
from marginbook.operators.joins import lookup_join
from marginbook.operators.ranking import lower_median, with_running_totals
from marginbook.operators.segments import classify, with_party_keys
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint


def commission_rate_outliers(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    deviations: int = 5,
) -> DataFrame:
    """Find merchants whose commission rate, in basis points, is an outlier within their segment.

    An outlier is more than ``deviations`` median absolute deviations (MAD) from the segment median.
    """
    merchants = _aggregate_merchant_totals(
        Tables(spark, data_dir, period, period), period, "volume", "gross_commission"
    )
    rate = prorate(col("gross_commission"), lit(10_000), col("volume"))
    rates = checkpoint(
        merchants.where(col("volume") > 0).select(
            "segment", "merchant", "volume", rate.alias("rate")
        )
    )

    def with_segment_median(
        df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        return lookup_join(
            df,
            checkpoint(lower_median(df, ["segment"], value_col, output_col)),
            ["segment"],
        )

    abs_deviation = F.abs(col("rate") - col("median_rate")).cast(CENTS_TYPE)
    rate_deviations = with_segment_median(rates, "rate", "median_rate").withColumn(
        "distance", abs_deviation
    )
    rates_with_mad = with_segment_median(
        rate_deviations, "distance", "median_deviation"
    )
    return rates_with_mad.where(
        col("distance") > deviations * col("median_deviation")
    ).drop("distance")


def audit_sample(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD, points: int = 25
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of each segment's merchants, weighted by absolute net commission.

    The cumulative weight, in merchant order, is split into ``points`` equal intervals and each midpoint is sampled.
    """
    merchants = _aggregate_merchant_totals(
        Tables(spark, data_dir, period, period), period, "net_commission"
    )
    weight = F.abs("net_commission")
    weights = merchants.where(weight > 0).select(
        "segment", "merchant", weight.alias("weight")
    )
    cumulative_weights = with_running_totals(
        weights, ["segment"], ["merchant"], {"weight": col("weight")}
    )

    def count_points_up_to(position: Column) -> Column:
        total_weight = col("total_weight")
        return call_function(
            "div", position * (2 * points) + total_weight, total_weight * 2
        )

    running_weight = col("running_weight")
    hits = count_points_up_to(running_weight) - count_points_up_to(
        running_weight - col("weight")
    )
    return cumulative_weights.select(
        *weights.columns, hits.cast("int").alias("hits")
    ).where(col("hits") > 0)


def _aggregate_merchant_totals(
    tables: Tables, period: int, *measures: str
) -> DataFrame:
    rows = with_party_keys(scan_periods(tables.detail, period, period)).where(
        col("merchant").isNotNull()
    )
    by_merchant = classify(rows, tables.segments).groupBy("segment", "merchant")
    return by_merchant.agg(*[total(measure).alias(measure) for measure in measures])
