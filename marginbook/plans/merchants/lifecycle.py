"""Merchant lifecycle analysis. Window partitions stay small, as each holds one merchant's or one cohort's months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, stack, when

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import total
from marginbook.functions.codes import parse_numeric_key
from marginbook.functions.periods import (
    period_to_index,
    month_index,
    month_index_to_period,
    date_to_period,
)
from marginbook.operators import ledger
from marginbook.operators.filters import scan_months
from marginbook.operators.ranking import with_run_ids
from marginbook.sources import chart
from marginbook.sources.tables import Tables


def loss_streaks(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    min_months: int = 3,
) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in which a merchant's direct margin was negative."""
    loss_months = _aggregate_merchant_months(
        Tables(spark, data_dir, first_period, last_period)
    ).where(col("direct_margin") < 0)
    return (
        with_run_ids(loss_months, ["merchant"])
        .groupBy("merchant", "run")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").cast("int").alias("months"),
            total("direct_margin").alias("direct_margin"),
            (F.max("period") == last_period).alias("ongoing"),
        )
        .where(col("months") >= min_months)
        .drop("run")
    )


def vintage_cohorts(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Aggregate merchants by sign-up cohort and age in months, with a cumulative margin to show the payback point."""
    tables = Tables(spark, data_dir, first_period, last_period)
    cohorts = (
        tables.segments.groupBy(parse_numeric_key("merchant_code").alias("merchant"))
        .agg(date_to_period(F.min("joined_on")).alias("cohort"))
        .where(col("cohort") >= first_period)
    )
    affiliation_cost = ledger.line_total(chart.AFFILIATION_COST)
    monthly_margins = _aggregate_merchant_months(
        tables, affiliation_cost=affiliation_cost
    )
    return (
        monthly_margins.join(cohorts, "merchant")
        .where(col("period") >= col("cohort"))
        .groupBy("cohort", (col("month") - month_index(col("cohort"))).alias("age"))
        .agg(
            F.count("*").alias("merchants"),
            total("affiliation_cost").alias("affiliation_cost"),
            total("direct_margin").alias("direct_margin"),
        )
        .withColumn(
            "running_margin",
            F.sum("direct_margin").over(Window.partitionBy("cohort").orderBy("age")),
        )
    )


def merchant_activity_flow(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Count active (new, retained or returning) and churned merchants for each month after the first."""
    month = col("month")
    active_months = (
        scan_months(Tables(spark, data_dir, first_period, last_period).detail)
        .groupBy(
            parse_numeric_key("merchant_code").alias("merchant"),
            month_index(col("period")).alias("month"),
        )
        .agg(F.sum("txns").alias("txns"))
        .where(col("merchant").isNotNull() & (col("txns") > 0))
    )
    merchant_window = Window.partitionBy("merchant").orderBy("month")
    adjacent_months = active_months.select(
        "month",
        lag("month").over(merchant_window).alias("before"),
        lead("month").over(merchant_window).alias("after"),
    )
    prev_active = col("before")
    next_active = col("after")
    activity_event = (
        when(prev_active.isNull(), "first_time")
        .when(prev_active == month - 1, "retained")
        .otherwise("returned")
    )
    churn_event = when(~next_active.eqNullSafe(month + 1), "lost")
    events = adjacent_months.select(
        stack(lit(2), month, activity_event, month + 1, churn_event).alias(
            "month", "event"
        )
    )

    event = col("event")
    counts = {"trading": count_if(event != "lost")}
    counts |= {
        name: count_if(event == name)
        for name in ("first_time", "retained", "returned", "lost")
    }
    monthly_counts = events.groupBy("month").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    calendar = spark.range(
        period_to_index(first_period) + 1,
        period_to_index(last_period) + 1,
        numPartitions=1,
    ).toDF("month")
    return (
        calendar.join(monthly_counts, "month", "left")
        .select(month_index_to_period(month).alias("period"), *counts)
        .fillna(0)
    )


def _aggregate_merchant_months(tables: Tables, **extra_aggs: Column) -> DataFrame:
    postings = ledger.build_postings(
        scan_months(tables.detail),
        ledger.build_margin_terms(tables.terms, by_line=True),
    )
    monthly_margins = ledger.compute_direct_margins(
        postings.where(col("merchant").isNotNull()),
        ["merchant", "period"],
        **extra_aggs
    )
    return monthly_margins.withColumn("month", month_index(col("period")))
