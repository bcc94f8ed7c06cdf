"""Merchant lifetime value: current margin projected over the expected lifetime of similar merchants.

A merchant is *open* in a month if its summed status is above 0, and its *span* runs from its first open month to its
last. Attrition is estimated with a life table: for each segment and tenure, the fraction of merchant-months that ended
a span. Merchants that are still open are right-censored and contribute the months they have survived, which avoids
underestimating lifetimes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import total
from marginbook.functions.periods import (
    add_months,
    period_to_index,
    month_index,
    date_to_period,
)
from marginbook.operators import ledger
from marginbook.operators.filters import scan_months
from marginbook.operators.joins import lookup_join, null_safe_join
from marginbook.operators.reshape import collect_amount_map
from marginbook.operators.segments import build_code_segment_lookup, with_party_keys
from marginbook.sources import chart
from marginbook.sources.schema import exact_columns
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import staged


@dataclass(frozen=True)
class ValuationConfig:
    """Observation window and projection settings for merchant lifetime value.

    Attributes:
        first_period: First month of the attrition observation window, as yyyymm.
        last_period: Month as of which open merchants are valued.
        margin_months: Number of trailing months over which a merchant's margin is averaged.
        mature_years: Tenure in years from which attrition is assumed to be constant.
        horizon: Number of future months to project.
        discount_rate: Monthly discount rate applied to future margin.
    """

    first_period: int = HISTORY_START
    last_period: int = CURRENT_PERIOD
    margin_months: int = 12
    mature_years: int = 3
    horizon: int = 60
    discount_rate: float = 0.01

    def __post_init__(self):
        if self.margin_months < 1 or self.horizon < 1:
            raise ValueError("margin_months and horizon must be at least 1")


def merchant_lifetime_value(
    spark: SparkSession, data_dir: str, config: ValuationConfig = ValuationConfig()
) -> DataFrame:
    """Return each open merchant's monthly margin, expected remaining months and discounted lifetime value.

    Margin is the contribution margin excluding affiliation cost, which is incurred whether or not the merchant stays.
    Tenure is measured from the start of the span, or from the join date if that is earlier.
    """
    tables = Tables(spark, data_dir, config.first_period, config.last_period)
    as_of_month = period_to_index(config.last_period)
    spans = staged(_spans(tables))
    age = least(as_of_month - col("since"), lit(12 * config.mature_years))
    margin_start = greatest("first", lit(as_of_month - config.margin_months + 1))
    open_merchants = spans.where(col("last") == as_of_month).withColumns(
        {"age": age, "counted_from": margin_start}
    )

    # Expected lifetime depends only on segment and age, so compute it once per cohort.
    cohorts = open_merchants.select("segment", "age").distinct()
    lifetimes = null_safe_join(
        cohorts, _compute_attrition_rates(spans, config), ["segment"], "left"
    )
    lifetimes = staged(
        lifetimes.withColumn("outlook", _expected_lifetime(config)).select(
            "segment", "age", "outlook.*"
        )
    )
    total_margin = total("margin", col("month") >= col("counted_from")).cast("double")
    margins = (
        open_merchants.join(
            _compute_monthly_margins(tables, config), "merchant", "left"
        )
        .groupBy("merchant", "segment", "age", "counted_from")
        .agg(
            (total_margin / (as_of_month - col("counted_from") + 1)).alias(
                "monthly_margin"
            )
        )
    )
    lifetime_value = col("monthly_margin") * col("discounted_months")
    return lookup_join(staged(margins), lifetimes, ["segment", "age"]).select(
        "merchant",
        "segment",
        "monthly_margin",
        "expected_months",
        lifetime_value.alias("lifetime_value"),
    )


def _spans(tables: Tables) -> DataFrame:
    """Return each merchant's ``segment``, span (``first``, ``last``) and tenure start (``since``) as month indexes."""
    (status,) = exact_columns(tables.detail.schema, ["status"])
    joined_month = month_index(date_to_period(F.min("joined_on"))).alias("joined")
    return (
        with_party_keys(scan_months(tables.detail))
        .groupBy("merchant", month_index(col("period")).alias("month"))
        .agg(F.sum(status).alias("status"))
        .where(col("merchant").isNotNull() & (col("status") > 0))
        .groupBy("merchant")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .join(build_code_segment_lookup(tables.segments), "merchant", "left")
        .join(
            with_party_keys(tables.segments).groupBy("merchant").agg(joined_month),
            "merchant",
            "left",
        )
        .select(
            "merchant",
            "segment",
            "first",
            "last",
            least("first", "joined").alias("since"),
        )
    )


def _compute_monthly_margins(tables: Tables, config: ValuationConfig) -> DataFrame:
    terms = chart.filter_terms_under(
        tables.terms, chart.REVENUE + chart.OPERATING_COST + chart.OPERATING_EXPENSES
    )
    recent_detail = scan_months(
        tables.detail, add_months(config.last_period, 1 - config.margin_months)
    )
    return (
        ledger.build_postings(recent_detail, ledger.exclude_affiliation_terms(terms))
        .groupBy("merchant", month_index(col("period")).alias("month"))
        .agg(F.sum(ledger.margin_effect()).alias("margin"))
    )


def _compute_attrition_rates(spans: DataFrame, config: ValuationConfig) -> DataFrame:
    """Return an ``attrition`` map from tenure to monthly attrition rate for each segment.

    The current month is excluded because it is not yet known whether it ends a span.
    """
    month = col("month")
    return (
        spans.withColumn("month", explode(sequence("first", "last")))
        .where(month < period_to_index(config.last_period))
        .groupBy("segment", _tenure_years(month - col("since"), config).alias("tenure"))
        .agg((count_if(month == col("last")) / count("*")).alias("share"))
        .groupBy("segment")
        .agg(collect_amount_map("tenure", "share").alias("attrition"))
    )


def _expected_lifetime(config: ValuationConfig) -> Column:
    """Sum the survival probabilities over the horizon, undiscounted and discounted, given an ``age`` in months."""

    def build_state(
        survival_prob: Column, expected: Column, discounted: Column
    ) -> Column:
        sums = expected.alias("expected_months"), discounted.alias("discounted_months")
        return struct(survival_prob.alias("chance"), *sums)

    def advance_month(acc: Column, months_ahead: Column) -> Column:
        attrition_rate = col("attrition")[
            _tenure_years(col("age") + months_ahead - 1, config)
        ]
        survival_prob = acc["chance"] * (1 - coalesce(attrition_rate, lit(0)))
        discounted = survival_prob / F.pow(1 + config.discount_rate, months_ahead)
        return build_state(
            survival_prob,
            acc["expected_months"] + survival_prob,
            acc["discounted_months"] + discounted,
        )

    return aggregate(
        sequence(lit(1), lit(config.horizon)),
        build_state(*map(lit, (1.0, 0.0, 0.0))),
        advance_month,
    )


def _tenure_years(months: Column, config: ValuationConfig) -> Column:
    return least(floor(months / 12), lit(config.mature_years))
