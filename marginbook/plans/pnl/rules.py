"""Drill-down reports that trace statement lines to their source measures and chart-of-accounts rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import total
from marginbook.operators import ledger
from marginbook.operators.statement import (
    SEGMENT_KEYS,
    StatementOptions,
    build_segment_postings,
)
from marginbook.sources import chart
from marginbook.sources.layout import BASKET_MEASURES
from marginbook.sources.tables import Tables

_LINE_KEYS = ("period", "source", "line_code")


def line_breakdown(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Break down each line of the month's statement by source measure, with posting counts."""
    tables = Tables(spark, data_dir, period, period)
    return (
        build_segment_postings(
            tables.detail,
            tables.segments,
            tables.terms,
            StatementOptions(period, period),
        )
        .groupBy(*SEGMENT_KEYS, "line_code", "measure")
        .agg(count("*").alias("postings"), total("amount").alias("amount"))
    )


def guarded_lines(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return included and excluded amounts for lines with exclusion rules, such as network fees on push payments.

    Revenue routed by product is omitted, since an amount excluded from one of its lines belongs to another.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    filtered_terms = [
        term
        for term in tables.terms
        if term.skip_if and term.measure not in BASKET_MEASURES
    ]
    unfiltered_terms = [
        replace(term, skip_if=(), treatment="unguarded") for term in filtered_terms
    ]
    has_exclusions = col("treatment") != "unguarded"
    included_amount = total("amount", has_exclusions)
    return (
        ledger.build_postings(tables.detail, filtered_terms + unfiltered_terms)
        .groupBy(*_LINE_KEYS)
        .agg(
            included_amount.alias("let_in"),
            (total("amount", ~has_exclusions) - included_amount).alias("kept_out"),
        )
        .where(col("kept_out") != 0)
    )


def dated_lines(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return terms that start or end within the range, with amounts inside and outside their effective dates."""
    tables = Tables(spark, data_dir, first_period, last_period)
    changing_terms = chart.find_changing_terms(tables.terms, first_period, last_period)
    is_effective = ledger.is_term_effective(col("period"))
    return (
        ledger.build_postings(tables.detail, changing_terms, dated=False)
        .groupBy("line_code", "measure", "first_period", "last_period")
        .agg(
            total("amount", is_effective).alias("inside_dates"),
            total("amount", ~is_effective).alias("outside_dates"),
        )
    )


def swapped_lines(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Compare stored and reported chargebacks and bad debt, which the chart swaps in the subsidiary's early months."""
    tables = Tables(spark, data_dir, first_period, last_period)
    headings_by_measure = {"chargebacks": chart.CHARGEBACKS, "bad_debt": chart.BAD_DEBT}
    terms = chart.filter_terms_under(
        tables.terms, chart.CHARGEBACKS + chart.BAD_DEBT
    ) + ledger.build_plain_terms(*headings_by_measure)
    return (
        ledger.build_postings(tables.detail, terms)
        .groupBy("period", "source")
        .agg(
            *[
                ledger.plain_total(measure).alias(f"stored_{measure}")
                for measure in headings_by_measure
            ],
            *[
                ledger.line_total(headings).alias(f"reported_{measure}")
                for measure, headings in headings_by_measure.items()
            ],
        )
    )


def routed_lines(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return product-routed revenue by period, source, segment and target line."""
    tables = Tables(spark, data_dir, first_period, last_period)
    routed_terms = [term for term in tables.terms if term.measure in BASKET_MEASURES]
    return (
        build_segment_postings(
            tables.detail,
            tables.segments,
            routed_terms,
            StatementOptions(first_period, last_period),
        )
        .groupBy(*SEGMENT_KEYS, "line_code")
        .agg(total("amount").alias("amount"))
    )


def contra_lines(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return a gross-to-net reconciliation for lines that have deductions."""
    tables = Tables(spark, data_dir, first_period, last_period)
    contra_codes = sorted(
        {term.line_code for term in tables.terms if term.coefficient < 0}
    )
    is_deduction = col("coefficient") < 0
    return (
        ledger.build_postings(
            tables.detail, chart.filter_terms_under(tables.terms, contra_codes)
        )
        .groupBy(*_LINE_KEYS)
        .agg(
            total("amount", ~is_deduction).alias("gross"),
            total(-col("amount"), is_deduction).alias("deductions"),
            total("amount").alias("net"),
        )
    )
