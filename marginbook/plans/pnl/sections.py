"""Individual statement sections for the teams that own them. Each reads only the measure columns it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import ledger
from marginbook.operators.statement import (
    SECTION_RESULTS,
    SIGN_INDICATORS,
    StatementOptions,
    sort_in_account_order,
    build_wide_statement,
)
from marginbook.plans.pnl.statements import CURRENT_MONTH_OPTIONS
from marginbook.sources.chart import is_under, filter_terms_under
from marginbook.sources.layout import HEADLINE_MEASURES
from marginbook.sources.tables import Tables


def statement_section(
    spark: SparkSession,
    data_dir: str,
    headings: Sequence[str],
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return the statement columns for ``headings`` and their descendants, including hidden lines so totals reconcile."""
    tables = Tables(spark, data_dir, *options.periods)
    lines = sort_in_account_order(
        [line for line in tables.lines if is_under(line.code, headings)], tables.terms
    )
    if not lines:
        raise ValueError(
            f"the chart of accounts has no line under {', '.join(headings)}"
        )
    return build_wide_statement(
        tables.detail,
        tables.segments,
        filter_terms_under(tables.terms, headings),
        lines,
        options,
    )


def business_kpis(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return volume, transactions and commissions for the acquirer and for the subsidiary's acquiring business."""
    headings = [
        f"{measure}_{business}"
        for measure in HEADLINE_MEASURES
        for business in ("non_sub", "sub")
    ]
    return statement_section(spark, data_dir, headings, options)


def consolidated_kpis(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return consolidated volume, transactions and commissions, without double-counting the sponsor's activity."""
    return statement_section(
        spark,
        data_dir,
        [f"{measure}_consolidated" for measure in HEADLINE_MEASURES],
        options,
    )


def service_kpis(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return value-added service usage: transactions, volume, billable terminals and fraud screenings."""
    headings = [
        "vas_txns_total",
        "terminals_billed",
        "vas_volume_total",
        "screened_post",
        "screened_pre",
    ]
    return statement_section(spark, data_dir, headings, options)


def activity_counts(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return counts of detail rows, open accounts and transacting accounts, excluding the sponsor's own rows."""
    return statement_section(
        spark, data_dir, ["row_count", "status_count", "movement_count"], options
    )


def acquiring_revenue(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 1.1: commissions, other acquiring income and the items netted against them."""
    return statement_section(spark, data_dir, ["1.1"], options)


def acquiring_cost(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 1.2: authentication costs and fees for both card networks."""
    return statement_section(spark, data_dir, ["1.2"], options)


def processing_revenue(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 2.1: processing income by product, loans and top-ups."""
    return statement_section(spark, data_dir, ["2.1"], options)


def processing_cost(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 2.2: push-payment fees, top-ups and other processing costs."""
    return statement_section(spark, data_dir, ["2.2"], options)


def other_services_revenue(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 3.1: income from sign-up, rental, currency conversion, maintenance and devices."""
    return statement_section(spark, data_dir, ["3.1"], options)


def other_services_cost(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 3.2: currency conversion, device and merchant acquisition costs."""
    return statement_section(spark, data_dir, ["3.2"], options)


def operating_expenses(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 4: expenses deducted from gross margin to get contribution margin."""
    return statement_section(spark, data_dir, ["4"], options)


def allocated_expenses(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return section 5: allocated expenses deducted from contribution margin to get direct margin."""
    return statement_section(spark, data_dir, ["5"], options)


def statement_summary(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return the summary columns: section results, margins with and without affiliation cost, and sign flags."""
    tables = Tables(spark, data_dir, *options.periods)
    margin_cols = [
        f"{margin}{suffix}"
        for margin in ledger.MARGINS
        for suffix in ("", "_ex_affiliation")
    ]
    columns = [*SECTION_RESULTS.values(), *margin_cols, *SIGN_INDICATORS]
    return build_wide_statement(
        tables.detail, tables.segments, tables.terms, columns, options
    )
