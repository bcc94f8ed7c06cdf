"""What-if scenarios that show how accounting choices affect the statement."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from marginbook.business import COMPARABLE_START, CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import scale_by, total
from marginbook.operators import ledger
from marginbook.operators.statement import (
    SEGMENT_KEYS,
    StatementOptions,
    filter_lines,
    build_segment_postings,
)
from marginbook.sources import chart
from marginbook.sources.tables import Tables


def pnl_cash_basis(
    spark: SparkSession,
    data_dir: str,
    first_period: int = COMPARABLE_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return expenses and margins excluding amortisation and depreciation, along with the excluded amount."""
    expense_headings = chart.OPERATING_EXPENSES + chart.ALLOCATED_EXPENSES
    margins = _compute_margins_without_treatment(
        Tables(spark, data_dir, first_period, last_period),
        chart.NON_CASH,
        expense_headings,
    )
    non_cash_removed = col("removed").alias("non_cash_removed")
    return margins.select(
        *SEGMENT_KEYS,
        "operating_expenses",
        "allocated_expenses",
        non_cash_removed,
        *ledger.MARGINS,
    )


def pnl_without_affiliation(
    spark: SparkSession,
    data_dir: str,
    first_period: int = COMPARABLE_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return margins excluding affiliation (merchant acquisition) cost, flagging segments that become profitable."""
    margins = _compute_margins_without_treatment(
        Tables(spark, data_dir, first_period, last_period), chart.AFFILIATION, ["3.2"]
    )
    return margins.select(
        *SEGMENT_KEYS,
        col("remaining").alias("other_services_cost"),
        col("removed").alias("affiliation_removed"),
        *ledger.MARGINS,
        ((col("direct_margin") > 0) & (col("booked_margin") <= 0)).alias(
            "turns_profitable"
        ),
    )


def pnl_gross_up(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    rate: Decimal = StatementOptions.gross_up_rate,
) -> DataFrame:
    """Return before and after amounts for every line and subtotal changed by the withholding-tax gross-up.

    Each leaf line is rounded once, and subtotals are sums of the rounded leaf amounts.
    """
    tables = Tables(spark, data_dir, period, period)
    options = StatementOptions(period, period, gross_up_rate=rate)
    sections = sorted(
        {
            term.line_code.split(".")[0]
            for term in tables.terms
            if term.treatment == chart.GROSS_UP
        }
    )
    amount_exprs = {
        "plain_amount": total("amount"),
        "grossed_amount": ledger.gross_up(options.gross_up_factor),
    }
    leaf_totals = (
        build_segment_postings(
            tables.detail,
            tables.segments,
            chart.filter_terms_under(tables.terms, sections),
            options,
        )
        .transform(ledger.sum_lines, SEGMENT_KEYS)
        .groupBy(*SEGMENT_KEYS, "line_code")
        .agg(*[expr.alias(name) for name, expr in amount_exprs.items()])
    )
    lines = ledger.rollup_accounts(leaf_totals, SEGMENT_KEYS, list(amount_exprs))
    changed_lines = lines.where(col("plain_amount") != col("grossed_amount"))
    account_lines = [line for line in tables.lines if line.kind != chart.KPI]
    return filter_lines(changed_lines, account_lines).select(
        *SEGMENT_KEYS, "line_code", *amount_exprs
    )


def pnl_scenario_grid(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    rate: Decimal = StatementOptions.gross_up_rate,
) -> DataFrame:
    """Compute margins for all eight combinations of cash basis, affiliation cost and gross-up in a single scan."""
    tables = Tables(spark, data_dir, period, period)
    options = StatementOptions(period, period, gross_up_rate=rate)
    keys = ["source", "segment"]
    flag_cols = ["cash_basis", "with_affiliation", "gross_up"]
    terms = ledger.build_margin_terms(tables.terms, by_line=True)
    scenarios = ledger.sum_lines(
        build_segment_postings(tables.detail, tables.segments, terms, options), keys
    )
    for flag_col in flag_cols:
        scenarios = scenarios.withColumn(flag_col, explode(lit([False, True])))

    treatment = col("treatment")
    amount = col("amount")
    adjusted_amount = (
        when(col("cash_basis") & (treatment == chart.NON_CASH), None)
        .when(~col("with_affiliation") & (treatment == chart.AFFILIATION), None)
        .when(
            col("gross_up") & (treatment == chart.GROSS_UP),
            scale_by(amount, options.gross_up_factor),
        )
        .otherwise(amount)
    )
    margins = ledger.margins(
        scenarios.withColumn("amount", adjusted_amount), keys + flag_cols
    )
    return margins.select(*keys, *flag_cols, *ledger.MARGINS)


def pnl_like_for_like(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return lines whose historical amounts change when restated with the formulas effective in ``last_period``."""
    tables = Tables(spark, data_dir, first_period, last_period)
    changing_terms = chart.find_changing_terms(tables.terms, first_period, last_period)
    line_codes = {term.line_code for term in tables.terms}
    affected_codes = sorted(
        code for code in line_codes if chart.filter_terms_under(changing_terms, [code])
    )

    keys = ["period", "source"]
    amount_cols = ["reported", "restated"]
    detail = tables.detail
    line_totals = (
        ledger.build_postings(
            detail, chart.filter_terms_under(tables.terms, affected_codes), dated=False
        )
        .groupBy(*keys, "line_code")
        .agg(
            total("amount", ledger.is_term_effective(col("period"))).alias("reported"),
            total("amount", ledger.is_term_effective(lit(last_period))).alias(
                "restated"
            ),
        )
    )
    return (
        ledger.rollup_accounts(line_totals, keys, amount_cols)
        .withColumn("difference", col("restated") - col("reported"))
        .where(col("line_code").isin(affected_codes) & (col("difference") != 0))
    )


def _compute_margins_without_treatment(
    tables: Tables, treatment: str, headings: Sequence[str]
) -> DataFrame:
    """Compute margins excluding ``treatment``, plus the amount removed from ``headings`` and the booked margin."""
    terms = ledger.build_margin_terms(tables.terms)
    postings = build_segment_postings(
        tables.detail, tables.segments, terms, StatementOptions(*tables.periods)
    )
    is_excluded = col("treatment") == treatment
    amount = col("amount")
    lines = ledger.sum_lines(postings, SEGMENT_KEYS).select(
        *SEGMENT_KEYS,
        "line_code",
        ledger.margin_effect().alias("booked_effect"),
        when(is_excluded, amount).alias("removed"),
        when(~is_excluded, amount).alias("amount"),
    )
    return ledger.margins(
        lines,
        SEGMENT_KEYS,
        remaining=ledger.line_total(headings),
        removed=total("removed", ledger.is_under_headings(headings)),
        booked_margin=total("booked_effect"),
    )
