"""The monthly P&L statement in wide and long formats, and the network-fee summary."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from marginbook.business import COMPARABLE_START, HISTORY_START
from marginbook.functions.amounts import sign
from marginbook.functions.codes import is_sponsored
from marginbook.operators import ledger
from marginbook.operators.filters import sort_report, scan_periods
from marginbook.operators.statement import (
    StatementOptions,
    build_full_layout,
    build_long_statement,
    build_segment_postings,
    compute_statement_lines,
    build_wide_statement,
)
from marginbook.sources import chart
from marginbook.sources.chart import EACH_ROW, Term
from marginbook.sources.layout import HEADLINE_MEASURES
from marginbook.sources.publishing import export_result, sized_by_period
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder

CURRENT_MONTH_OPTIONS = StatementOptions()
COMPARABLE_MONTHS_OPTIONS = StatementOptions(first_period=COMPARABLE_START)
FULL_HISTORY_OPTIONS = StatementOptions(first_period=HISTORY_START)
FEE_SUMMARY_OPTIONS = StatementOptions(first_period=COMPARABLE_START, exclude_sub=True)
LARGEST_GROUP_OPTIONS = StatementOptions(economic_group="Zelmoq Group")


def segment_pnl(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Build the full P&L statement, with one row per period, source and segment, and one column per line.

    Columns are in account order: KPIs, lines with their subtotals, each section's result, the three margins
    with and without affiliation cost, and six sign flags.
    """
    tables = Tables(spark, data_dir, *options.periods)
    columns = build_full_layout(tables.lines, tables.terms)
    return build_wide_statement(
        tables.detail, tables.segments, tables.terms, columns, options
    )


def scheme_fee_summary(
    spark: SparkSession, data_dir: str, options: StatementOptions = FEE_SUMMARY_OPTIONS
) -> DataFrame:
    """Summarise card-network fees for acquiring and push payments, alongside the acquirer's volume and commissions.

    Headline measures include only rows known to be non-subsidiary; fees include all selected rows.
    """
    tables = Tables(spark, data_dir, *options.periods)
    # Collapse fees to their heading, except with gross-up, which is rounded per line.
    fee_terms = [
        term if options.gross_up else replace(term, line_code=headings[0])
        for headings in (chart.ACQUIRING_FEES, chart.PUSH_FEES)
        for term in chart.filter_terms_under(tables.terms, headings)
    ]
    terms = [
        *fee_terms,
        *(
            Term(ledger.plain_line_code(name), name, only_if=("non_sub",))
            for name in HEADLINE_MEASURES
        ),
        *ledger.build_plain_terms(EACH_ROW),
    ]
    # Aggregate in long format so each posting updates one sum instead of six, then pivot the small result in the
    # same shuffle that sorts it.
    summary = (
        compute_statement_lines(tables.detail, tables.segments, terms, options)
        .repartitionByRange(*options.keys)
        .groupBy(*options.keys)
        .agg(
            *[ledger.plain_total(name).alias(name) for name in HEADLINE_MEASURES],
            ledger.line_total(chart.ACQUIRING_FEES).alias("acquiring_fees"),
            ledger.line_total(chart.PUSH_FEES).alias("push_fees"),
        )
    )
    return sort_report(summary, options.keys)


def pnl_history(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = FULL_HISTORY_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the long-format statement, using the formulas effective in each month, and read it back.

    Only the partitions for this run's periods are overwritten.
    """
    tables = Tables(spark, data_dir, *options.periods)
    lines = build_long_statement(
        tables.detail, tables.segments, tables.lines, tables.terms, options
    )
    published_df = export_result(
        sized_by_period(lines.select(*options.line_keys, "kind", "amount")),
        output_folder(spark, output_dir, "pnl_history"),
        covering=range(options.first_period, options.last_period + 1),
    )
    return scan_periods(published_df, options.first_period, options.last_period)


def pnl_economic_group(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = LARGEST_GROUP_OPTIONS,
) -> DataFrame:
    """Return the non-zero statement lines for one economic group. Use ``'-'`` for ungrouped rows or None for all rows."""
    tables = Tables(spark, data_dir, *options.periods)
    lines = build_long_statement(
        tables.detail, tables.segments, tables.lines, tables.terms, options
    )
    return lines.select(*options.line_keys, "amount")


def pnl_split_by_lookup(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return margins split by both segment lookups, to reconcile with legacy reports that use this finer grain."""
    tables = Tables(spark, data_dir, *options.periods)
    options = replace(options, split_by_lookup=True)
    volume_codes = ["volume_consolidated"]
    terms = ledger.build_margin_terms(
        tables.terms, by_line=options.gross_up
    ) + chart.filter_terms_under(tables.terms, volume_codes)
    lines = compute_statement_lines(tables.detail, tables.segments, terms, options)
    return ledger.margins(
        lines, options.keys, volume_consolidated=ledger.line_total(volume_codes)
    ).select(
        *options.keys,
        *volume_codes,
        "revenue",
        *ledger.MARGINS,
        sign("direct_margin").alias("sign_direct_margin"),
    )


def pnl_sponsored_view(
    spark: SparkSession,
    data_dir: str,
    options: StatementOptions = COMPARABLE_MONTHS_OPTIONS,
) -> DataFrame:
    """Return margins with the sponsor's business attributed to the segments of the sponsored merchants."""
    tables = Tables(spark, data_dir, *options.periods)
    detail = tables.detail.withColumn(
        "sponsored_rows", when(is_sponsored(tables.rules), 1)
    )
    terms = ledger.build_margin_terms(
        tables.terms, "sponsored_rows", "volume", by_line=options.gross_up
    )
    lines = compute_statement_lines(
        detail, tables.segments, terms, replace(options, use_sponsored=True)
    )
    return ledger.margins(
        lines,
        options.keys,
        sponsored_rows=ledger.plain_total("sponsored_rows").cast("bigint"),
        volume=ledger.plain_total("volume"),
    ).select(*options.keys, "sponsored_rows", "volume", "revenue", *ledger.MARGINS)
