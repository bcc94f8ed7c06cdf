"""The profit and loss statement by period, source and segment, in long and wide format."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from marginbook.business import CURRENT_PERIOD, SUB
from marginbook.functions.amounts import sign
from marginbook.functions.literals import quoted
from marginbook.operators import ledger
from marginbook.operators.filters import (
    filter_group,
    filter_sources,
    sort_report,
    scan_periods,
)
from marginbook.operators.reshape import map_lookup_sql, collect_amount_map
from marginbook.operators.segments import SegmentLookups
from marginbook.sources import chart
from marginbook.sources.chart import EACH_ROW, Line, Term
from marginbook.sources.constants import create_constant_table

SEGMENT_KEYS = ("period", "source", "segment")

# Fees billed from abroad are booked with 30 percent withholding tax already added.
BOOKED_TAX_FACTOR = Decimal("1.30")

# The result of each of the first three sections is its income minus its cost.
SECTION_RESULTS = {
    "1": "acquiring_result",
    "2": "processing_result",
    "3": "other_services_result",
}

SIGN_INDICATORS = tuple(
    f"sign_{figure}" for figure in ("volume", "txns", "revenue", *ledger.MARGINS)
)

# Maps a section to the margin shown after it.
_MARGIN_AFTER_SECTION = dict(zip(("3", "4", "5"), ledger.MARGINS, strict=True))


@dataclass(frozen=True)
class StatementOptions:
    """Row filters and accounting options for a statement.

    Attributes:
        first_period: First period, as yyyymm.
        last_period: Last period, inclusive.
        cash_basis: Exclude amortisation and depreciation.
        with_affiliation: Include merchant acquisition cost.
        gross_up: Restate fees billed from abroad at ``gross_up_rate``.
        gross_up_rate: The withholding tax, as a fraction of the net fee.
        use_sponsored: Classify the sponsor's rows by its sponsored merchants.
        exclude_sub: Exclude the subsidiary.
        economic_group: Filter to one group; '-' selects the rows without a group.
        split_by_lookup: Also group by the results of both segment lookups, as older reports do.
        default_segment: The fallback segment for rows that match neither lookup.
        ignored_tax_numbers: Tax numbers to exclude from the lookup by tax number.
        labels: Name each line's column by its code and label, or in long format add a ``label`` column.
    """

    first_period: int = CURRENT_PERIOD
    last_period: int = CURRENT_PERIOD
    cash_basis: bool = False
    with_affiliation: bool = True
    gross_up: bool = False
    gross_up_rate: Decimal = Decimal("0.4035")
    use_sponsored: bool = False
    exclude_sub: bool = False
    economic_group: str | None = None
    split_by_lookup: bool = False
    default_segment: str | None = None
    ignored_tax_numbers: Sequence[int] = ()
    labels: bool = False

    @property
    def periods(self) -> tuple[int, int]:
        """The period range as ``(first, last)``."""
        return self.first_period, self.last_period

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a row of the statement."""
        return (
            (*SEGMENT_KEYS, "code_segment", "tax_segment")
            if self.split_by_lookup
            else SEGMENT_KEYS
        )

    @property
    def line_keys(self) -> tuple[str, ...]:
        """The columns that identify a row of the statement in long format."""
        return (
            (*self.keys, "line_code", "label")
            if self.labels
            else (*self.keys, "line_code")
        )

    @property
    def gross_up_factor(self) -> Fraction:
        """The exact ratio of a grossed-up fee to the booked one."""
        return (1 + Fraction(str(self.gross_up_rate))) / Fraction(BOOKED_TAX_FACTOR)


def build_segment_postings(
    detail_df: DataFrame,
    dimension_df: DataFrame,
    terms: Sequence[Term],
    options: StatementOptions,
    with_groups: bool = False,
) -> DataFrame:
    """Build postings for the rows selected by ``options``, with their segment and optional group, before gross-up."""
    filtered_df = scan_periods(detail_df, *options.periods)
    filtered_df = filter_sources(
        filtered_df, [SUB] if options.exclude_sub else [], exclude=True
    )
    if options.cash_basis:
        terms = ledger.cash_basis(terms)
    if not options.with_affiliation:
        terms = ledger.exclude_affiliation_terms(terms)
    with_groups |= options.economic_group is not None
    lookups = SegmentLookups(
        dimension_df, options.default_segment, options.ignored_tax_numbers, with_groups
    )
    return filter_group(
        ledger.build_postings(filtered_df, terms, lookups, options.use_sponsored),
        options.economic_group,
    )


def compute_statement_lines(
    detail_df: DataFrame,
    dimension_df: DataFrame,
    terms: Sequence[Term],
    options: StatementOptions,
) -> DataFrame:
    """Aggregate the terms' postings by statement key and line, with all options applied."""
    postings_df = build_segment_postings(detail_df, dimension_df, terms, options)
    amount = (
        ledger.gross_up(options.gross_up_factor)
        if options.gross_up
        else F.sum("amount")
    )
    return postings_df.groupBy(*options.keys, "line_code").agg(amount.alias("amount"))


def filter_lines(amounts_df: DataFrame, lines: Sequence[Line]) -> DataFrame:
    """Keep the rows whose ``line_code`` is in ``lines``, and add that line's ``label`` and ``kind``."""
    line_rows = [(line.code, line.label, line.kind) for line in lines]
    lookup_df = create_constant_table(
        amounts_df.sparkSession,
        line_rows,
        "line_code string, label string, kind string",
    )
    return amounts_df.join(broadcast(lookup_df), "line_code")


def build_long_statement(
    detail_df: DataFrame,
    dimension_df: DataFrame,
    lines: Sequence[Line],
    terms: Sequence[Term],
    options: StatementOptions,
) -> DataFrame:
    """Return one row per statement key and line with a non-zero amount, including subtotals and hidden lines."""
    amounts_df = ledger.rollup_accounts(
        compute_statement_lines(detail_df, dimension_df, terms, options), options.keys
    )
    return filter_lines(amounts_df.where(col("amount") != 0), lines)


def build_wide_statement(
    detail_df: DataFrame,
    dimension_df: DataFrame,
    terms: Sequence[Term],
    columns: Sequence[Line | str],
    options: StatementOptions,
) -> DataFrame:
    """Return one row per statement key that has detail rows, sorted. Each column is a line or a derived metric's name."""
    amounts_df = compute_statement_lines(
        detail_df, dimension_df, [*terms, *ledger.build_plain_terms(EACH_ROW)], options
    )

    # The subtotal rollup, the map aggregation and the final sort all reuse one range-partitioning shuffle.
    by_key = ledger.rollup_accounts(
        amounts_df.repartitionByRange(*options.keys), options.keys
    ).groupBy(*options.keys)
    statement_df = sort_report(
        by_key.agg(collect_amount_map("line_code", "amount").alias("lines")),
        options.keys,
    )
    if not all(isinstance(column, Line) for column in columns):
        statement_df = with_sign_indicators(
            with_margins_ex_affiliation(_with_section_results(statement_df))
        )
    return statement_df.selectExpr(
        *options.keys, *[_column_sql(column, options.labels) for column in columns]
    )


def with_margins_ex_affiliation(df: DataFrame) -> DataFrame:
    """Add a ``<margin>_ex_affiliation`` column for each margin, with merchant acquisition cost added back."""
    affiliation_cost = _sum_headings(chart.AFFILIATION_COST)
    return df.withColumns(
        {
            f"{margin}_ex_affiliation": col(margin) + affiliation_cost
            for margin in ledger.MARGINS
        }
    )


def with_sign_indicators(df: DataFrame) -> DataFrame:
    """Add sign columns for consolidated volume, consolidated transactions, revenue and each margin."""
    metrics = [
        _sum_headings(["volume_consolidated"]),
        _sum_headings(["txns_consolidated"]),
        "revenue",
        *ledger.MARGINS,
    ]
    return df.withColumns(
        {
            name: sign(metric)
            for name, metric in zip(SIGN_INDICATORS, metrics, strict=True)
        }
    )


def line_column_name(line: Line) -> str:
    """Return a line's column name: a KPI uses its code unchanged, and line 1.2.8 becomes ``l_1_2_8``."""
    return line.code if line.kind == chart.KPI else "l_" + line.code.replace(".", "_")


def sort_in_account_order(lines: Sequence[Line], terms: Sequence[Term]) -> list[Line]:
    """Sort KPIs first, in the order of their terms, then the numbered lines with each subtotal after its children."""
    index_by_code = {
        code: index
        for index, code in enumerate(dict.fromkeys(term.line_code for term in terms))
    }

    def sort_key(line: Line) -> tuple:
        if line.kind == chart.KPI:
            return 0, index_by_code.get(line.code, inf), line.code
        return 1, *map(int, line.code.split(".")), inf

    return sorted(lines, key=sort_key)


def build_full_layout(lines: Sequence[Line], terms: Sequence[Term]) -> list[Line | str]:
    """Return the full statement's columns: visible lines, results and margins after their sections, then sign indicators."""
    visible_lines = sort_in_account_order(
        [line for line in lines if not line.hidden], terms
    )
    columns: list[Line | str] = [
        line for line in visible_lines if line.kind == chart.KPI
    ]
    numbered_lines = [line for line in visible_lines if line.kind != chart.KPI]
    for section in sorted(
        {
            *SECTION_RESULTS,
            *_MARGIN_AFTER_SECTION,
            *(line.code.split(".")[0] for line in numbered_lines),
        },
        key=int,
    ):
        columns += [
            line for line in numbered_lines if chart.is_under(line.code, [section])
        ]
        if section in SECTION_RESULTS:
            columns.append(SECTION_RESULTS[section])
        if section in _MARGIN_AFTER_SECTION:
            columns += [
                _MARGIN_AFTER_SECTION[section],
                f"{_MARGIN_AFTER_SECTION[section]}_ex_affiliation",
            ]
    return [*columns, *SIGN_INDICATORS]


def _column_sql(column: Line | str, use_labels: bool) -> str:
    if isinstance(column, Line):
        alias = (
            f"{column.code} {column.label}" if use_labels else line_column_name(column)
        )
        return f"{map_lookup_sql('lines', column.code)} AS {quoted(alias)}"
    return column


def _with_section_results(df: DataFrame) -> DataFrame:
    result_cols = {
        name: _sum_headings([f"{section}.1"]) - _sum_headings([f"{section}.2"])
        for section, name in SECTION_RESULTS.items()
    }
    layer_cols = {
        name: _sum_headings(headings) for name, headings in ledger.LAYERS.items()
    }
    return ledger.with_margins(df.withColumns(result_cols | layer_cols))


def _sum_headings(headings: Sequence[str]) -> Column:
    return expr(" + ".join(map_lookup_sql("lines", heading) for heading in headings))
