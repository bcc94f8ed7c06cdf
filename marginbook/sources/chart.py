"""The chart of accounts: a few hundred statement lines, and the terms that map detail measures to them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from marginbook import settings
from marginbook.sources.schema import SchemaError

# The chart is configuration: jobs use it to build plans and broadcast it, so it must fit within the broadcast limit.
# It is allowed at least 1 MiB, even if the session disables lookup broadcasts.
_BYTES_PER_ROW = 512
_MIN_BYTES = 2**20

# Pseudo-measure equal to 1 for every row.
EACH_ROW = "*"

# Line kinds that have terms. All other kinds are subtotals.
KPI = "kpi"
LEAF = "leaf"

# Treatments identify which option can modify a term.
PLAIN = "plain"
GROSS_UP = "gross_up"
NON_CASH = "non_cash"
AFFILIATION = "affiliation"

# Statement headings, each defined by its line codes.
REVENUE = ("1.1", "2.1", "3.1")
OPERATING_COST = ("1.2", "2.2", "3.2")
OPERATING_EXPENSES = ("4",)
ALLOCATED_EXPENSES = ("5",)
COSTS = OPERATING_COST + OPERATING_EXPENSES + ALLOCATED_EXPENSES
MARGIN_LINES = REVENUE + COSTS
AFFILIATION_COST = ("3.2.5", "3.2.8", "3.2.9")
ACQUIRING_FEES = tuple(f"1.2.{number}" for number in range(4, 23))
PUSH_FEES = ("2.2.1", "2.2.2", "2.2.3")
CHARGEBACKS = ("4.9.1",)
BAD_DEBT = ("4.9.2",)


@dataclass(frozen=True)
class Line:
    """A statement line. Hidden lines are included in subtotals but not displayed."""

    code: str
    label: str
    kind: str
    hidden: bool = False


@dataclass(frozen=True)
class Term:
    """A rule that adds ``coefficient`` times a measure to a line, for detail rows matching its period and tag filters."""

    line_code: str
    measure: str
    coefficient: int = 1
    first_period: int = -(2**31)
    last_period: int = 2**31 - 1
    only_if: tuple[str, ...] = ()
    skip_if: tuple[str, ...] = ()
    treatment: str = PLAIN


def is_under(code: str, headings: Iterable[str]) -> bool:
    """Return whether a line is one of the headings or a descendant of one: 1.1.10 is under 1.1, but not under 1.1.1."""
    return any(
        code == heading or code.startswith(heading + ".") for heading in headings
    )


def filter_terms_under(terms: Iterable[Term], headings: Sequence[str]) -> list[Term]:
    """Return the terms under the given headings. Posting only these terms prunes the scan to their measures."""
    return [term for term in terms if is_under(term.line_code, headings)]


def find_changing_terms(terms: Iterable[Term], first: int, last: int) -> list[Term]:
    """Return the terms that are not in effect for the entire period range."""
    return [
        term for term in terms if term.first_period > first or term.last_period < last
    ]


def load_lines(df: DataFrame) -> list[Line]:
    """Load the lines from an ``account_lines`` table."""
    return [
        Line(row.line_code, row.label, row.kind, row.hidden)
        for row in _collect_chart_rows(df)
    ]


def load_terms(df: DataFrame) -> list[Term]:
    """Load the terms from an ``account_terms`` table, sorted by ``term_id``."""
    return [
        Term(
            row.line_code,
            row.measure,
            row.coefficient,
            row.first_period,
            row.last_period,
            tuple(row.only_if),
            tuple(row.skip_if),
            row.treatment,
        )
        for row in sorted(_collect_chart_rows(df), key=lambda row: row.term_id)
    ]


def _collect_chart_rows(df: DataFrame) -> list[Row]:
    max_rows = (
        max(settings.number(df.sparkSession, settings.BROADCAST_BYTES), _MIN_BYTES)
        // _BYTES_PER_ROW
    )
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"a chart of accounts may have at most {max_rows} rows; raise {settings.BROADCAST_BYTES}"
        )
    if rows_with_nulls := [row for row in rows if None in tuple(row)]:
        raise SchemaError(
            f"the chart of accounts lacks a column or a value: {rows_with_nulls[0]}"
        )
    return rows
