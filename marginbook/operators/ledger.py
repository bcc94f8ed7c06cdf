"""Post the detail table to the chart of accounts.

Each populated measure of a row is joined to the terms that reference it. A *posting* is such a pair whose term applies
to the row, with the term's sign applied to the amount. Conditions, effective dates, swaps, product routing and contra
items are all rows of the chart, so this single join evaluates every formula and a new rule needs no code change.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    when,
)

from marginbook.business_rules import BusinessRules
from marginbook.functions.amounts import scale_by, total
from marginbook.functions.tags import TagBitset
from marginbook.operators.reshape import to_long
from marginbook.operators.segments import SegmentLookups, with_party_keys
from marginbook.sources import chart
from marginbook.sources.chart import EACH_ROW, Term
from marginbook.sources.constants import create_constant_table
from marginbook.sources.layout import DETAIL_MEASURES
from marginbook.sources.schema import find_measures, require_measures_unless_absent

# Revenue, the three cost layers, and the margin remaining after each layer.
LAYERS = {
    "revenue": chart.REVENUE,
    "operating_cost": chart.OPERATING_COST,
    "operating_expenses": chart.OPERATING_EXPENSES,
    "allocated_expenses": chart.ALLOCATED_EXPENSES,
}
MARGINS = ("gross_margin", "contribution_margin", "direct_margin")

_TERM_SCHEMA = (
    "term_measure_id int, line_code string, treatment string, coefficient int, "
    "first_period int, last_period int, only_if array<bigint>, skip_if array<bigint>"
)


def plain_line_code(measure: str) -> str:
    """Return the code of a synthetic line, outside the chart, that sums a single measure."""
    return f"={measure}"


def build_plain_terms(*measures: str) -> list[Term]:
    """Build terms that unconditionally post each measure to its :func:`plain_line_code`."""
    return [Term(plain_line_code(measure), measure) for measure in measures]


def build_margin_terms(
    terms: Sequence[Term], *measures: str, by_line: bool = False
) -> list[Term]:
    """Build the margin terms, a row count term so that no group is dropped, and plain terms for ``measures``.

    Unless ``by_line``, the margin terms post directly to their eight headings, leaving far fewer groups to aggregate.
    """
    margin_terms = [
        term if by_line else replace(term, line_code=heading)
        for heading in chart.MARGIN_LINES
        for term in chart.filter_terms_under(terms, [heading])
    ]
    return margin_terms + build_plain_terms(EACH_ROW, *measures)


def cash_basis(terms: Sequence[Term]) -> list[Term]:
    """Return the terms excluding amortisation and depreciation."""
    return [term for term in terms if term.treatment != chart.NON_CASH]


def exclude_affiliation_terms(terms: Sequence[Term]) -> list[Term]:
    """Return the terms excluding merchant acquisition costs."""
    return [term for term in terms if term.treatment != chart.AFFILIATION]


class CompiledTerms:
    """Terms compiled against one detail table, using the business rules of that table's session.

    Raises if the table is missing a declared measure that the terms need, since its line totals would be silently
    wrong, unless the rules mark that measure as absent. Terms whose measure is neither declared nor stored are ignored.
    """

    def __init__(
        self,
        detail: DataFrame,
        terms: Sequence[Term],
        extra_measures: Sequence[str] = (),
    ):
        available = [*find_measures(detail.schema), EACH_ROW]
        requested = {*(term.measure for term in terms), *extra_measures}
        self._rules = BusinessRules.of(detail.sparkSession)
        require_measures_unless_absent(
            available, requested.intersection(DETAIL_MEASURES), self._rules
        )
        self._detail = detail
        self._described = [name for name in detail.columns if name not in available]
        self._measure_ids = {
            name: index
            for index, name in enumerate(
                name for name in available if name in requested
            )
        }
        self._terms = [term for term in terms if term.measure in self._measure_ids]
        self.tags = TagBitset(
            tag for term in self._terms for tag in (*term.only_if, *term.skip_if)
        )

    def entries(
        self, lookups: SegmentLookups | None = None, use_sponsored: bool = False
    ) -> DataFrame:
        """Unpivot the populated measures to long format, with each row's dimension columns, party keys and tags.

        If ``lookups`` is given, its segment labels are added as well. Spark prunes any columns a job does not use.
        """
        classifier = lookups and lookups.for_parties(
            with_party_keys(self._detail.select(self._described), use_sponsored)
        )

        def enrich(df: DataFrame) -> DataFrame:
            tagged = with_party_keys(df, use_sponsored).withColumns(
                self.tags.of_row(self._rules)
            )
            return classifier.apply(tagged) if classifier else tagged

        compact = bool(classifier and classifier.shuffles)
        return to_long(
            self._detail, self._described, list(self._measure_ids), enrich, compact
        )

    def changed_entries(self, proposals: Mapping[str, BusinessRules]) -> DataFrame:
        """Return delta entries for the rows whose tags change under each ``proposal``.

        Each entry appears once with the proposed tags and once, negated, with the current tags, so the postings sum to
        the proposal's net impact. All proposals are evaluated in one scan, and unaffected rows are dropped before their
        measures are unpivoted.
        """

        def build_tag_struct(rules: BusinessRules) -> Column:
            return struct(
                *[
                    bitmask.alias(name)
                    for name, bitmask in self.tags.of_row(rules).items()
                ]
            )

        def explode_tag_changes(df: DataFrame) -> DataFrame:
            tag_versions = array(
                *map(build_tag_struct, [self._rules, *proposals.values()])
            )
            proposal_names = lit(list(proposals)).cast("array<string>")
            current_tags = col("_readings")[0]
            return (
                df.withColumn("_readings", tag_versions)
                .select(
                    "*", posexplode_outer("_readings").alias("_number", "_proposed")
                )
                .where(col("_proposed") != current_tags)
                .select(
                    "*",
                    posexplode(array(current_tags, "_proposed")).alias(
                        "_side", "_words"
                    ),
                )
                .select(
                    "*",
                    get(proposal_names, col("_number") - 1).alias("proposal"),
                    "_words.*",
                )
                .drop("_readings", "_number", "_proposed", "_words")
            )

        amount = col("amount")
        entries = to_long(
            self._detail, self._described, list(self._measure_ids), explode_tag_changes
        )
        return entries.withColumn(
            "amount", when(col("_side") == 0, -amount).otherwise(amount)
        ).drop("_side")

    def match(
        self, entries: DataFrame, how: str = "inner", dated: bool = True
    ) -> DataFrame:
        """Join entries to the terms that apply to them. If ``dated`` is False, effective dates are ignored."""
        only_if = col("only_if")
        skip_if = col("skip_if")
        join_condition = col("measure_id") == col("term_measure_id")
        if dated:
            join_condition &= is_term_effective(col("period"))
        join_condition &= (
            only_if.isNull() | self.tags.row_has_any(only_if)
        ) & ~self.tags.row_has_any(skip_if)
        terms_df = create_constant_table(
            entries.sparkSession, map(self._as_row, self._terms), _TERM_SCHEMA
        )
        return entries.join(broadcast(terms_df), join_condition, how).drop(
            "term_measure_id", "only_if", "skip_if"
        )

    def _as_row(self, term: Term) -> tuple:
        return (
            self._measure_ids[term.measure],
            term.line_code,
            term.treatment,
            term.coefficient,
            term.first_period,
            term.last_period,
            self.tags.of_tags(term.only_if) if term.only_if else None,
            self.tags.of_tags(term.skip_if),
        )


def build_postings(
    detail: DataFrame,
    terms: Sequence[Term],
    lookups: SegmentLookups | None = None,
    use_sponsored: bool = False,
    dated: bool = True,
) -> DataFrame:
    """Build postings from the detail table: its entries with ``line_code``, ``treatment`` and the signed ``amount``."""
    compiled = CompiledTerms(detail, terms)
    return compiled.match(
        compiled.entries(lookups, use_sponsored), dated=dated
    ).withColumn("amount", signed_amount())


def is_term_effective(period: Column) -> Column:
    """Return whether the period is within the effective range of a posting's term."""
    return period.between(col("first_period"), col("last_period"))


def signed_amount() -> Column:
    """Return an entry's amount times its term's coefficient, or the amount unchanged if it has no term."""
    coefficient = col("coefficient")
    amount = col("amount")
    return when(coefficient != 1, amount * coefficient).otherwise(amount)


def sum_lines(postings: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum postings by key, line and treatment. Useful as a pre-aggregation when the keys have low cardinality."""
    return postings.groupBy(*keys, "line_code", "treatment").agg(
        F.sum("amount").alias("amount")
    )


def gross_up(factor: Fraction) -> Column:
    """Return an aggregate that sums one line's postings, scaling the ``GROSS_UP`` terms by the factor."""
    is_gross_up = col("treatment") == chart.GROSS_UP
    return scale_by(total("amount", is_gross_up), factor) + total(
        "amount", ~is_gross_up
    )


def is_under_headings(headings: Sequence[str]) -> Column:
    """Return whether a posting's line is one of the headings or a descendant of one."""
    line = col("line_code")
    return reduce(
        or_,
        [line.startswith(f"{heading}.") for heading in headings],
        line.isin(*headings),
    )


def line_total(headings: Sequence[str]) -> Column:
    """Return an aggregate that sums the postings under the given headings."""
    return total("amount", is_under_headings(headings))


def plain_total(measure: str) -> Column:
    """Return an aggregate that sums a measure posted through :func:`build_plain_terms`."""
    return total("amount", col("line_code") == plain_line_code(measure))


def row_count() -> Column:
    """Return an aggregate that counts detail rows. Requires ``EACH_ROW`` to be posted as a plain term."""
    return plain_total(EACH_ROW).cast("bigint")


def margin_effect() -> Column:
    """Return a posting's contribution to the direct margin, or null if it is neither revenue nor cost."""
    return when(is_under_headings(chart.REVENUE), col("amount")).when(
        is_under_headings(chart.COSTS), -col("amount")
    )


def compute_direct_margins(
    postings: DataFrame, keys: Sequence[Column | str], **extra: Column
) -> DataFrame:
    """Compute the direct margin and any extra aggregates per key. A single sum, so cheaper than :func:`margins`."""
    aggregates = extra | {"direct_margin": total(margin_effect())}
    return postings.groupBy(*keys).agg(
        *[column.alias(name) for name, column in aggregates.items()]
    )


def margins(
    postings: DataFrame, keys: Sequence[Column | str], **extra: Column
) -> DataFrame:
    """Compute revenue, the three cost layers, the margin after each layer, and any extra aggregates per key."""
    aggregates = extra | {
        name: line_total(headings) for name, headings in LAYERS.items()
    }
    return with_margins(
        postings.groupBy(*keys).agg(
            *[column.alias(name) for name, column in aggregates.items()]
        )
    )


def with_margins(df: DataFrame) -> DataFrame:
    """Add gross, contribution and direct margin columns to a DataFrame that has revenue and the cost layers."""
    gross = col("revenue") - col("operating_cost")
    contribution = gross - col("operating_expenses")
    direct = contribution - col("allocated_expenses")
    return df.withColumns(
        dict(zip(MARGINS, (gross, contribution, direct), strict=True))
    )


def rollup_accounts(
    lines: DataFrame, keys: Sequence[str], amount_cols: Sequence[str] = ("amount",)
) -> DataFrame:
    """Roll up amounts per key to every line and its ancestor headings: 1.2.7 also counts towards 1.2 and 1."""
    depths = sequence(lit(1), size(split("line_code", r"\.")))
    heading = expr("substring_index(line_code, '.', depth)")
    return (
        lines.withColumn("depth", explode(depths))
        .groupBy(*keys, heading.alias("line_code"))
        .agg(*[total(name).alias(name) for name in amount_cols])
    )
