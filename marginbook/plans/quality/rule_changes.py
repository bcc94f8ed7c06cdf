"""What-if analysis of how proposed business rule changes would affect the statement.

Adding a sponsor or renumbering a product changes a single setting, but restates every month published afterwards.
Likewise, an exception added years ago may now have no effect, or a much larger one than expected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook import settings
from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.business_rules import BusinessRules
from marginbook.functions.amounts import total
from marginbook.operators import ledger
from marginbook.operators.statement import filter_lines
from marginbook.sources.tables import Tables

_KEYS = ("proposal", "period", "source")

# Settings that affect postings, keyed by their last name segment. The two excluded ones control how tables are read.
_SETTINGS_BY_SHORT_NAME = {
    name.rpartition(".")[2]: name
    for name in settings.BUSINESS_DEFAULTS
    if name not in (settings.ABSENT_MEASURES, settings.LOOSE_CODES)
}


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    proposed: Sequence[str] = (),
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Compute the change in each line, by period and source, under different sponsor or product rules.

    A proposal is a setting and its full replacement value, such as ``sponsorTaxIds=11,12``. Each is compared with the
    session's rules separately; multiple proposals are also evaluated combined, as ``all together``. If none are given,
    each active exception is removed in turn. Subtotals are included and unchanged lines are omitted, so a proposal
    with no rows has no impact.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    proposals = (
        _parse_proposals(spark, proposed)
        if proposed
        else tables.rules.without_each_exception()
    )
    compiled_terms = ledger.CompiledTerms(tables.detail, tables.terms)
    postings = compiled_terms.match(compiled_terms.changed_entries(proposals))
    deltas_df = postings.groupBy(*_KEYS, "line_code").agg(
        total(ledger.signed_amount()).alias("difference")
    )
    changed_df = ledger.rollup_accounts(deltas_df, _KEYS, ["difference"]).where(
        col("difference") != 0
    )
    return filter_lines(changed_df, tables.lines).select(
        *_KEYS, "line_code", "label", "difference"
    )


def _parse_proposals(
    spark: SparkSession, proposed: Sequence[str]
) -> dict[str, BusinessRules]:
    scenarios, combined_overrides = {}, {}
    for proposal in proposed:
        name, separator, value = proposal.partition("=")
        if (
            not separator
            or name not in _SETTINGS_BY_SHORT_NAME
            or _SETTINGS_BY_SHORT_NAME[name] in combined_overrides
        ):
            raise ValueError(
                f"{proposal} must be SETTING=VALUE, at most once for each of {', '.join(_SETTINGS_BY_SHORT_NAME)}"
            )
        scenarios[proposal] = {_SETTINGS_BY_SHORT_NAME[name]: value}
        combined_overrides |= scenarios[proposal]
    if len(scenarios) > 1:
        scenarios["all together"] = combined_overrides
    return {
        name: BusinessRules.of(spark, overrides)
        for name, overrides in scenarios.items()
    }
