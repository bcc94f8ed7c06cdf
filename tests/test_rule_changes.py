"""A rule change's impact equals the difference between the statements under the proposed and current rules."""

from collections import Counter

import pytest

from marginbook.plans.pnl.statements import pnl_history
from marginbook.plans.quality.rule_changes import rule_change_impact
from marginbook.settings import (
    FIXED_PRODUCTS,
    GENERIC_SUBPRODUCTS,
    RENUMBERED_PRODUCTS,
    SPONSOR_TAX_IDS,
)
from tests.agreement import to_tuples

LINE_KEYS = ("period", "source", "line_code")


def test_impact_equals_difference_between_statements(spark, rough, settings):
    def compute_line_totals():
        return Counter(
            {
                row[:-1]: row[-1]
                for row in to_tuples(
                    pnl_history(spark, rough).groupBy(*LINE_KEYS).sum("amount")
                )
            }
        )

    impact_df = rule_change_impact(
        spark, rough, ["sponsorTaxIds=90000000002", "renumberedProducts=VD-3@202501=2"]
    )
    predicted = to_tuples(
        impact_df.where("proposal = 'all together'").select(*LINE_KEYS, "difference")
    )
    baseline = compute_line_totals()
    settings({SPONSOR_TAX_IDS: "90000000002", RENUMBERED_PRODUCTS: "VD-3@202501=2"})
    deltas = compute_line_totals()
    deltas.subtract(baseline)
    assert predicted and Counter(predicted) == Counter(
        (*line_key, delta) for line_key, delta in deltas.items() if delta
    )


def test_added_sponsor_is_excluded_from_consolidated_totals(spark, tables):
    rows = [
        *[{"tax_id": "11", "volume": 30}] * 2,
        {"tax_id": "11", "source": "SUB", "volume": 5},
        {"volume": 7},
    ]
    impact_df = rule_change_impact(
        spark, tables(detail=rows), ["sponsorTaxIds=90000000001,11"]
    )
    deltas = dict(to_tuples(impact_df.select("line_code", "difference")))
    assert deltas["volume_consolidated"] == -60 and set(deltas.values()) == {-60, -2}


def test_default_impact_is_empty_when_no_rule_exceptions_are_configured(
    spark, tables, settings
):
    settings(
        dict.fromkeys(
            [SPONSOR_TAX_IDS, FIXED_PRODUCTS, GENERIC_SUBPRODUCTS, RENUMBERED_PRODUCTS],
            "",
        )
    )
    assert rule_change_impact(spark, tables(detail=[{"volume": 1}])).collect() == []


@pytest.mark.parametrize(
    "proposed",
    [["sponsorTaxIds"], ["looseCodes=source"], ["sponsorTaxIds=1", "sponsorTaxIds=2"]],
)
def test_malformed_proposal_raises_value_error(spark, rough, proposed):
    with pytest.raises(ValueError, match="must be SETTING=VALUE"):
        rule_change_impact(spark, rough, proposed)
