"""Tests for the P&L scenario, rule breakdown and analysis jobs, with hand-computed expected values."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from marginbook.business import SPONSOR_TAX_ID
from marginbook.plans.pnl import analysis, rules, scenarios, statements
from tests.agreement import to_tuples

KEY = (202608, "CORE", None)


@pytest.fixture(params=["broadcast", "summed first"])
def either_plan(request):
    if request.param == "summed first":
        request.getfixturevalue("as_if_large")


def test_cash_basis_and_affiliation_scenarios_exclude_only_their_terms(report):
    detail = [
        {
            "net_commission": 10,
            "cost_affiliation_6": 7,
            "cost_depreciation_1": 2,
            "cost_overhead_1": 1,
        }
    ]
    assert report(scenarios.pnl_cash_basis, detail=detail) == {(*KEY, 0, 1, 2, 3, 3, 2)}
    assert report(scenarios.pnl_without_affiliation, detail=detail) == {
        (*KEY, 0, 7, 10, 8, 7, True)
    }


def test_gross_up_subtotals_sum_leaf_lines_rounded_once(report):
    lines = report(
        scenarios.pnl_gross_up,
        detail=[{"fee_a_fixed_1": "0.5", "fee_fine_1": "0.5"}] * 2,
    )
    grossed_up = {line: amount for *_, line, _, amount in lines}
    assert (grossed_up["1.2.4"], grossed_up["1.2"]) == (
        Decimal("1.079615"),
        Decimal("2.159230"),
    )


def test_scenario_grid_covers_all_flag_combinations(report):
    detail = [{"cost_depreciation_1": 1, "cost_affiliation_6": 2, "fee_push_1": 13}]
    grid = report(scenarios.pnl_scenario_grid, detail=detail)
    assert {(*row[2:5], row[-1]) for row in grid} == {
        (
            cash,
            affiliation,
            gross_up,
            -(not cash) - 2 * affiliation - (Decimal("14.035") if gross_up else 13),
        )
        for cash in (False, True)
        for affiliation in (False, True)
        for gross_up in (False, True)
    }


def test_like_for_like_restates_history_with_latest_formulas(report):
    amounts = {"rev_collection_1": 1, "rev_collection_2": 2, "rev_collection_3": 7}
    detail = [
        {"period": period, "source": None, **amounts}
        for period in (202509, 202606, 202607)
    ]
    assert report(scenarios.pnl_like_for_like, detail=detail) == {
        (202509, None, "1.1.11", 1, 0, -1),
        (202509, None, "1.1.6", 0, 7, 7),
        (202606, None, "1.1.6", 2, 7, 5),
    }


def test_margin_cube_distinguishes_null_segment_from_total(report, either_plan):
    detail = [
        {"net_commission": 1},
        {"period": 202512, "net_commission": 2},
        {"merchant_code": None, "bad_debt": 4},
    ]
    cube = report(analysis.margin_cube, detail=detail)
    assert len(cube) == 8 * 2 + 8
    assert cube >= {
        (15, None, None, None, None, 1, 3, 3, -1, -1),
        (13, None, None, None, None, 1, 3, 3, -1, -1),
        (0, 2025, "CORE", None, "BS-BP", 1, 2, 2, 2, 2),
    }


def test_margin_trends_reset_ytd_in_january_and_fill_missing_months(report):
    detail = [{"period": 202312, "bad_debt": 1}, {"period": 202401, "bad_debt": 2}]
    trends = report(analysis.margin_trends, detail=detail)
    months = {row[0]: row[3:] for row in trends}
    assert len(months) == 36
    assert (months[202401], months[202412], months[202501]) == (
        (-2, -2, -3, None),
        (0, -2, -2, -1),
        (0, 0, 0, -2),
    )


def test_margin_bridge_negates_costs_and_breaks_ties_by_line(report):
    detail = [{"period": 202607, "net_commission": 5, "fee_push_1": 1}]
    detail += [{"net_commission": 8, "bad_debt": 3, "fee_push_1": 1}]
    assert report(analysis.margin_bridge, detail=detail) == {
        (None, "1.1.1", 5, 8, 3, 1),
        (None, "4.9.2", 0, 3, -3, 2),
    }


def test_row_loaded_exactly_at_close_is_late(spark, tables, either_plan):
    close = datetime(2026, 1, 7, tzinfo=UTC)
    loads = [
        (None, 1),
        (datetime(2026, 1, 6, 23, 59, 59, 999999, UTC), 2),
        (close, 4),
        (close, 4),
    ]
    detail = [
        {"period": 202512, "loaded_at": loaded_at, "net_commission": amount}
        for loaded_at, amount in loads
    ]
    actual = to_tuples(
        analysis.pnl_late_restatements(
            spark, tables(detail=[*detail, {"loaded_at": close}])
        )
    )
    assert actual == [(202512, "CORE", None, 2, close.replace(tzinfo=None), 3, 11, 8)]


def test_scheme_fee_rates_divide_by_total_mcc_volume(report):
    detail = [
        {"mcc": 5, "fee_fine_1": 1, "volume": 100},
        {"mcc": 5, "volume": 300},
        {"fee_a_fixed_1": 2},
    ]
    actual = report(
        analysis.scheme_fee_rates,
        detail=[*detail, {"mcc": 5, "source": None, "volume": 9}],
    )
    assert actual == {
        (2026, 5, "1.2.19", 1, 400, 25.0),
        (2026, None, "1.2.4", 2, 0, None),
    }


def test_commission_change_is_decomposed_into_five_effects(report):
    records = [("1", 202508, 200, 1), ("1", 202608, 201, 3)]
    records += [("2", 202608, 5, 4), ("3", 202508, 5, 8), ("4", 202608, 0, 16)]
    detail = [
        dict(zip(("merchant_code", "period", "volume", "net_commission"), record))
        for record in records
    ]
    actual = report(analysis.commission_price_volume, detail=detail)
    assert actual == {(None, 9, 4, -8, Decimal("0.01"), Decimal("1.99"), 16, 23)}


def test_split_by_lookup_applies_to_subsidiary_rows(report):
    detail = [
        {"source": "SUB", "volume": 5, "bad_debt": 1},
        {"source": "SUB", "merchant_code": "2"},
    ]
    segments = [{"merchant_code": "1", "tax_id": "10", "segment": "A"}]
    assert {
        row[2:]
        for row in report(
            statements.pnl_split_by_lookup, detail=detail, segments=segments
        )
    } == {
        ("10.SUB", "A", "A", 5, 0, 0, -1, -1, -1),
        ("10.SUB", None, "A", 0, 0, 0, 0, 0, 0),
    }


def test_invalid_sponsored_code_does_not_fall_back_to_sponsor(report):
    detail = [
        {"tax_id": SPONSOR_TAX_ID, "sponsored_code": code, "volume": 1}
        for code in ("2", "?")
    ]
    detail += [{"sponsored_code": "2"}]
    segments = [
        {"merchant_code": "1", "segment": "A"},
        {"merchant_code": "2", "segment": "B"},
    ]
    actual = report(statements.pnl_sponsored_view, detail=detail, segments=segments)
    assert {row[2:5] for row in actual} == {("B", 1, 1), (None, 1, 1), ("A", 0, 0)}


def test_line_breakdown_groups_by_measure(report, either_plan):
    actual = report(
        rules.line_breakdown, detail=[{"conversion_discount": 2}] * 2 + [{}]
    )
    assert actual == {
        (*KEY, "3.1.5.2", "conversion_discount", 2, -4),
        (*KEY, "row_count", "*", 3, 3),
    }


def test_rule_reports_cover_each_rule_type(report):
    detail = [
        {"product": "VD", "subproduct": "2", "fee_a_fixed_1": 3, "rev_basket_1": 4},
        {"fee_a_fixed_1": 5, "conversion_discount": 6, "rev_collection_1": 7},
        {"period": 202409, "source": "SUB", "chargebacks": 1, "bad_debt": 2},
    ]
    assert report(rules.guarded_lines, detail=detail) == {
        (202608, "CORE", "1.2.4", 5, 3),
        (202409, "SUB", "4.9.1", 0, 1),
        (202409, "SUB", "4.9.2", 0, 2),
    }
    assert ("1.1.11", "rev_collection_1", 0, 202509, 0, 7) in report(
        rules.dated_lines, detail=detail
    )
    assert report(rules.swapped_lines, detail=detail) == {(202409, "SUB", 1, 2, 2, 1)}
    assert report(rules.routed_lines, detail=detail) == {(*KEY, "2.1.17", 4)}
    assert report(rules.contra_lines, detail=detail) == {
        (202608, "CORE", "3.1.5.2", 0, 6, -6)
    }
