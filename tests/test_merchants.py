"""Tests for merchant-level jobs against hand-computed results."""

from datetime import date
from decimal import Decimal
from functools import partial

from marginbook.plans.merchants import lifecycle, pricing, profitability
from marginbook.plans.merchants.billing import fee_tariff_audit, missed_billing
from marginbook.plans.merchants.families import merchant_families
from marginbook.plans.merchants.terminals import terminal_profitability
from tests.agreement import to_tuples


def row(merchant, period=202608, **values):
    return {"merchant_code": str(merchant), "period": period, **values}


def make_merchant_row(merchant, **values):
    return {"merchant_code": str(merchant), **values}


def test_merchant_pnl_deducts_each_cost_tier_from_its_margin(report):
    amounts = {
        "volume": 9,
        "net_commission": 100,
        "fee_fine_1": 10,
        "bad_debt": 5,
        "cost_overhead_1": 1,
    }
    assert report(
        profitability.merchant_pnl,
        detail=[row(1, **amounts), row("01", **amounts), row("?")],
    ) == {
        (202608, "CORE", 1, 18, 0, 200, 20, 10, 2, 180, 170, 168),
        (202608, "CORE", None, *[0] * 9),
    }


def test_top_and_bottom_rankings_break_ties_by_lowest_merchant_key(report):
    detail = [
        row(2, net_commission=5),
        row(1, net_commission=5),
        row(3, bad_debt=1),
        row(4, 202508, net_commission=9),
    ]
    ranked = sorted(report(profitability.top_bottom_merchants, detail=detail))
    assert [merchant for _, _, _, merchant, _, _ in ranked] == [3, 1, 2, 1, 2, 3]
    concentration = report(profitability.profit_concentration, detail=detail)
    assert concentration == {(1, 1, 1, 5, 5), (2, 2, 4, 5, 10), (3, 3, 7, -1, 9)}


def test_break_even_group_does_not_subsidize_loss_makers(report):
    detail = [
        row(1, net_commission=4),
        row(2, bad_debt=1),
        row(3, bad_debt=3),
        row(4, bad_debt=9),
    ]
    segments = [
        make_merchant_row(merchant, economic_group="G") for merchant in (1, 2, 3)
    ]
    assert report(
        profitability.group_loss_makers, detail=detail, segments=segments
    ) == {
        ("G", 2, -1, 3, 0, False, 0.25),
        ("G", 3, -3, 3, 0, False, 0.75),
    }


def test_leftover_cents_are_allocated_by_largest_remainder_then_lowest_merchant_key(
    report,
):
    detail = [row(1, volume=1), row(2, volume=1), row(3, volume=5)]
    detail += [row("?", cost_overhead_1="-0.105"), row(4, volume=0)]
    result = report(profitability.overhead_reallocation, detail=detail)
    allocated = {merchant: amount for _, merchant, _, _, amount in result}
    # Splitting 11 cents by volume gives unrounded shares of 1.57, 1.57 and 7.86.
    assert allocated == {1: Decimal("-0.02"), 2: Decimal("-0.01"), 3: Decimal("-0.08")}


def test_audit_sample_intervals_include_upper_bound(report):
    detail = [
        row(merchant, net_commission=weight)
        for merchant, weight in enumerate([1, -1, 0, 1, 47], 1)
    ]
    assert report(pricing.audit_sample, detail=detail) == {
        (None, 1, 1, 1),
        (None, 4, 1, 1),
        (None, 5, 47, 23),
    }


def test_rate_at_exactly_five_deviations_is_not_an_outlier(report):
    rates = [99, 100, 100, 101, 105, "105.005"]
    detail = [
        row(merchant, volume=10_000, gross_commission=rate)
        for merchant, rate in enumerate(rates)
    ]
    result = report(
        pricing.commission_rate_outliers,
        detail=[*detail, row(9, volume=0, gross_commission=5)],
    )
    assert result == {(None, 5, 10_000, Decimal("105.01"), 100, 1)}


def test_loss_streak_spans_year_boundary_but_not_missing_month(report):
    periods = [202511, 202512, 202601, 202603, 202604, 202606, 202607, 202608, 202513]
    assert report(
        lifecycle.loss_streaks,
        detail=[row(1, period, bad_debt=2) for period in periods],
    ) == {
        (1, 202511, 202601, 3, -6, False),
        (1, 202606, 202608, 3, -6, True),
    }


def test_cohort_uses_earliest_join_date(report):
    segments = [
        make_merchant_row(1, joined_on=date(2025, 12, 31), source_flag="V"),
        make_merchant_row(1, joined_on=date(2026, 2, 1)),
    ]
    detail = [
        row(1, 202511, bad_debt=9),
        row(1, 202512, cost_affiliation_6=5),
        row(1, 202602, net_commission=7),
    ]
    result = report(lifecycle.vintage_cohorts, detail=detail, segments=segments)
    assert result == {(202512, 0, 1, 5, -5, -5), (202512, 2, 1, 0, 7, 2)}


def test_activity_flow_counts_new_retained_churned_and_reactivated_merchants(report):
    detail = [row(1, period, txns=1) for period in (202512, 202601, 202603)] + [
        row(1, 202602, txns=0)
    ]
    flow = report(lifecycle.merchant_activity_flow, detail=detail)
    assert len(flow) == 35
    assert {month for month in flow if any(month[1:])} == {
        (202512, 1, 1, 0, 0, 0),
        (202601, 1, 0, 1, 0, 0),
        (202602, 0, 0, 0, 0, 1),
        (202603, 1, 0, 0, 1, 0),
        (202604, 0, 0, 0, 0, 1),
    }


def test_families_link_merchants_transitively_by_tax_id_and_group(report):
    segments = [
        make_merchant_row(3, tax_id="7"),
        make_merchant_row(2, tax_id="07", economic_group="G"),
        make_merchant_row(9, economic_group="G"),
    ]
    segments += [
        make_merchant_row(4, economic_group="-"),
        make_merchant_row(5, economic_group="-"),
    ]
    result = report(merchant_families, segments=segments)
    assert result == {
        (2, 2, 3, 1),
        (3, 2, 3, 1),
        (9, 2, 3, 1),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
    }


def test_billing_gap_requires_three_billed_months_and_open_merchant(report):
    def make_rental_rows(merchant, *rents):
        monthly_rents = zip([202510, 202511, 202512, 202601, 202602, 202603], rents)
        return [
            row(merchant, period, status=1, rev_rental_1=rent)
            for period, rent in monthly_rents
        ]

    detail = (
        make_rental_rows(1, 10, 30, 11, None, -4, 10)
        + make_rental_rows(2, 0, 5, 5, 0)
        + make_rental_rows(3, 7, 7, 7, 0)
    )
    detail += make_rental_rows(4, 7, 7, 7) + [
        row(4, 202601, status=0),
        row(4, 202602, status=1),
    ]
    assert report(
        partial(missed_billing, measures=["rev_rental_1"]), detail=detail
    ) == {
        (1, "rev_rental_1", 202601, 2, 11, 26, True),
        (3, "rev_rental_1", 202601, 1, 7, 7, False),
    }


def test_fee_audit_infers_tariff_and_disputes_only_charges_exceeding_both_tolerances(
    spark, report, tmp_path
):
    charges = [
        (300, 100),
        (600, 200),
        (900, 300),
        (300, 101),
        (300, "101.0001"),
        (300, 50),
        (3, "1.01"),
    ]
    detail = [
        row(n, volume=10**n, txns=txns, fee_fine_1=fee)
        for n, (txns, fee) in enumerate(charges)
    ]
    detail += [
        row(8, volume_foreign=1, vas_volume=None, fee_push_1=fee) for fee in (1, 2, 0)
    ]
    assert report(
        partial(fee_tariff_audit, output_dir=str(tmp_path)), detail=detail
    ) == {
        (
            202608,
            "fee_fine_1",
            7,
            "txns",
            Decimal("0.33333333"),
            5,
            1,
            Decimal("1.0001"),
        ),
        (202608, "fee_push_1", 2, *[None] * 5),
    }
    assert to_tuples(spark.read.parquet(str(tmp_path))) == [
        ("CORE", 4, "fee_fine_1", Decimal("101.0001"), 100, 202608)
    ]


def test_terminal_allocation_falls_back_from_own_measure_to_volume_to_equal_split(
    report,
):
    detail = [
        row(1, net_commission=1, cost_overhead_1=8),
        row(2, net_commission=1),
        row(3, net_commission=5),
    ]
    migrated = [
        {"lake_terminal": "a", "lake_net_commission": -1, "lake_volume": 3},
        {"lake_terminal": "b", "lake_net_commission": 2, "lake_volume": 1},
        {"lake_terminal": "idle"},
        *(
            {"lake_merchant_code": "2", "lake_terminal": terminal}
            for terminal in ("x", "y", "y", None)
        ),
        {"lake_merchant_code": "4"},
    ]
    assert {
        record[2:]
        for record in report(terminal_profitability, detail=detail, migrated=migrated)
    } == {
        (1, "a", Decimal("0.3333"), Decimal("-5.6667")),
        (1, "b", Decimal("0.6667"), Decimal("-1.3333")),
        (1, "idle", 0, 0),
        (2, None, Decimal("0.3334"), Decimal("0.3334")),
        *((2, terminal, Decimal("0.3333"), Decimal("0.3333")) for terminal in "xy"),
        (3, None, 5, 5),
    }
