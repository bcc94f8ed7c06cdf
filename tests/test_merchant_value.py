"""Tests for lifetime value and repricing impact on hand-computed cases, and for nearest-neighbour search."""

import random

import pytest

from marginbook.functions.periods import add_months
from marginbook.operators.neighbours import with_nearest_neighbours
from marginbook.plans.merchants.repricing import repricing_impact
from marginbook.plans.merchants.valuation import (
    ValuationConfig,
    merchant_lifetime_value,
)
from marginbook.sources.constants import create_constant_table
from tests.agreement import to_tuples


def months(merchant, start_period, count, **measures):
    return [
        {
            "merchant_code": str(merchant),
            "period": add_months(start_period, n),
            **measures,
        }
        for n in range(count)
    ]


def test_lifetime_value_treats_open_merchants_as_censored_and_advances_tenure(
    spark, tables
):
    # In their first year, the three merchants have 2 + 11 + 2 months at risk and one churns. None has a second year.
    detail = months(1, 202601, 2, status=1) + months(
        2, 202509, 12, status=1, net_commission=10, cost_affiliation_1=99
    )
    detail += months(3, 202606, 1, status=1, net_commission=6) + months(
        3, 202608, 1, status=1
    )
    detail += months(3, 202601, 1, net_commission=1000)
    ltv_df = merchant_lifetime_value(
        spark, tables(detail=detail), ValuationConfig(horizon=2, discount_rate=1.0)
    )
    retention = 14 / 15
    assert {row[0]: row[1:] for row in to_tuples(ltv_df)} == {
        2: pytest.approx(
            (None, 10, 2 * retention, 10 * (retention / 2 + retention / 4))
        ),
        3: pytest.approx(
            (None, 2, retention + retention**2, 2 * (retention / 2 + retention**2 / 4))
        ),
    }


def test_sustained_repricing_is_measured_against_nearest_stable_rate_controls(
    spark, tables
):
    def make_pricing_rows(merchant, volumes, rates):
        return [
            row
            for start, volume, rate in zip((202601, 202604), volumes, rates)
            for row in months(
                merchant,
                start,
                3,
                volume=volume,
                gross_commission=volume * rate / 10_000,
                net_commission=10,
            )
        ]

    detail = make_pricing_rows(1, (1000, 1000), (100, 104.5)) + make_pricing_rows(
        2, (1000, 1000), (100, 90)
    )
    detail += make_pricing_rows(3, (900, 450), (100, 104.4)) + make_pricing_rows(
        4, (1100, 9000), (100, 100)
    )
    detail += make_pricing_rows(5, (1000, 1000), (100, 200))[1:]
    data_dir = tables(
        detail=detail, segments=[{"merchant_code": "2", "segment": "alone"}]
    )
    assert set(to_tuples(repricing_impact(spark, data_dir, controls=1))) == {
        (1, 202604, "UP", 3000, 3000, 30, 30, 1, 0.5, 15.0),
        (2, 202604, "DOWN", 3000, 3000, 30, 30, 0, None, None),
    }


def test_nearest_neighbours_match_brute_force_search(spark, as_if_large):
    rng = random.Random(0)
    schema = "name int, kind string, size int"
    rows = [
        (name, rng.choice([None, "a", "a"]), rng.choice([7, rng.randrange(40)]))
        for name in range(400)
    ]
    probes = [*rows[::3], (400, "none", 1), (401, "one", 1)]
    candidates = [*rows[1::3], *rows[2::3], (402, "one", 9)]
    input_dfs = [
        create_constant_table(spark, side, schema) for side in (probes, candidates)
    ]
    result = with_nearest_neighbours(*input_dfs, ["kind"], "size", "name", 4).collect()
    assert len(result) == len(probes)
    for _, kind, size, neighbours in result:
        by_distance = sorted(
            (abs(row[2] - size), row) for row in candidates if row[1] == kind
        )
        assert neighbours == [row for _, row in by_distance[:4]]
