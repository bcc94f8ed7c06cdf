"""Tests that sketch-based estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from marginbook.plans.profiling.measures import approx_measure_quantiles
from marginbook.plans.profiling.population import (
    approx_active_merchants,
    approx_heavy_tax_ids,
)
from tests.agreement import query_with_shared_definitions, to_tuples


@pytest.fixture(params=["sample", "rough"])
def data_dir(request, samples, rough):
    return rough if request.param == "rough" else str(samples / "sf0.01")


def test_active_merchants(spark, data_dir):
    active_merchants = defaultdict(set)
    for period, month, source, merchant in query_with_shared_definitions(
        data_dir,
        """SELECT period, month, source, merchant FROM detail
        WHERE txns > 0 AND merchant IS NOT NULL AND period IN (SELECT period FROM calendar)""",
    ):
        active_merchants[period, month, source].add(merchant)

    estimates = {
        (period, source): counts
        for period, source, *counts in to_tuples(
            approx_active_merchants(spark, data_dir)
        )
    }
    assert len(estimates) == len(active_merchants)
    for (period, month, source), merchants in active_merchants.items():
        trailing_year = set().union(
            *(
                ids
                for (_, m, s), ids in active_merchants.items()
                if s == source and month - 11 <= m <= month
            )
        )
        assert estimates[period, source] == pytest.approx(
            [len(merchants), len(trailing_year)], rel=0.03, abs=1
        )


def test_heavy_tax_ids(spark, data_dir):
    tax_id_rows = query_with_shared_definitions(
        data_dir, "SELECT tax_number FROM detail WHERE tax_number IS NOT NULL"
    )
    counts = Counter(tax_id for (tax_id,) in tax_id_rows)
    row_count = counts.total()
    heavy_hitters = {
        tax_id: (estimate, total)
        for tax_id, estimate, total in to_tuples(approx_heavy_tax_ids(spark, data_dir))
    }
    assert {
        tax_id for tax_id, count in counts.items() if count > row_count / 500
    } <= set(heavy_hitters)
    for tax_id, (estimate, total) in heavy_hitters.items():
        assert total == row_count
        assert counts[tax_id] >= row_count / 1000
        assert abs(estimate - counts[tax_id]) <= row_count / 2000


def test_heavy_tax_ids_when_cardinality_exceeds_sketch_capacity(spark, tables):
    detail = [{"tax_id": str(7 if i % 4 == 0 else 1000 + i)} for i in range(8000)]
    ((tax_id, estimate, total),) = to_tuples(
        approx_heavy_tax_ids(spark, tables(detail=detail), one_in=10)
    )
    assert (tax_id, total) == (7, 8000)
    assert abs(estimate - 2000) <= 200


def test_measure_quantiles(spark, data_dir):
    values = defaultdict(list)
    sql = "SELECT measure, value FROM detail_values WHERE value <> 0 ORDER BY value"
    for measure, value in query_with_shared_definitions(data_dir, sql):
        values[measure].append(value)

    estimates = to_tuples(approx_measure_quantiles(spark, data_dir))
    assert Counter(measure for measure, *_ in estimates) == dict.fromkeys(values, 6)
    for measure, percent, count, estimate in estimates:
        lower_rank = bisect_left(values[measure], estimate)
        upper_rank = bisect_right(values[measure], estimate)
        assert count == len(values[measure])
        assert lower_rank < upper_rank
        assert (
            lower_rank - 1 - count / 500
            <= count * percent / 100
            <= upper_rank + 1 + count / 500
        )


def test_quantiles_beyond_double_precision_are_exact(spark, tables):
    volumes = [
        Decimal("99999999999999.9900") + Decimal(step) / 10_000 for step in range(100)
    ]
    estimates_df = approx_measure_quantiles(
        spark, tables(detail=[{"volume": volume} for volume in volumes])
    )
    assert dict(to_tuples(estimates_df.select("percent", "estimate"))) == {
        percent: volumes[percent - 1] for percent in (5, 25, 50, 75, 95, 99)
    }
