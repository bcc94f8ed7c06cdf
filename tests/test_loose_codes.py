"""Tests for loose code matching, which ignores case and trailing spaces. The spelling variants are synthetic."""

from collections import Counter

import pytest

from marginbook.business import (
    CODE_COLUMNS,
    CURRENT_PERIOD,
    HISTORY_START,
    SPONSOR_TAX_ID,
)
from marginbook.business_rules import BusinessRules
from marginbook.operators.statement import StatementOptions, build_long_statement
from marginbook.plans.migration.reconciliation import reconcile_merchants
from marginbook.plans.pnl.sections import consolidated_kpis
from marginbook.plans.quality.products import orphan_products, product_key_mapping
from marginbook.plans.quality.spelling import code_spelling_impact
from marginbook.settings import LOOSE_CODES
from marginbook.sources.tables import Tables
from marginbook.streaming.dashboards import stream_segment_margins
from tests.agreement import to_tuples


@pytest.fixture
def both_ways(settings):
    """Return a function that runs a report with exact and then loose code matching, and returns both row sets."""

    def run(build_report, code_columns=CODE_COLUMNS):
        results = []
        for loose_columns in ((), code_columns):
            settings({LOOSE_CODES: ",".join(loose_columns)})
            results.append(set(to_tuples(build_report())))
        return results

    return run


def test_padded_sponsor_tax_id_is_double_counted_unless_column_is_loose(
    spark, tables, both_ways
):
    data_dir = tables(
        detail=[{"volume": 1}, {"tax_id": f"{SPONSOR_TAX_ID} ", "volume": 2}]
    )

    def get_consolidated_volume():
        return consolidated_kpis(spark, data_dir).select("volume_consolidated")

    assert both_ways(get_consolidated_volume) == [{(3,)}, {(1,)}]
    assert both_ways(get_consolidated_volume, ["source", "product"]) == [{(3,)}, {(3,)}]


def test_loose_product_rules_ignore_case_and_trailing_but_not_leading_spaces(
    spark, tables, both_ways
):
    volume_by_code = {"vd": 1, "VD ": 2, " VD": 4, None: 8}
    data_dir = tables(
        detail=[
            {"product": code, "subproduct": "2", "volume": n}
            for code, n in volume_by_code.items()
        ]
    )
    exact, loose = both_ways(
        lambda: product_key_mapping(spark, data_dir)
        .groupBy("product_key")
        .sum("volume")
    )
    assert exact == {("vd-2", 1), ("VD-2", 6), ("BS-BP", 8)}
    assert loose == {("VD-8", 3), ("VD-2", 4), ("BS-BP", 8)}


def test_loose_matching_applies_to_catalog_and_segment_dimension(
    spark, tables, both_ways
):
    data_dir = tables(
        detail=[{"product": "VT", "subproduct": "1"}],
        catalog=[{"product": "vt ", "subproduct": "1"}],
        segments=[{"merchant_code": "1", "source_flag": "n", "segment": "Small "}],
    )
    assert both_ways(lambda: orphan_products(spark, data_dir, CURRENT_PERIOD)) == [
        {("VT-1", 1)},
        set(),
    ]
    assert both_ways(lambda: consolidated_kpis(spark, data_dir).select("segment")) == [
        {(None,)},
        {("Small ",)},
    ]


def test_loose_matching_reconciles_source_spellings_across_systems(
    spark, tables, both_ways
):
    data_dir = tables(
        legacy=[{"source": "Core", "volume": 5}],
        migrated=[{"lake_source": "core ", "lake_volume": 5}],
    )
    assert both_ways(lambda: reconcile_merchants(spark, data_dir).select("source")) == [
        {("Core",), ("core ",)},
        set(),
    ]


def test_streaming_normalizes_codes_like_batch(spark, tables, both_ways):
    data_dir = tables(detail=[{"source": "SUB"}, {"source": "sub "}])
    exact, loose = both_ways(
        lambda: stream_segment_margins(spark, data_dir).select(
            "source", "segment", "detail_rows"
        )
    )
    assert (exact, loose) == (
        {("SUB", "10.SUB", 1), ("sub ", None, 1)},
        {("SUB", "10.SUB", 2)},
    )


def test_spelling_impact_equals_difference_between_loose_and_exact_statements(
    spark, rough, both_ways
):
    impact = {row[:3]: row[-1] for row in to_tuples(code_spelling_impact(spark, rough))}

    def build_statement_totals():
        inputs = Tables(spark, rough)
        options = StatementOptions(HISTORY_START, CURRENT_PERIOD)
        statement_df = build_long_statement(
            inputs.detail, inputs.segments, inputs.lines, inputs.terms, options
        )
        return statement_df.groupBy("period", "source", "line_code").sum("amount")

    deltas = Counter()
    for sign, lines in zip((-1, 1), both_ways(build_statement_totals)):
        deltas.update({line[:3]: sign * line[3] for line in lines})
    assert impact and impact == {
        key: amount for key, amount in deltas.items() if amount
    }


def test_loose_codes_setting_rejects_non_code_columns():
    with pytest.raises(ValueError, match="may name only source"):
        BusinessRules.parse({LOOSE_CODES: "product, volume"})
