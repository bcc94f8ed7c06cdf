from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.operators import compare
from marginbook.operators.conform import MERCHANT_KEYS
from marginbook.plans.migration.breaks import reconcile_offsetting_measures
from marginbook.plans.migration.impact import (
    reconcile_by_segment,
    reconcile_margin_impact,
)
from marginbook.plans.migration.mapping import conform_legacy_terminals
from marginbook.plans.migration.reconciliation import (
    compare_source_totals,
    control_totals,
    read_systems,
    reconcile_merchants,
)
from marginbook.sources import layout
from marginbook.sources.schema import SchemaError
from marginbook.specifications import get_specification
from tests.agreement import assert_tables_equal, to_tuples, run_sql
from tests.builders import add_file


@pytest.fixture
def data_dir(tables):
    return tables(
        legacy=[
            {"merchant_code": "1", "volume": 10, "costfield3": 10, "costmailing": 2},
            {"merchant_code": "2", "volume": 5, "costfield3": 0},
            {"merchant_code": "junk", "volume": 5},
        ],
        migrated=[
            {
                "lake_merchant_code": "001",
                "lake_volume": "10.01",
                "lake_cost_field_3": 4,
            },
            {
                "lake_merchant_code": "1",
                "lake_terminal": "02",
                "lake_cost_field_3": "6.02",
            },
            {"lake_merchant_code": "", "lake_volume": 5},
            {"lake_merchant_code": "2", "lake_period": "2026-08", "lake_volume": 5},
        ],
    )


def breaks(spark, data_dir, **options):
    return {
        row[2:] for row in to_tuples(reconcile_merchants(spark, data_dir, **options))
    }


def test_reports_differences_above_tolerance_with_status(spark, data_dir):
    assert breaks(spark, data_dir) == {
        (1, "cost_field_3", 10, Decimal("10.02"), Decimal("-0.02"), "DIFFERENT"),
        (1, "cost_mailing", 2, 0, 2, "DIFFERENT"),
        (2, "volume", 5, None, 5, "LEFT_ONLY"),
        (None, "volume", 5, None, 5, "LEFT_ONLY"),
        (None, "volume", None, 5, -5, "RIGHT_ONLY"),
    }


def test_options_filter_reported_breaks(spark, data_dir):
    missing_merchant_breaks = {(2, "volume", 5, None, 5, "LEFT_ONLY")}
    assert (
        breaks(spark, data_dir, tolerance=Decimal(2), null_safe=True)
        == missing_merchant_breaks
    )
    assert breaks(spark, data_dir, source="CORE", merchant=2) == missing_merchant_breaks
    assert breaks(spark, data_dir, period=202607) == set()


@pytest.mark.parametrize(
    ("legacy", "migrated", "complaint"),
    [
        ({"volume": 1, "bonus": 1}, {"lake_volume": 1}, "without a counterpart.*bonus"),
        (
            {"volume": 1},
            {"lake_volume": 1, "lake_bonus": 1},
            "without a counterpart.*bonus",
        ),
        (
            {"costfield3": 1, "Cost Field 3": 1},
            {"lake_cost_field_3": 1},
            "share a target",
        ),
    ],
)
def test_unmapped_or_ambiguous_measures_raise_schema_error(
    spark, tables, legacy, migrated, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        reconcile_merchants(spark, tables(legacy=[legacy], migrated=[migrated]))


def test_conform_rejects_unknown_column_before_writing(spark, tables, tmp_path):
    with pytest.raises(SchemaError, match="bonus"):
        conform_legacy_terminals(spark, tables(legacy=[{"bonus": 1}]), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_conformed_table_reconciles_as_migrated_table_without_breaks(
    spark, samples, tmp_path
):
    add_file(
        tmp_path,
        layout.LEGACY,
        pq.read_table(samples / "sf0.001" / f"{layout.LEGACY}.parquet"),
    )
    for _ in range(2):
        conform_legacy_terminals(
            spark, str(tmp_path), str(tmp_path / f"{layout.MIGRATED}.parquet")
        )
    assert breaks(spark, str(tmp_path), tolerance=Decimal(0), null_safe=True) == set()


def test_table_matches_itself_and_swapping_sides_negates_differences(spark, rough):
    systems = read_systems(spark, rough, 202608)
    measures = ["volume", "txns", "commission_billed"]
    assert compare.reconcile(
        systems.left, systems.left, MERCHANT_KEYS, measures, null_safe=True
    ).isEmpty()
    forward_df = compare.reconcile(systems.left, systems.right, MERCHANT_KEYS, measures)
    swapped_df = compare.reconcile(systems.right, systems.left, MERCHANT_KEYS, measures)
    assert not forward_df.isEmpty()
    columns = [*MERCHANT_KEYS, "measure", "difference"]
    assert_tables_equal(
        forward_df.select(columns),
        swapped_df.withColumn("difference", -col("difference")).select(columns),
    )


def test_one_break_can_offset_multiple_breaks(spark, tables):
    legacy = [
        {"aux_1": 5, "aux_2": 5, "aux_3": 0, "period": period}
        for period in (202607, 202608)
    ]
    migrated = [
        {
            "lake_aux_1": 0,
            "lake_aux_2": 0,
            "lake_aux_3": 5,
            "lake_period": str(row["period"]),
        }
        for row in legacy
    ]
    offsets_df = reconcile_offsetting_measures(
        spark, tables(legacy=legacy, migrated=migrated)
    )
    assert set(to_tuples(offsets_df)) == {
        ("aux_1", "aux_3", 2, 1, 10),
        ("aux_2", "aux_3", 2, 1, 10),
    }


def test_missing_income_lowers_margin_and_missing_cost_raises_it(spark, tables):
    data_dir = tables(
        legacy=[
            {"net_commission": 10, "bad_debt": 3, "chargebacks": 1, "volume": 500},
            {"revbasket1": 4},
        ],
        migrated=[
            {
                "lake_net_commission": 8,
                "lake_bad_debt": None,
                "lake_chargebacks": 1,
                "lake_volume": 0,
            },
            {"lake_rev_basket_1": 5},
        ],
    )
    assert {row[2:] for row in to_tuples(reconcile_margin_impact(spark, data_dir))} == {
        ("1.1.1", 10, 8, 2, -2, True),
        ("2.1", 4, 5, -1, 1, True),
        ("4.9.2", 3, 0, 3, 3, False),
    }


def test_merchants_match_unless_paired_measure_differs(spark, tables):
    data_dir = tables(
        legacy=[
            {"volume": 5, "costmailing": 2},
            {"merchant_code": "2", "volume": 4},
            {"merchant_code": "3"},
        ],
        migrated=[
            {"lake_volume": "5.01"},
            {"lake_merchant_code": "junk", "lake_volume": 4},
        ],
        segments=[{"merchant_code": code, "segment": "A"} for code in ("1", "2", "02")],
    )
    actual = {row[2:] for row in to_tuples(reconcile_by_segment(spark, data_dir))}
    assert actual == {("A", 2, 1, 1, 4), (None, 1, 1, 0, 0)}


def test_control_totals_filter_by_merchant_and_terminal(spark, tables):
    legacy = [
        {"volume": 1},
        {"terminal": "1", "volume": 2},
        {"merchant_code": "2", "volume": 4},
    ]
    data_dir = tables(
        legacy=legacy, migrated=[{"lake_merchant_code": "001", "lake_volume": 8}]
    )
    totals_df = control_totals(spark, data_dir, merchant=1)
    assert sorted(to_tuples(totals_df)) == [
        ("LEFT", 202608, "CORE", 1, 3),
        ("RIGHT", 202608, "CORE", 1, 8),
    ]
    assert to_tuples(control_totals(spark, data_dir, merchant=1, terminal="1")) == [
        ("LEFT", 202608, "CORE", 1, "1", 2)
    ]


def test_control_totals_match_long_format_comparison(spark, rough):
    totals_by_side = {
        row["side"]: row
        for row in control_totals(spark, rough, 202608)
        .where("source = 'CORE'")
        .collect()
    }
    expected = to_tuples(run_sql(rough, get_specification(compare_source_totals)))
    assert [totals_by_side[side][measure] for side, _, _, measure, _ in expected] == [
        total for *_, total in expected
    ]
    assert len(totals_by_side["LEFT"]) == 3 + len(layout.TERMINAL_MEASURES)


@pytest.mark.parametrize("table", layout.FEED_SCHEMAS)
def test_declared_schema_matches_parquet_schema(samples, table):
    file_schema = from_arrow_schema(
        pq.read_schema(samples / "sf0.001" / f"{table}.parquet")
    )
    assert {(f.name, f.dataType) for f in layout.FEED_SCHEMAS[table]} == {
        (f.name, f.dataType) for f in file_schema
    }
