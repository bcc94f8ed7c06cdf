"""Hand-computed test cases and invariants for the P&L statement."""

from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginbook.operators.statement import (
    SEGMENT_KEYS,
    StatementOptions,
    line_column_name,
    build_long_statement,
)
from marginbook.plans.pnl import sections
from marginbook.plans.pnl.statements import (
    pnl_economic_group,
    pnl_history,
    scheme_fee_summary,
    segment_pnl,
)
from marginbook.settings import (
    ABSENT_MEASURES,
    BROADCAST_BYTES,
    FIXED_PRODUCTS,
    SPONSOR_TAX_IDS,
)
from marginbook.sources.chart import EACH_ROW, Line, Term
from marginbook.sources.layout import ACCOUNT_LINES
from marginbook.sources.schema import SchemaError
from marginbook.sources.tables import Tables
from marginbook.specifications import get_specification
from tests.agreement import assert_tables_equal, to_tuples, run_sql

ALL_PERIODS = StatementOptions(202301, 202612)
SPONSOR = "90000000001"


def lines(spark, data_dir, options=ALL_PERIODS):
    """Return the non-zero amounts keyed by (period, source, line code), summed across all segments."""
    totals_df = (
        pnl_economic_group(spark, data_dir, options)
        .groupBy("period", "source", "line_code")
        .sum("amount")
    )
    return {
        (period, source, line): amount
        for period, source, line, amount in totals_df.collect()
    }


@pytest.fixture(scope="module")
def statement(spark, rough):
    return segment_pnl(spark, rough).toArrow()


@pytest.fixture(scope="module")
def specified_cells(spark, rough):
    """Return the month's expected amounts by segment key and column name, from the long statement's SQL spec."""
    column_by_code = {
        line.code: line_column_name(line) for line in Tables(spark, rough).lines
    }
    history_rows = to_tuples(run_sql(rough, get_specification(pnl_history)))
    return {
        (*key, column_by_code[code]): amount for *key, code, _, amount in history_rows
    }


def assert_cells_match_spec(table, columns, specified_cells):
    for row in table.to_pylist():
        key = tuple(row[name] for name in SEGMENT_KEYS)
        assert {name: row[name] for name in columns} == {
            name: specified_cells.get((*key, name), 0) for name in columns
        }


def test_visible_lines_match_spec(spark, rough, statement, specified_cells):
    visible_columns = [
        line_column_name(line) for line in Tables(spark, rough).lines if not line.hidden
    ]
    assert_cells_match_spec(statement, visible_columns, specified_cells)


def test_results_margins_and_signs_match_summary_spec(rough, statement):
    summary = run_sql(rough, get_specification(sections.statement_summary))
    assert_tables_equal(statement.select(summary.column_names), summary)


def test_columns_are_in_account_order(statement):
    names = statement.column_names
    assert len(names) == 331
    assert names[:4] == [*SEGMENT_KEYS, "row_count"]
    assert "l_1_1_10" not in names
    expected = [
        "l_1_1_9",
        "l_1_1",
        "l_1_2_9",
        "l_1_2_10_1",
        "l_1_2",
        "acquiring_result",
        "l_2_1_1",
        "gross_margin",
    ]
    expected += [
        "l_4_1_1",
        "l_4",
        "contribution_margin",
        "l_5",
        "direct_margin_ex_affiliation",
        "sign_volume",
    ]
    assert [name for name in names if name in expected] == expected


def test_rows_are_sorted_with_nulls_first(spark, rough, statement):
    for report in (statement, scheme_fee_summary(spark, rough).toArrow()):
        keys = to_tuples(report.select(SEGMENT_KEYS))
        assert keys == sorted(
            keys, key=lambda key: [(part is not None, part) for part in key]
        )


@pytest.mark.parametrize(
    ("section", "width"),
    [
        (sections.business_kpis, 8),
        (sections.consolidated_kpis, 4),
        (sections.service_kpis, 5),
        (sections.activity_counts, 3),
        (sections.acquiring_revenue, 12),
        (sections.acquiring_cost, 86),
        (sections.processing_revenue, 22),
        (sections.processing_cost, 9),
        (sections.other_services_revenue, 26),
        (sections.other_services_cost, 21),
        (sections.operating_expenses, 94),
        (sections.allocated_expenses, 27),
    ],
)
def test_section_is_column_subset_of_statement(
    spark, rough, statement, specified_cells, section, width
):
    report = section(spark, rough).toArrow()
    assert to_tuples(report.select(SEGMENT_KEYS)) == to_tuples(
        statement.select(SEGMENT_KEYS)
    )
    assert report.num_columns == len(SEGMENT_KEYS) + width
    assert_cells_match_spec(
        report, report.column_names[len(SEGMENT_KEYS) :], specified_cells
    )


def test_term_conditions_handle_null_attributes_and_sponsor_rows(spark, tables):
    detail = [
        {"source": None, "volume": 100, "net_commission": 3},
        {"tax_id": SPONSOR, "volume": 100},
        {"volume": 50, "product": "VD", "fee_a_fixed_1": 9},
        {"source": "SUB", "volume": 100, "gross_commission": 5, "net_commission": 2},
        {"source": "SUB", "service": None, "volume": 1000},
        {
            "source": "PROC",
            "product": None,
            "fee_a_fixed_1": 4,
            "conversion_discount": 6,
        },
    ]
    actual = {
        (source, line): amount
        for (_, source, line), amount in lines(spark, tables(detail=detail)).items()
    }
    assert actual[None, "1.1.1"] == 3
    assert (None, "volume_non_sub") not in actual
    assert (
        actual["CORE", "volume_non_sub"],
        actual["CORE", "volume_consolidated"],
    ) == (150, 50)
    assert actual["CORE", "row_count"] == 1
    assert (
        actual["SUB", "volume_consolidated"],
        actual["SUB", "gross_commission_consolidated"],
    ) == (100, 2)
    assert (actual["SUB", "1.1.2"], actual["SUB", "1.1.7"], actual["SUB", "1.1"]) == (
        5,
        -3,
        2,
    )
    assert ("CORE", "1.2.4") not in actual
    assert (actual["PROC", "1.2.4"], actual["PROC", "3.1.5.2"]) == (4, -6)


def test_formulas_change_at_cutoff_periods(spark, tables):
    collections = {"rev_collection_1": 1, "rev_collection_2": 2, "rev_collection_3": 3}
    detail = [
        *(
            {"period": period, **collections}
            for period in (202509, 202510, 202606, 202607)
        ),
        *(
            {"period": period, "source": "SUB", "chargebacks": 1, "bad_debt": 2}
            for period in (202409, 202410)
        ),
        *({"period": period, "cost_install": 7} for period in (202404, 202405, 202406)),
        *(
            {"period": period, "product": "VL", "subproduct": "3", "rev_basket_2": 8}
            for period in (202512, 202601)
        ),
    ]
    actual = lines(spark, tables(detail=detail))

    def get_amounts(line, *periods, source="CORE"):
        return [actual.get((period, source, line), 0) for period in periods]

    assert get_amounts("1.1.11", 202509, 202510, 202606, 202607) == [1, 0, 0, 0]
    assert get_amounts("1.1.6", 202509, 202510, 202606, 202607) == [0, 2, 2, 3]
    assert get_amounts("1.1", 202509) == [1]
    assert get_amounts("1.1.1", 202509) == [0]
    assert get_amounts("4.9.1", 202409, 202410, source="SUB") == [2, 1]
    assert get_amounts("4.3.3.3", 202404, 202405, 202406) == [7, 0, 7]
    assert get_amounts("2.1", 202512, 202601) == [8, 0]


def test_option_flags_affect_only_related_terms(spark, tables):
    row = {"fee_conversion_1": 10, "fee_conversion_2": 100, "fee_conversion_3": 30}
    data_dir = tables(
        detail=[
            row
            | {"cost_depreciation_1": 5, "cost_affiliation_6": 7, "net_commission": 200}
        ]
    )
    columns = [
        "l_3_2_7_1",
        "l_3_2_8",
        "l_4_6",
        "direct_margin",
        "direct_margin_ex_affiliation",
    ]
    options = StatementOptions(gross_up=True, cash_basis=True, with_affiliation=False)
    assert to_tuples(segment_pnl(spark, data_dir).select(columns)) == [
        (140, 7, 5, 48, 55)
    ]
    assert to_tuples(segment_pnl(spark, data_dir, options).select(columns)) == [
        (Decimal("150.35"), 0, 0, Decimal("49.65"), Decimal("49.65"))
    ]


def test_fee_summary_applies_statement_options(spark, tables):
    detail = [
        {"fee_push_1": 13, "volume": 5},
        {"source": "SUB", "fee_a_fixed_1": 26, "volume": 7},
    ]
    options = StatementOptions(gross_up=True, gross_up_rate=Decimal("0.5"))
    summary_df = scheme_fee_summary(spark, tables(detail=detail), options)
    assert to_tuples(
        summary_df.select("source", "volume", "acquiring_fees", "push_fees")
    ) == [
        ("CORE", 5, 0, 15),
        ("SUB", 0, 30, 0),
    ]


def test_new_formula_requires_only_chart_of_accounts_rows(spark, tables):
    inputs = Tables(
        spark,
        tables(detail=[{"bonus": 5, "product": "QR"}, {"bonus": 7}, {"product": "QR"}]),
    )
    chart = [
        Line("6", "Rewards", "subtotal"),
        Line("6.1", "Bonus", "leaf"),
        Line("6.10", "Handling", "leaf"),
    ]
    terms = [
        Term("6.1", "bonus", -1, only_if=("product:QR",)),
        Term("6.10", EACH_ROW),
        Term("6.10", "no such measure"),
    ]
    result_df = build_long_statement(
        inputs.detail, inputs.segments, chart, terms, StatementOptions()
    )
    assert dict(to_tuples(result_df.select("label", "amount"))) == {
        "Bonus": -5,
        "Handling": 3,
        "Rewards": -2,
    }


def test_rejects_incomplete_or_oversized_chart_of_accounts(spark, tables, settings):
    data_dir = tables()
    pq.write_table(
        pa.table({"line_code": ["1.1"]}), f"{data_dir}/{ACCOUNT_LINES}.parquet"
    )
    with pytest.raises(SchemaError, match="lacks a column"):
        segment_pnl(spark, data_dir)
    pq.write_table(
        pa.table({"line_code": ["1.1"] * 5000}), f"{data_dir}/{ACCOUNT_LINES}.parquet"
    )
    settings({BROADCAST_BYTES: str(2**21)})
    with pytest.raises(ValueError, match="at most 4096"):
        segment_pnl(spark, data_dir)


def test_rejects_missing_measure_unless_declared_absent(spark, tables, settings):
    data_dir = tables(detail=[{"fee_push_1": 3}])
    settings({ABSENT_MEASURES: "fee_a_*, fee_b_*"})
    with pytest.raises(SchemaError, match="measures missing: fee_annual_1, "):
        scheme_fee_summary(spark, data_dir)
    settings({ABSENT_MEASURES: "fee_*"})
    assert to_tuples(scheme_fee_summary(spark, data_dir).select("push_fees")) == [(3,)]


def test_sponsor_and_fixed_products_are_configurable(spark, tables, settings):
    detail = [
        {"tax_id": SPONSOR, "volume": 1},
        {"tax_id": "77", "volume": 2},
        {"tax_id": "88", "rev_basket_1": 4},
    ]
    settings({SPONSOR_TAX_IDS: "77,78", FIXED_PRODUCTS: "88=VT-1"})
    actual = {
        line: amount
        for (*_, line), amount in lines(spark, tables(detail=detail)).items()
    }
    assert (actual["volume_consolidated"], actual["2.1.2"]) == (1, 4)


def test_labels_appear_in_wide_column_names_and_long_rows(spark, tables):
    data_dir = tables(detail=[{"net_commission": 3}])
    options = StatementOptions(labels=True)
    assert (
        segment_pnl(spark, data_dir, options).first()["1.1.1 Acquirer commission"] == 3
    )
    long_rows = to_tuples(pnl_economic_group(spark, data_dir, options))
    assert ("1.1", "Acquiring revenue", 3) in [row[3:] for row in long_rows]


def test_segment_assignment_options(spark, tables):
    data_dir = tables(
        detail=[
            {"merchant_code": "001", "tax_id": "10", "volume": 1},
            {"merchant_code": "1", "tax_id": "20", "volume": 2},
            {"merchant_code": "3", "tax_id": "20", "volume": 4},
            {
                "merchant_code": "4",
                "tax_id": SPONSOR,
                "sponsored_code": "1",
                "volume": 8,
            },
        ],
        segments=[
            {
                "merchant_code": "1",
                "tax_id": "10",
                "segment": "9.A",
                "economic_group": "G1",
            },
            {
                "merchant_code": " 1",
                "tax_id": "10",
                "segment": "10.B",
                "economic_group": "G2",
            },
            {"merchant_code": "2", "tax_id": "20", "segment": "B"},
            {"merchant_code": "3", "tax_id": "junk"},
            {"merchant_code": "4", "segment": "other register", "source_flag": "V"},
        ],
    )

    def get_volumes(**overrides):
        options = replace(StatementOptions(), **overrides)
        return [
            row[2:]
            for row in to_tuples(
                sections.statement_section(spark, data_dir, ["volume_non_sub"], options)
            )
        ]

    assert get_volumes() == [(None, 8), ("9.A", 3), ("B", 4)]
    assert get_volumes(use_sponsored=True) == [("9.A", 11), ("B", 4)]
    assert get_volumes(default_segment="Rest", ignored_tax_numbers=[20]) == [
        ("9.A", 3),
        ("Rest", 12),
    ]
    assert get_volumes(economic_group="G2", split_by_lookup=True) == [
        ("9.A", "9.A", "9.A", 1),
        ("9.A", "9.A", "B", 2),
    ]
    assert get_volumes(economic_group="G1") == []
    assert get_volumes(economic_group="-") == [(None, 8), ("B", 4)]
