"""Hand-computed test cases for the data quality checks on the detail table, dimensions and chart of accounts."""

from decimal import Decimal

from marginbook.business import SPONSOR_TAX_ID
from marginbook.plans.quality import coverage, detail, dimension, products
from marginbook.sources.layout import COMMISSION_MEASURES


def test_coverage_audit_reports_unbooked_and_double_booked_amounts(report):
    rows = [{"product": "VD", "fee_a_fixed_1": 3}, {"fee_a_fixed_1": 4, "bad_debt": 1}]
    rows += [{"source": "SUB", "gross_commission": 5}]
    assert report(coverage.chart_coverage_audit, detail=rows) == {
        (202608, "CORE", "fee_a_fixed_1", 3, 4, 0),
        (202608, "SUB", "gross_commission", 0, 0, 5),
    }


def test_expired_route_leaves_revenue_unrouted(report):
    rows = [
        {"period": period, "product": "VL", "subproduct": "3", "rev_basket_1": 2}
        for period in (202512, 202601)
    ]
    actual = report(
        coverage.processing_revenue_routes, detail=[*rows, {"rev_basket_1": 0}]
    )
    assert actual == {(2025, "VL-3", "2.1.9", 1, 2), (2026, "VL-3", "UNROUTED", 1, 2)}


def test_padded_merchant_codes_are_valid_and_overlong_codes_are_invalid(report):
    rows = [
        {"merchant_code": code, "volume": 1, "txns": 0}
        for code in (None, "", "7a", "9" * 19, " 007 ")
    ]
    rows += [{"merchant_code": None, "source": "SUB", "volume": 1}]
    assert report(detail.invalid_key_amounts, detail=rows) == {(202608, "volume", 4, 4)}


def test_commission_split_tolerates_one_cent_difference(report):
    mismatched_rows = [
        {"gross_commission": "0.01"},
        {"gross_commission": "0.0101"},
        {"gross_commission": 1, "gross_split_6": 3},
    ]
    actual = report(
        detail.commission_split_check,
        detail=[dict.fromkeys(COMMISSION_MEASURES), *mismatched_rows],
    )
    assert actual == {(202608, 1, "gross", 2, Decimal("-1.9899"), 2)}


def test_sponsor_volume_is_reconciled_with_subsidiary_volume(report):
    sponsor_rows = [
        {"tax_id": SPONSOR_TAX_ID, "sponsored_code": code, "volume": 5}
        for code in ("2", "3", "?")
    ]
    volumes = [("2", "5.01"), (None, 4), ("4", 1)]
    subsidiary_rows = [
        {"source": "SUB", "merchant_code": code, "volume": volume}
        for code, volume in volumes
    ]
    assert {
        row[1:]
        for row in report(
            detail.sponsor_elimination_check, detail=sponsor_rows + subsidiary_rows
        )
    } == {
        (3, 5, None, 5, "SPONSOR_ONLY"),
        (None, 5, 4, 1, "DIFFERENT"),
        (4, None, 1, -1, "SUB_ONLY"),
    }


def test_segment_lookups_take_lexicographic_max_of_each_attribute(report):
    segments = [
        {
            "merchant_code": "007",
            "tax_id": "1",
            "segment": "9.A",
            "economic_group": "A",
        },
        {
            "merchant_code": " 7",
            "tax_id": "?",
            "segment": "10.B",
            "economic_group": "B",
        },
        {"merchant_code": "7", "segment": "Z", "source_flag": "n"},
    ]
    assert report(dimension.segment_lookups, segments=segments) == {
        ("merchant_code", 7, "9.A", "B", 2, True),
        ("tax_id", 1, "9.A", "A", 1, False),
    }


def test_code_match_with_null_segment_falls_back_to_tax_id(report):
    segments = [
        {"merchant_code": "1", "segment": "A"},
        {"merchant_code": "2"},
        {"tax_id": "10", "segment": "B"},
    ]
    rows = [
        {"volume": 1},
        {"merchant_code": "2", "volume": 2},
        {"merchant_code": None, "tax_id": None, "volume": 4},
    ]
    actual = report(dimension.segment_match_coverage, detail=rows, segments=segments)
    assert {row[2:] for row in actual} == {
        ("CODE", 1, 1, 1, 1),
        ("TAX_ID", 1, 1, 0, 2),
        ("NONE", 1, 0, 0, 4),
    }


def test_join_inflation_counts_only_distinct_dimension_rows(report):
    segments = [{"merchant_code": code} for code in ("1", "1", "01", " 1")]
    rows = [{"volume": 5, "net_commission": 1}, {"merchant_code": None, "volume": 2}]
    actual = report(dimension.segment_join_inflation, detail=rows, segments=segments)
    assert actual == {("CORE", 3, 1, 5, 1, 10, 2), ("CORE", 1, 1, 2, 0, 0, 0)}


def test_padded_catalog_entry_does_not_match_product(report):
    rows = [
        {"period": 202605, "product": "VT", "subproduct": subproduct}
        for subproduct in ("1", "1", "2", "7", None)
    ]
    catalog = [
        {"product": "VT", "subproduct": "1 "},
        {"product": "VT", "subproduct": "2"},
        {},
    ]
    assert report(products.orphan_products, detail=rows, catalog=catalog) == {
        ("VT-1", 2)
    }


def test_product_key_is_renumbered_at_year_boundary(report):
    rows = [
        {"period": period, "product": "VD", "subproduct": "2", "volume": 1}
        for period in (None, 202312, 202401)
    ]
    assert {row[3:] for row in report(products.product_key_mapping, detail=rows)} == {
        ("VD-2", 2, 202312, 202312, 2),
        ("VD-8", 1, 202401, 202401, 1),
    }
