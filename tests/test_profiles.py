from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from marginbook.business import SPONSOR_TAX_ID
from marginbook.operators.profile import ProfileOptions
from marginbook.plans.profiling import measures, profiles
from marginbook.sources.layout import COMMISSION_MEASURES
from marginbook.sources.schema import SchemaError, find_measures
from tests.agreement import to_tuples


@pytest.fixture
def data_dir(tables):
    return tables(
        detail=[
            {"merchant_code": "2", "Net Fee": 1, "net_fee": 2},
            {"merchant_code": "002", "net_fee": -2},
            {"merchant_code": "junk", "volume": 3},
            {"merchant_code": "1", "volume": 0},
            {"merchant_code": "1", "volume": 4, "period": 202607},
            {"merchant_code": "3", "volume": 5, "source": "SUB"},
        ]
    )


def test_requested_names_match_all_columns_with_same_normalized_name(
    spark, data_dir, caplog
):
    requested = ["NET-\nFEE", "netfee", "Product", "Bonus"]
    assert to_tuples(profiles.list_measures(spark, data_dir, requested)) == [
        ("Net Fee", 17, "decimal(18,4)", None),
        ("net_fee", 18, "decimal(18,4)", None),
        ("Product", None, None, "NOT_NUMERIC"),
        ("Bonus", None, None, "MISSING"),
    ]
    assert to_tuples(
        profiles.profile_selected_measures(spark, data_dir, requested)
    ) == [(202608, 2, "Net Fee", 1)]
    assert "'Bonus' is left out: MISSING" in caplog.text
    assert to_tuples(profiles.profile_size_estimate(spark, data_dir, requested)) == [
        (2, 2, 4)
    ]


def test_profile_without_measures_raises_schema_error(spark, data_dir):
    with pytest.raises(SchemaError, match="none of the requested names"):
        profiles.profile_selected_measures(spark, data_dir, ["Product", "Bonus"])
    with pytest.raises(SchemaError, match="gross_split_1"):
        profiles.profile_period_totals(spark, data_dir)
    with pytest.raises(SchemaError, match="no measure"):
        find_measures(StructType.fromDDL("period int, mcc int, source string"))


def test_saved_profile_is_sorted_and_rerun_overwrites_only_its_period(
    spark, data_dir, tmp_path
):
    unfiltered_options = ProfileOptions(period=None, sources=(), ordered=True)
    assert to_tuples(
        profiles.profile_all_measures(
            spark, data_dir, unfiltered_options, str(tmp_path)
        )
    ) == [
        (202608, None, "volume", 3),
        (202607, 1, "volume", 4),
        (202608, 2, "Net Fee", 1),
        (202608, 3, "volume", 5),
    ]
    threshold_options = ProfileOptions(threshold=Decimal(1))
    rerun_df = profiles.profile_all_measures(
        spark, data_dir, threshold_options, str(tmp_path)
    )
    assert to_tuples(rerun_df) == [(202608, None, "volume", 3)]
    assert sorted(
        to_tuples(spark.read.parquet(str(tmp_path)).select("period", "amount"))
    ) == [(202607, 4), (202608, 3)]


def test_merchant_limit_is_applied_before_amount_filter(spark, data_dir):
    options = ProfileOptions(period=None, first_merchants=3, ordered=True)
    assert to_tuples(profiles.profile_first_merchants(spark, data_dir, options)) == [
        (202608, None, "volume", 3),
        (202607, 1, "volume", 4),
    ]


def test_listed_merchants_resolve_sponsored_codes_and_drop_negligible_amounts(report):
    sponsored = {
        "tax_id": SPONSOR_TAX_ID,
        "merchant_code": "700000001",
        "sponsored_code": "700001001",
    }
    detail = [
        sponsored | {"period": None, "volume": "0.0051", "txns": "0.005"},
        sponsored | {"source": None, "volume": 1},
    ]
    detail += [sponsored | {"sponsored_code": "?", "volume": 1}]
    assert report(profiles.profile_listed_merchants, detail=detail) == {
        (None, 700001001, "volume", Decimal("0.0051"))
    }
    assert report(profiles.profile_pivot_by_merchant, detail=detail) == {
        ("volume", 2, 0, 0, 0)
    }


def test_doubles_are_rounded_before_summing_and_nulls_are_preserved(report):
    detail = [
        {"commission_own": value, "net_commission": 0}
        for value in (6e-7, 6e-7, float("nan"), 1e14)
    ]
    detail += [dict.fromkeys([*COMMISSION_MEASURES, "merchant_code"])]
    assert report(profiles.profile_period_totals, detail=detail) == {
        (202608, "commission_own", Decimal("0.000002"))
    }
    non_null_values = {
        row[1]: set(row[2:]) - {None}
        for row in report(profiles.profile_wide, detail=detail)
    }
    assert non_null_values == {1: {0, Decimal("0.000002")}, None: set()}


def test_unpaired_measures_are_detected_by_totals_not_schema(report):
    detail = [{"rev_menbership": 1, "volume": 2, "txns": 0}]
    migrated = [
        {"lake_rev_membership": 5, "lake_txns": 3},
        {"lake_period": " 202608", "lake_volume": 1},
    ]
    assert {
        row[2:] for row in report(profiles.profile_migrated_measures, migrated=migrated)
    } == {
        ("lake_rev_membership", 5),
        ("lake_txns", 3),
    }
    actual = report(profiles.unpaired_measures, detail=detail, migrated=migrated)
    assert actual == {("volume", "DETAIL_ONLY", 1, 2), ("txns", "MIGRATED_ONLY", 1, 3)}


def test_census_includes_unused_measures_and_period_range_ignores_zeros(report):
    detail = [
        {"period": period, "volume": volume}
        for period, volume in [(202401, 0), (202402, 5), (None, -2)]
    ]
    assert report(measures.measure_census, detail=detail) >= {
        ("volume", 13, "decimal(18,4)", 3, 2, 3, -2, 5, 202402, 202402),
        ("txns", 14, "decimal(18,4)", 0, 0, *[None] * 5),
    }


def test_exact_doubling_or_halving_is_not_flagged_as_drift(report):
    volumes = {202511: 4, 202512: 8, 202601: 4, 202602: 9, 202603: 4, 202604: -40}
    detail = [
        {"period": period, "volume": volume} for period, volume in volumes.items()
    ]
    drift_by_period = {
        row[0]: row[3] for row in report(measures.measure_drift, detail=detail)
    }
    assert drift_by_period == {
        202511: "APPEARED",
        202602: "JUMP",
        202603: "DROP",
        202604: "SIGN_FLIP",
        202605: "VANISHED",
    }


def test_correlations_require_ten_merchants_and_nonzero_variance(report):
    detail = [
        {
            "merchant_code": str(n),
            "volume": n,
            "txns": -2 * n,
            "net_commission": 1,
            "gross_commission": n * (n > 1),
        }
        for n in range(11)
    ]
    assert list(report(measures.measure_correlations, detail=detail)) == [
        ("txns", "volume", pytest.approx(-1), 10)
    ]
