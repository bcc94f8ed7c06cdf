"""Tests that business rules are isolated between Spark sessions in the same application."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginbook.business import SPONSOR_TAX_ID
from marginbook.business_rules import BusinessRules
from marginbook.operators.profile import ProfileOptions
from marginbook.plans.pnl.sections import consolidated_kpis, statement_summary
from marginbook.plans.profiling.profiles import profile_selected_measures
from marginbook.plans.quality.products import product_key_mapping
from marginbook.settings import (
    ABSENT_MEASURES,
    FIXED_PRODUCTS,
    RENUMBERED_PRODUCTS,
    SPONSOR_TAX_IDS,
)
from marginbook.sources.chart import Term
from marginbook.sources.schema import SchemaError
from marginbook.sources.tables import Tables
from marginbook.streaming.dashboards import stream_segment_margins
from tests.agreement import to_tuples

DETAIL = [
    {"tax_id": tax_id, "sponsored_code": str(100 * amount), "volume": amount}
    for tax_id, amount in [(SPONSOR_TAX_ID, 1), ("77", 2), ("88", 4)]
]


@pytest.fixture(scope="module")
def businesses(spark):
    """Return two new sessions, each with one tax ID as its sponsor and the other mapped to a fixed product."""
    sessions = [spark.newSession(), spark.newSession()]
    for session, sponsor_tax_id, fixed_products in zip(
        sessions, ("77", "88"), ("88=X-1", "77=X-1")
    ):
        for name, value in {
            SPONSOR_TAX_IDS: sponsor_tax_id,
            FIXED_PRODUCTS: fixed_products,
            ABSENT_MEASURES: "*",
        }.items():
            session.conf.set(name, value)
    return sessions


def test_concurrent_sessions_use_their_own_sponsor_and_products(
    spark, businesses, tables
):
    data_dir = tables(detail=DETAIL)

    def collect_metrics(session):
        consolidated_volume = (
            consolidated_kpis(session, data_dir).first().volume_consolidated
        )
        merchants_df = profile_selected_measures(
            session, data_dir, ["volume"], ProfileOptions(use_sponsored=True)
        )
        products_df = product_key_mapping(session, data_dir).select(
            "product_key", "volume"
        )
        return (
            consolidated_volume,
            dict(to_tuples(merchants_df.select("merchant", "amount"))),
            dict(to_tuples(products_df)),
        )

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(collect_metrics, [spark, *businesses])) == [
            (6, {100: 1, 1: 6}, {"BS-BP": 7}),
            (5, {200: 2, 1: 5}, {"BS-BP": 3, "X-1": 4}),
            (3, {400: 4, 1: 3}, {"BS-BP": 5, "X-1": 2}),
        ]


def test_micro_batches_use_rules_of_session_that_started_stream(
    spark, businesses, tables, monkeypatch
):
    data_dir = tables(detail=DETAIL)
    terms = [
        Term("1.1.1", "volume", only_if=("sponsor_own",)),
        Term("1.2.1", "volume", only_if=("key:X-1",)),
    ]
    monkeypatch.setattr(Tables, "terms", terms)
    margins = [
        stream_segment_margins(session, data_dir).first()
        for session in (*businesses, spark)
    ]
    assert [(row.revenue, row.direct_margin) for row in margins] == [
        (2, -2),
        (4, 2),
        (1, 1),
    ]


def test_absent_measures_setting_is_session_scoped(spark, tables):
    data_dir = tables(detail=DETAIL)
    statement_summary(spark, data_dir)
    with pytest.raises(SchemaError, match="measures missing"):
        statement_summary(spark.newSession(), data_dir)


def test_rules_can_be_parsed_without_spark_session():
    rules = BusinessRules.parse(
        {
            FIXED_PRODUCTS: "1=A-1, 1=B-2",
            RENUMBERED_PRODUCTS: "",
            ABSENT_MEASURES: "fee_b_*",
        }
    )
    assert (rules.sponsor_tax_ids, rules.fixed_products, rules.renumberings) == (
        (SPONSOR_TAX_ID,),
        {"1": "A-1"},
        (),
    )
    assert rules.may_lack("fee_b_band_1") and not rules.may_lack("fee_a_band_1")
