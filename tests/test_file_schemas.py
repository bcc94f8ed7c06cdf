"""Tests that each scanned file's schema is validated, so schema drift cannot silently drop amounts from a report."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginbook.operators.statement import StatementOptions
from marginbook.plans.close import month_end_close
from marginbook.plans.migration.reconciliation import reconcile_merchants
from marginbook.plans.pnl.sections import consolidated_kpis, statement_summary
from marginbook.plans.pnl.statements import pnl_history, scheme_fee_summary, segment_pnl
from marginbook.plans.profiling.profiles import profile_all_measures
from marginbook.plans.quality.detail import enriched_detail
from marginbook.settings import ABSENT_MEASURES
from marginbook.sources import footers
from marginbook.sources.files import list_data_files
from marginbook.sources.layout import DETAIL, LEGACY, MIGRATED, SEGMENTS
from marginbook.sources.publishing import PublishedTable
from marginbook.sources.schema import SchemaError, require_measures
from marginbook.sources.tables import Tables
from marginbook.streaming.alerts import stream_chargeback_alerts
from marginbook.streaming.dashboards import stream_segment_margins
from marginbook.streaming.feeds import (
    FileStreamSource,
    StreamOptions,
    run_streaming_query,
)
from marginbook.streaming.landing import stream_drop_replays
from marginbook.streaming.totals import stream_profile_upsert, stream_reconcile
from tests.agreement import to_tuples
from tests.builders import (
    DEFAULT_ROWS,
    add_file,
    copy_chart_of_accounts,
    build_full_table,
    cast_column,
    without,
)

# This row has a direct margin of 7.
TRANSACTION_ROW = {"volume": 100, "net_commission": 10, "fee_a_fixed_1": 3}


@pytest.fixture
def folder(samples, tmp_path_factory):
    """Return a factory that writes the given detail files by name, plus one full-schema row for every other table."""

    def create_data_dir(**detail_files: pa.Table) -> str:
        data_dir = tmp_path_factory.mktemp("mixed")
        copy_chart_of_accounts(samples / "sf0.001", data_dir)
        for name in set(DEFAULT_ROWS) - {DETAIL}:
            add_file(data_dir, name, build_full_table(name, [{}]))
        for name, table in detail_files.items():
            deliver(data_dir, name, table)
        return str(data_dir)

    return create_data_dir


def deliver(data_dir, name, table):
    path = Path(data_dir, f"{DETAIL}.parquet", f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def make_transaction_table(period=202608):
    return build_full_table(DETAIL, [TRANSACTION_ROW | {"period": period}])


def margin(spark, data_dir, first_period=202608):
    summary_df = statement_summary(spark, data_dir, StatementOptions(first_period))
    return sum(row.direct_margin for row in summary_df.collect())


@pytest.mark.parametrize("faulty", ["a", "z"])
def test_missing_fee_columns_fail_dependent_jobs_before_any_write(
    spark, folder, tmp_path, faulty
):
    data_dir = folder(
        m=make_transaction_table(),
        **{faulty: without(make_transaction_table(), "fee_*")},
    )
    for job in (month_end_close, pnl_history, profile_all_measures):
        with pytest.raises(
            SchemaError, match=rf"fee_a_fixed_1, .* in file:\S+/{faulty}\.parquet;"
        ):
            job(spark, data_dir, output_dir=str(tmp_path))
    for job in (segment_pnl, scheme_fee_summary):
        with pytest.raises(SchemaError, match="measures missing"):
            job(spark, data_dir)
    assert not list(tmp_path.iterdir())
    assert consolidated_kpis(spark, data_dir).first().volume_consolidated == 200


def test_missing_passthrough_measure_prevents_publishing(spark, folder, tmp_path):
    with pytest.raises(Exception, match="measures missing: bad_debt in"):
        enriched_detail(
            spark,
            folder(
                a=make_transaction_table(),
                b=without(make_transaction_table(), "bad_debt"),
            ),
            output_dir=str(tmp_path),
        )
    assert not PublishedTable(spark, str(tmp_path)).exists()


def test_measure_declared_absent_is_still_read_from_files_that_have_it(
    spark, folder, settings
):
    settings({ABSENT_MEASURES: "fee_*"})
    assert (
        margin(
            spark,
            folder(
                a=without(make_transaction_table(), "fee_*"), b=make_transaction_table()
            ),
        )
        == 17
    )


@pytest.mark.parametrize("by_folder", [True, False])
def test_only_files_in_scanned_periods_are_validated(spark, folder, by_folder):
    july = without(make_transaction_table(202607), "fee_*")
    august = make_transaction_table()
    partitioned_files = {
        "period=202607/a": without(july, "period"),
        "period=202608/a": without(august, "period"),
    }
    data_dir = folder(**partitioned_files) if by_folder else folder(a=july, b=august)
    assert margin(spark, data_dir) == 7
    with pytest.raises(SchemaError, match="measures missing"):
        margin(spark, data_dir, 202607)


def test_column_types_are_widened_across_files(spark, folder):
    widened_table = cast_column(
        cast_column(make_transaction_table(), "volume", pa.decimal128(22, 6)),
        "status",
        pa.int64(),
    )
    detail_df = Tables(
        spark,
        folder(
            a=make_transaction_table(),
            b=widened_table,
            empty=without(make_transaction_table(), "fee_*").slice(0, 0),
        ),
    ).detail
    assert detail_df.select("volume", "status").dtypes == [
        ("volume", "decimal(22,6)"),
        ("status", "bigint"),
    ]
    assert (
        to_tuples(detail_df.select("volume", "fee_a_fixed_1"))
        == [(Decimal(100), 3)] * 2
    )


@pytest.mark.parametrize("shouting", ["a", "z"])
def test_column_name_matching_respects_case_sensitive_setting(
    spark, folder, settings, shouting
):
    uppercase_table = make_transaction_table().rename_columns(
        [name.upper() for name in make_transaction_table().column_names]
    )
    data_dir = folder(m=make_transaction_table(), **{shouting: uppercase_table})
    assert margin(spark, data_dir) == 14
    settings({"spark.sql.caseSensitive": "true"})
    with pytest.raises(
        SchemaError, match=rf"{shouting}\.parquet: period should be int but is missing"
    ):
        margin(spark, data_dir)


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        (
            cast_column(make_transaction_table(), "bad_debt", pa.string()),
            r"b\.parquet: measures not numeric: bad_debt",
        ),
        (
            make_transaction_table().append_column(
                "Volume", make_transaction_table()["volume"]
            ),
            r"b\.parquet: columns differ only in case",
        ),
        (
            without(make_transaction_table(), "tax_id"),
            r"b\.parquet: tax_id should be string but is missing",
        ),
        (
            cast_column(make_transaction_table(), "bad_debt", pa.float64()),
            r"bad_debt is decimal\(18,4\) in \S+ and double in \S+b\.parquet",
        ),
    ],
)
def test_schema_error_identifies_later_file_with_invalid_column(
    spark, folder, second, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        Tables(spark, folder(a=make_transaction_table(), b=second)).detail


@pytest.mark.parametrize(
    ("table", "column"),
    [(LEGACY, "costfield3"), (MIGRATED, "lake_txns"), (SEGMENTS, "segment")],
)
def test_non_detail_table_files_are_validated(spark, folder, table, column):
    data_dir = folder(a=make_transaction_table())
    add_file(data_dir, table, without(build_full_table(table, [{}]), column))
    with pytest.raises(SchemaError, match=r"part-001\.parquet"):
        (segment_pnl if table == SEGMENTS else reconcile_merchants)(spark, data_dir)


def test_catalog_table_files_are_validated(spark, folder, tmp_path):
    data_dir = folder(
        a=make_transaction_table(), b=without(make_transaction_table(), "bad_debt")
    )
    spark.sql(f"CREATE SCHEMA mixed LOCATION '{tmp_path}'")
    spark.catalog.createTable(f"mixed.{DETAIL}", f"{data_dir}/{DETAIL}.parquet")
    with pytest.raises(SchemaError, match=r"bad_debt in \S+b\.parquet"):
        require_measures(
            Tables(spark, "catalog:mixed", 202608, 202608).detail.schema, ["bad_debt"]
        )


def test_many_footers_are_read_on_executors_with_driver_fallback_for_unreadable_files(
    spark, folder, monkeypatch
):
    files = {
        f"day {day}%/rows": (
            without(make_transaction_table(), "fee_*")
            if day % 5 == 0
            else make_transaction_table()
        )
        for day in range(20)
    }
    table_dir = Path(
        folder(**files, earlier=make_transaction_table(202401)), f"{DETAIL}.parquet"
    )
    (table_dir / "junk.parquet").write_text("made up for the test, and not Parquet")
    fetched_files, original_fetch = [], footers._fetch
    monkeypatch.setattr(
        footers,
        "_fetch",
        lambda *args: fetched_files.append(Path(args[-1]).name)
        or original_fetch(*args),
    )
    layouts = footers.read_layouts(
        spark, list_data_files(spark, str(table_dir)), footers.PeriodScan(first=202608)
    )
    actual = [
        (len(layout.columns), len(layout.files), sum(layout.files.values()))
        for layout in layouts
    ]
    assert actual == [(411, 16, 16), (218, 4, 4), (0, 1, 0)] and fetched_files == [
        "junk.parquet"
    ]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (stream_segment_margins, DETAIL, "fee_a_fixed_1"),
        (stream_chargeback_alerts, DETAIL, "chargebacks"),
        (stream_profile_upsert, DETAIL, "net_split_1"),
        (stream_drop_replays, DETAIL, "retired_1"),
        (stream_reconcile, MIGRATED, "lake_txns"),
    ],
)
def test_stream_fails_to_start_when_file_is_missing_required_measure(
    spark, folder, tmp_path, job, table, column
):
    data_dir = folder(a=make_transaction_table())
    add_file(data_dir, table, without(build_full_table(table, [{}]), column))
    with pytest.raises(SchemaError, match=f"measures missing: {column} in"):
        job(spark, data_dir, options=StreamOptions(str(tmp_path)))
    assert not list(tmp_path.iterdir())


def test_invalid_late_file_fails_running_stream_and_is_processed_after_fix(
    spark, folder, tmp_path
):
    data_dir = folder(a=make_transaction_table())
    published = {}

    def publish_batch(batch_df, batch_id):
        published[batch_id] = to_tuples(batch_df)
        if batch_id == 0:
            deliver(data_dir, "late", without(make_transaction_table(), "fee_*"))

    def run_stream(options):
        source = FileStreamSource(Tables(spark, data_dir), DETAIL, options)
        run_streaming_query(
            [source],
            source.rows.select("fee_a_fixed_1"),
            "append",
            publish_batch,
            str(tmp_path),
            options,
        )

    with pytest.raises(Exception, match=r"measures missing: .* in \S+late\.parquet"):
        run_stream(StreamOptions(every="100 milliseconds"))
    assert published == {0: [(3,)]}
    deliver(data_dir, "late", make_transaction_table())
    run_stream(StreamOptions())
    assert published == {0: [(3,)], 1: [(3,)]}
