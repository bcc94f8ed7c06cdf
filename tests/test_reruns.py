"""Jobs that write output are idempotent and can resume after an interruption."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginbook.operators.statement import StatementOptions
from marginbook.plans.close import month_end_close
from marginbook.plans.migration.repair import repair_migrated_merge
from marginbook.plans.pnl.refresh import pnl_incremental_refresh
from marginbook.plans.pnl.statements import pnl_history
from marginbook.plans.profiling.export import profile_history_export
from marginbook.plans.quality.detail import detail_quarantine, enriched_detail
from marginbook.settings import ABSENT_MEASURES
from marginbook.sources.layout import CATALOG, DETAIL
from marginbook.sources.schema import SchemaError
from marginbook.sources.tables import Tables
from tests.agreement import assert_tables_equal, to_tuples
from tests.builders import add_file, build_table
from tests.stops import stopped_before_commit


def list_data_files(partition_dir: Path) -> set[Path]:
    """Return a partition's data files. Spark generates new file names on every write, so they reveal rewrites."""
    files = set(partition_dir.glob("part-*"))
    assert files
    return files


def test_history_rerun_overwrites_only_requested_periods(spark, tables, tmp_path):
    initial_dir = tables(
        detail=[
            {"period": period, "net_commission": 1}
            for period in (202606, 202607, 202608)
        ]
    )
    pnl_history(spark, initial_dir, output_dir=str(tmp_path))
    june_files = list_data_files(tmp_path / "period=202606")

    corrected_dir = tables(detail=[{"period": 202608, "net_commission": 2}])
    pnl_history(spark, corrected_dir, StatementOptions(202607, 202608), str(tmp_path))
    output_df = (
        spark.read.parquet(str(tmp_path))
        .where("line_code = '1.1'")
        .select("period", "amount")
    )
    assert sorted(to_tuples(output_df)) == [(202606, 1), (202608, 2)]
    assert list_data_files(tmp_path / "period=202606") == june_files


def test_close_resumes_from_interrupted_job(spark, tables, tmp_path):
    data_dir = tables(
        detail=[
            {"net_commission": 10, "fee_push_1": 3, "product": "VT", "subproduct": "1"}
        ],
        legacy=[{"volume": 5}],
        migrated=[{"lake_volume": 5}],
    )
    with stopped_before_commit("profile_all_measures"):
        month_end_close(spark, data_dir, output_dir=str(tmp_path))
    assert not (tmp_path / "profile_all_measures" / "period=202608").exists()
    committed_files = {
        job: list_data_files(tmp_path / job / "period=202608")
        for job in ("segment_pnl", "orphan_products")
    }

    assert set(
        to_tuples(month_end_close(spark, data_dir, output_dir=str(tmp_path)))
    ) == {
        ("segment_pnl", 202608, 1, 7),
        ("scheme_fee_summary", 202608, 1, 3),
        ("profile_all_measures", 202608, 2, 13),
        ("reconcile_merchants", 202608, 0, 0),
        ("orphan_products", 202608, 1, 1),
    }
    assert {
        job: list_data_files(tmp_path / job / "period=202608")
        for job in committed_files
    } == committed_files

    add_file(data_dir, DETAIL, build_table(DETAIL, [{"net_commission": 1}]))
    redo_df = month_end_close(spark, data_dir, output_dir=str(tmp_path), redo=True)
    assert ("segment_pnl", 202608, 1, 8) in to_tuples(redo_df)


@pytest.mark.parametrize(
    ("table", "commits", "redo_again"),
    [("202608", 0, False), ("202608", 1, False), ("segment_pnl", 0, True)],
)
def test_interrupted_redo_resumes_with_control_totals_matching_outputs(
    spark, tables, tmp_path, table, commits, redo_again
):
    data_dir = tables(
        detail=[{"net_commission": 10}],
        legacy=[{"volume": 5}],
        migrated=[{"lake_volume": 5}],
    )
    month_end_close(spark, data_dir, output_dir=str(tmp_path))
    add_file(data_dir, DETAIL, build_table(DETAIL, [{"net_commission": 1}]))
    with stopped_before_commit(table, after=commits):
        month_end_close(spark, data_dir, output_dir=str(tmp_path), redo=True)
    profile_files = list_data_files(tmp_path / "profile_all_measures" / "period=202608")

    control_df = month_end_close(
        spark, data_dir, output_dir=str(tmp_path), redo=redo_again
    )
    expected = 10 if (table, commits) == ("202608", 0) else 11
    assert ("segment_pnl", 202608, 1, expected) in to_tuples(
        control_df
    ) and control_df.count() == 5
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "segment_pnl")).select("direct_margin")
    ) == [(expected,)]
    if redo_again:
        assert (
            list_data_files(tmp_path / "profile_all_measures" / "period=202608")
            == profile_files
        )


def test_close_fails_on_missing_measure_before_writing(
    spark, tables, tmp_path, settings
):
    data_dir = tables(
        detail=[{}], legacy=[{"volume": 5}], migrated=[{"lake_volume": 5}]
    )
    settings({ABSENT_MEASURES: "[!f]*"})
    with pytest.raises(SchemaError, match="measures missing: fee_a_band_1, "):
        month_end_close(spark, data_dir, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_close_validates_all_input_schemas_before_writing(spark, tables, tmp_path):
    data_dir = tables(
        detail=[{}], legacy=[{"volume": 5}], migrated=[{"lake_volume": 5}]
    )
    pq.write_table(
        pa.table({"product": [1]}), f"{data_dir}/{CATALOG}.parquet/part-000.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="product should be string but is bigint; subproduct .* missing",
    ):
        month_end_close(spark, data_dir, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_resumed_export_writes_only_uncommitted_periods(spark, tables, tmp_path):
    detail = [
        {"period": 202606, "volume": -1},
        {"period": 202607, "volume": 0},
        {"merchant_code": "", "volume": 3},
    ]
    data_dir = tables(detail=detail)
    with stopped_before_commit("parquet", after=1):
        profile_history_export(spark, data_dir, str(tmp_path), periods_per_step=2)
    june_files = list_data_files(tmp_path / "parquet" / "period=202606")
    assert not (tmp_path / "parquet" / "period=202608").exists()

    assert set(to_tuples(profile_history_export(spark, data_dir, str(tmp_path)))) == {
        (file_format, *period_stats)
        for file_format in ("parquet", "csv")
        for period_stats in [(202606, 1, 0, 1, 1, 1), (202608, 1, 1, 0, 1, 3)]
    }
    assert list_data_files(tmp_path / "parquet" / "period=202606") == june_files


def test_export_handles_many_periods_and_adds_new_ones_incrementally(
    spark, tables, tmp_path
):
    data_dir = tables(
        detail=[
            {"period": period, "volume": int(period % 1000 == 0)}
            for period in range(10_001)
        ]
    )
    assert profile_history_export(spark, data_dir, str(tmp_path)).count() == 2 * 11
    exported_files = list_data_files(tmp_path / "csv" / "period=1000")
    add_file(data_dir, DETAIL, build_table(DETAIL, [{"volume": 1}]))
    assert profile_history_export(spark, data_dir, str(tmp_path)).count() == 2 * 12
    assert list_data_files(tmp_path / "csv" / "period=1000") == exported_files


def test_incremental_refresh_rebuilds_only_periods_with_new_rows(
    spark, tables, tmp_path
):
    def make_row(period, load_month):
        loaded_at = load_month and datetime(2026, load_month, 3, tzinfo=UTC)
        return {"period": period, "net_commission": 1, "loaded_at": loaded_at}

    def refresh():
        output_df = pnl_incremental_refresh(spark, data_dir, output_dir=str(tmp_path))
        return sorted(
            to_tuples(output_df.select("period", "direct_margin", "refreshed"))
        )

    data_dir = tables(
        detail=[
            make_row(202605, 6),
            make_row(202606, 7),
            make_row(202607, 8),
            make_row(202608, 9),
        ]
    )
    assert refresh() == [
        (202605, 1, False),
        (202606, 1, False),
        (202607, 1, False),
        (202608, 1, True),
    ]
    unchanged_files = list_data_files(tmp_path / "period=202605") | list_data_files(
        tmp_path / "period=202608"
    )

    add_file(
        data_dir,
        DETAIL,
        build_table(DETAIL, [make_row(202607, 10), make_row(202606, None)]),
    )
    with stopped_before_commit(tmp_path.name):
        refresh()
    for _ in range(2):
        assert refresh() == [
            (202605, 1, False),
            (202606, 2, True),
            (202607, 2, True),
            (202608, 1, True),
        ]
    assert (
        list_data_files(tmp_path / "period=202605")
        | list_data_files(tmp_path / "period=202608")
        == unchanged_files
    )


def test_merge_is_idempotent(spark, tables, tmp_path):
    data_dir = tables(
        legacy=[{"terminal": name, "volume": 5} for name in ("lost", "close", "wrong")],
        migrated=[
            {"lake_terminal": "close", "lake_volume": "5.01"},
            {"lake_terminal": "wrong", "lake_volume": None},
            {"lake_terminal": "extra", "lake_volume": 1},
            {"lake_terminal": "earlier", "lake_volume": 1, "lake_period": "202607"},
        ],
    )

    def run_merge():
        report_df = repair_migrated_merge(spark, data_dir, output_dir=str(tmp_path))
        return dict(to_tuples(report_df.select("terminal", "action")))

    with stopped_before_commit(tmp_path.name, after=1):
        run_merge()
    july_files = list_data_files(tmp_path / "period=202607")
    assert run_merge() == {
        "lost": "INSERTED",
        "close": "KEPT",
        "wrong": "UPDATED",
        "extra": "DELETED",
        "earlier": "KEPT",
    }
    august_files = list_data_files(tmp_path / "period=202608")
    assert run_merge() == dict.fromkeys(["lost", "close", "wrong", "earlier"], "KEPT")
    assert (
        list_data_files(tmp_path / "period=202607"),
        list_data_files(tmp_path / "period=202608"),
    ) == (july_files, august_files)


def test_quarantine_preserves_all_rows_and_rerun_overwrites_both_outputs(
    spark, tables, tmp_path
):
    detail_quarantine(
        spark, tables(detail=[{"period": 202501}, {"source": "?"}]), str(tmp_path)
    )
    valid_rows = [{"commission_own": 0.1234567}, {"merchant_code": " 01"}]
    invalid_rows = [{"period": 202613}, {"tax_id": ""}]
    data_dir = tables(detail=valid_rows + invalid_rows)
    with stopped_before_commit(tmp_path.name):
        detail_quarantine(spark, data_dir, str(tmp_path))
    assert sorted(
        to_tuples(spark.read.parquet(str(tmp_path)).select("period", "outcome"))
    ) == [
        (202501, "OK"),
        (202608, "BAD_SOURCE"),
    ]
    detail_quarantine(spark, data_dir, str(tmp_path))
    assert len(list((tmp_path / "_runs").iterdir())) == 3
    detail_df = Tables(spark, data_dir).detail
    output_df = spark.read.parquet(str(tmp_path))
    assert sorted(to_tuples(output_df.select("outcome"))) == [
        ("BAD_PERIOD",),
        ("BAD_TAX_ID",),
        ("OK",),
        ("OK",),
    ]
    assert_tables_equal(output_df.select(detail_df.columns), detail_df)


def test_enriched_detail_preserves_all_columns_and_rerun_adds_no_duplicates(
    spark, tables, tmp_path
):
    segment_rows = [{"merchant_code": "1", "segment": segment} for segment in "AAB"]
    data_dir = tables(
        detail=[{"commission_own": 0.1234567, "retired_1": 1}] * 2,
        segments=segment_rows,
    )
    for _ in range(2):
        enriched_detail(spark, data_dir, output_dir=str(tmp_path))
    detail_df = Tables(spark, data_dir).detail
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)).select(detail_df.columns), detail_df
    )
