"""Physical plans minimize the data scanned and keep the work evenly distributed."""

import re
import shutil
from itertools import takewhile

import pyarrow.parquet as pq
import pytest

from marginbook.jobs import discover_jobs
from marginbook.settings import BROADCAST_BYTES
from marginbook.sources.layout import DETAIL, SEGMENTS
from marginbook.specifications import get_specification
from tests.agreement import assert_tables_equal, run_sql
from tests.builders import add_file, copy_chart_of_accounts, build_table

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, samples, settings, capsys):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "100000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain_job(name, data_dir=samples / "sf0.001"):
        JOBS[name](spark, str(data_dir)).explain()
        return capsys.readouterr().out

    return explain_job


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def get_scanned_columns(plan, table):
    return [
        name
        for scan in find_file_scans(plan, table)
        for name in re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    ]


def test_statement_scans_each_measure_once_without_python_udfs(plan_of):
    plan = plan_of("segment_pnl")
    scanned_columns = get_scanned_columns(plan, DETAIL)
    assert scanned_columns.count("fee_a_band_1") == scanned_columns.count("volume") == 1
    assert "retired_1" not in scanned_columns
    assert all(
        "EqualTo(period,202608)" in scan for scan in find_file_scans(plan, DETAIL)
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_section_prunes_unused_measure_columns(plan_of):
    scanned_columns = get_scanned_columns(plan_of("consolidated_kpis"), DETAIL)
    keys = ["period", "source", "merchant_code", "tax_id", "service"]
    assert sorted(scanned_columns) == sorted(
        [*keys, "volume", "txns", "gross_commission", "net_commission"]
    )


def test_drill_down_pushes_filters_to_both_scans(plan_of):
    plan = plan_of("compare_terminal_totals")
    for table, filters in {
        "terminal_legacy": ["EqualTo(period,202608)", "EqualTo(terminal,0000000001)"],
        "terminal_migrated": [
            "EqualTo(lake_period,202608)",
            "EqualTo(lake_terminal,0000000001)",
        ],
    }.items():
        assert find_file_scans(plan, table)
        assert all(
            predicate in scan
            for scan in find_file_scans(plan, table)
            for predicate in filters
        )


def test_reconciliation_uses_partial_aggregation_and_no_join(plan_of):
    plan = plan_of("reconcile_merchants")
    assert "Join" not in plan
    assert "partial_sum" in plan
    assert plan.count("Exchange") == 2


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", plan_of("top_bottom_merchants")
    )


@pytest.mark.parametrize("name", ["segment_pnl", "scheme_fee_summary"])
def test_small_dimension_is_broadcast_once_for_both_lookups(plan_of, settings, name):
    # With AQE enabled, reused exchanges only appear in the plan after execution.
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(name)
    assert len(find_file_scans(plan, SEGMENTS)) == 1 and "ReusedExchange" in plan


def test_large_dimension_uses_salted_join(plan_of, as_if_large):
    assert re.search(r"SortMergeJoin .*_salt", plan_of("segment_match_coverage"))


def get_operators_above_scan(plan):
    """Return the operators between the single detail table scan and the result, bottom-up."""
    lines = plan.splitlines()
    (scan_index,) = [
        index for index, line in enumerate(lines) if find_file_scans(line, DETAIL)
    ]
    path = [lines[scan_index]]
    for line in reversed(lines[1:scan_index]):
        if re.search(r"\w", line).start() < re.search(r"\w", path[-1]).start():
            path.append(line)
    return path[1:]


@pytest.mark.parametrize("name", ["segment_pnl", "scheme_fee_summary"])
def test_large_dimension_join_shuffles_compact_rows_once(plan_of, as_if_large, name):
    pre_agg_ops = list(
        takewhile(
            lambda op: "partial_sum" not in op, get_operators_above_scan(plan_of(name))
        )
    )
    (shuffle_index,) = [
        index for index, op in enumerate(pre_agg_ops) if "Exchange" in op
    ]
    assert (
        "_salt" in pre_agg_ops[shuffle_index]
        and "_ids" in pre_agg_ops[shuffle_index - 1]
    )
    assert not any("Generate" in op for op in pre_agg_ops[:shuffle_index])


def test_encoded_parties_of_large_dimension_are_broadcast(
    spark, rough, tmp_path, plan_of, settings
):
    shutil.copytree(rough, tmp_path, dirs_exist_ok=True)
    inactive_merchants = [
        {"merchant_code": str(10**12 + i), "segment": "never trades"}
        for i in range(20_000)
    ]
    add_file(tmp_path, SEGMENTS, build_table(SEGMENTS, inactive_merchants))
    settings({BROADCAST_BYTES: "500000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of("scheme_fee_summary", tmp_path)
    pre_agg_ops = takewhile(
        lambda op: "partial_sum" not in op, get_operators_above_scan(plan)
    )
    assert (
        not find_file_scans(plan, SEGMENTS)
        and "_code#" in plan
        and not any("Exchange" in op for op in pre_agg_ops)
    )
    for name in ("pnl_split_by_lookup", "group_loss_makers"):
        assert_tables_equal(
            JOBS[name](spark, str(tmp_path)),
            run_sql(tmp_path, get_specification(JOBS[name])),
        )


def test_detail_partitioned_by_period_uses_partition_pruning(
    spark, samples, tmp_path, plan_of
):
    sample_dir = samples / "sf0.001"
    pq.write_to_dataset(
        pq.read_table(sample_dir / f"{DETAIL}.parquet"),
        tmp_path / f"{DETAIL}.parquet",
        ["period"],
    )
    add_file(tmp_path, SEGMENTS, pq.read_table(sample_dir / f"{SEGMENTS}.parquet"))
    copy_chart_of_accounts(sample_dir, tmp_path)
    (scan,) = find_file_scans(plan_of("business_kpis", tmp_path), DETAIL)
    assert re.search(r"PartitionFilters: \[[^\]]*period#\d+ = 202608", scan)
    assert_tables_equal(
        JOBS["business_kpis"](spark, str(tmp_path)),
        JOBS["business_kpis"](spark, str(sample_dir)),
    )
