"""Tests that full-history jobs keep shuffle volume, intermediate writes and memory usage low."""

import gzip
import random
from contextlib import ExitStack
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginbook.functions.periods import add_months
from marginbook.models.anomalies import measure_anomaly_scores
from marginbook.operators.bundles import estimate_task_count, apply_bundled
from marginbook.plans.migration.mapping import conform_legacy_terminals
from marginbook.plans.profiling.export import profile_history_export
from marginbook.plans.quality.detail import detail_quarantine, enriched_detail
from marginbook.settings import ROWS_PER_TASK
from marginbook.sources.layout import DETAIL, LEGACY, SEGMENTS, expand_measure_names
from marginbook.sources.publishing import (
    OPEN_FILES_SETTING,
    export_result,
    writing_unsorted,
)
from tests.agreement import assert_tables_equal
from tests.builders import add_file, build_full_table
from tests.metrics import recorded_tasks

MERCHANTS = 30
MONTHS = 12
MEASURES = expand_measure_names("volume fee_b_band:39")


@pytest.fixture
def history(tables) -> str:
    """Return a data directory where every merchant has a value for each of MEASURES in every month."""
    rng = random.Random(3)
    keys = [
        {"period": add_months(202608, -months_ago), "merchant_code": str(merchant)}
        for merchant in range(MERCHANTS)
        for months_ago in range(MONTHS)
    ]
    return tables(
        detail=[key | {name: rng.randint(1, 999) for name in MEASURES} for key in keys]
    )


def test_bundling_preserves_exact_sums_and_shuffles_few_rows_for_skewed_key(
    spark, tmp_path
):
    entries_df = spark.range(1_200_000, numPartitions=2).selectExpr(
        "nullif(IF(id % 1000 = 0, id % 7000, 0), 1000) AS merchant",
        "nullif(id % 3, 0) AS measure_id",
        "CAST(12345678901234567890.000001 - id AS decimal(38,6)) AS amount",
    )
    repartitioned_df = apply_bundled(
        entries_df,
        ["merchant"],
        lambda bundles_df: bundles_df.repartition(3, "merchant"),
    )
    actual_df, expected_df = (
        df.groupBy("merchant", "measure_id").agg(F.sum("amount"))
        for df in (repartitioned_df, entries_df)
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        sums = set(actual_df.collect())
    assert sums == set(expected_df.collect())
    assert sum(task.rows_shuffled for task in tasks) == 7 * 4


def test_bundled_sum_raises_on_overflow(spark):
    entries_df = spark.createDataFrame(
        [(1, 1, Decimal("9" * 38))] * 4, "merchant int, name int, amount decimal(38,0)"
    )
    with pytest.raises(Exception, match="does not fit in precision"):
        apply_bundled(
            entries_df.coalesce(1), ["merchant"], lambda bundles_df: bundles_df
        ).collect()


def test_task_count_scales_with_row_count(spark, settings):
    settings({ROWS_PER_TASK: "10"})
    assert estimate_task_count(spark.range(50_001)) == 5001
    assert estimate_task_count(spark.range(0)) == spark.sparkContext.defaultParallelism


def test_anomaly_scores_do_not_shuffle_or_write_a_row_per_measure(
    spark, history, tmp_path
):
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert (
            len(measure_anomaly_scores(spark, history).collect()) == MERCHANTS * MONTHS
        )
    assert sum(task.rows_shuffled for task in tasks) < 6 * MERCHANTS * MONTHS
    assert sum(task.rows_written for task in tasks) == MERCHANTS


def test_anomaly_scores_are_independent_of_task_size(spark, rough, settings):
    columns = ["period", "merchant", "place", "score"]
    baseline_df = measure_anomaly_scores(spark, rough).select(*columns)
    settings({ROWS_PER_TASK: "50"})
    assert_tables_equal(
        measure_anomaly_scores(spark, rough).select(*columns), baseline_df
    )


def test_export_does_not_shuffle_or_sort_a_row_per_measure(spark, history, tmp_path):
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        profile_history_export(spark, history, str(tmp_path / "export"))
    assert sum(task.rows_written for task in tasks) == 3 * MERCHANTS * MONTHS * len(
        MEASURES
    )
    assert sum(task.rows_shuffled for task in tasks) < 3 * MERCHANTS * MONTHS
    assert not any(task.peak_bytes for task in tasks if task.rows_written)


@pytest.mark.parametrize(
    ("options", "pattern", "opened"),
    [({}, "*.csv.gz", gzip.open), ({"csv_compression": "none"}, "*.csv", open)],
)
def test_csv_export_is_compressed_unless_disabled(
    spark, tables, tmp_path, options, pattern, opened
):
    profile_history_export(
        spark,
        tables(detail=[{"merchant_code": "", "volume": 1.5}]),
        str(tmp_path),
        **options,
    )
    (csv_path,) = (tmp_path / "csv" / "period=202608").glob(pattern)
    with opened(csv_path, "rt") as csv_file:
        assert csv_file.read().splitlines() == [
            "merchant,measure,amount",
            r"\N,volume,1.50000000",
        ]


def test_open_files_setting_is_restored_after_last_overlapping_write(spark, settings):
    with ExitStack() as stack:
        with writing_unsorted(spark):
            stack.enter_context(writing_unsorted(spark))
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 0
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None

    settings({OPEN_FILES_SETTING: "3"})
    with writing_unsorted(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "3"
    assert spark.conf.get(OPEN_FILES_SETTING) == "3"


@pytest.mark.parametrize(
    "job", [conform_legacy_terminals, enriched_detail, detail_quarantine]
)
def test_wide_rows_are_written_without_sort_buffering(spark, tmp_path, job):
    rows = [{"period": add_months(202608, -(i % 4)), "volume": i} for i in range(200)]
    for table_name, table_rows in {LEGACY: rows, DETAIL: rows, SEGMENTS: []}.items():
        add_file(tmp_path, table_name, build_full_table(table_name, table_rows))
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        job(spark, str(tmp_path), output_dir=str(tmp_path / "table"))
    assert sum(task.rows_written for task in tasks) == len(rows)
    assert not any(task.peak_bytes for task in tasks if task.rows_written)


def test_writes_one_file_per_period_when_periods_exceed_open_file_limit(
    spark, tmp_path
):
    df = spark.range(400, numPartitions=1).selectExpr(
        "id", "CAST(id % 40 AS int) AS period"
    )
    assert_tables_equal(export_result(df, str(tmp_path)), df)
    assert len(list(tmp_path.glob("period=*/*.parquet"))) == 40
