"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marginbook.settings import ABSENT_MEASURES
from marginbook.sources.constants import create_constant_table
from marginbook.sources.layout import DETAIL, LEGACY, MIGRATED
from marginbook.sources.schema import SchemaError
from marginbook.streaming.alerts import stream_chargeback_alerts
from marginbook.streaming.dashboards import stream_load_monitor, stream_segment_margins
from marginbook.streaming.feeds import StreamOptions
from marginbook.streaming.landing import stream_drop_replays
from marginbook.streaming.layers import LayeredTable, latest
from marginbook.streaming.totals import stream_profile_upsert, stream_reconcile
from tests.agreement import to_tuples
from tests.builders import add_file, build_table
from tests.stops import stopped_before_commit


class StreamHarness:
    """Runs a streaming job repeatedly against the same input and output directories."""

    def __init__(self, spark, job, data_dir: str, output_dir: Path):
        self.spark = spark
        self.job = job
        self.data_dir = data_dir
        self.output = output_dir

    def deliver(self, *rows: dict, table: str = DETAIL) -> None:
        add_file(self.data_dir, table, build_table(table, rows))

    def run(self, *columns: str, **options: int) -> set[tuple]:
        stream_options = StreamOptions(str(self.output), files_per_batch=1, **options)
        result_df = self.job(self.spark, self.data_dir, options=stream_options)
        rows = to_tuples(result_df.select(*columns or result_df.columns))
        assert len(rows) == len(set(rows))
        return set(rows)

    def forget_last_batch(self) -> None:
        """Simulate a crash after the last batch was published but before Spark committed it to the checkpoint."""
        commits_dir = self.output / "checkpoint" / "commits"
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tables, tmp_path):
    return lambda job, **rows: StreamHarness(spark, job, tables(**rows), tmp_path)


def test_margins_include_late_rows_exactly_once(feed):
    segments = [{"merchant_code": "1", "segment": "A"}] * 2
    stream = feed(
        stream_segment_margins, detail=[{"net_commission": 5}], segments=segments
    )
    columns = ("period", "segment", "detail_rows", "direct_margin")
    assert stream.run(*columns) == {(202608, "A", 1, 5)}
    stream.forget_last_batch()
    stream.deliver({"bad_debt": 2}, {"period": 202401, "merchant_code": None})
    assert stream.run(*columns) == {(202608, "A", 2, 3), (202401, None, 1, 0)}


def test_margins_stream_fails_to_start_on_missing_measure(feed, settings):
    stream = feed(stream_segment_margins, detail=[{"net_commission": 5}])
    settings({ABSENT_MEASURES: ""})
    with pytest.raises(SchemaError, match="measures missing: bad_debt, "):
        stream.run()


def test_load_monitor_counts_out_of_order_rows(feed):
    recent_ts = datetime(2026, 9, 2, tzinfo=UTC)
    old_ts = datetime(2024, 1, 31, 23, tzinfo=UTC)
    stream = feed(
        stream_load_monitor,
        detail=[{"loaded_at": recent_ts, "volume": 1}, {"loaded_at": None}],
    )
    stream.run()
    stream.forget_last_batch()
    stream.deliver(
        {"loaded_at": old_ts, "period": 202312},
        {"loaded_at": old_ts, "period": 202311, "merchant_code": "?"},
    )
    assert stream.run() == {
        (date(2026, 9, 2), "CORE", 1, 0, 0, 202608, 1),
        (date(2024, 1, 31), "CORE", 2, 1, 1, 202311, 0),
    }


def test_upserts_apply_exactly_once_without_rewriting_other_partitions(feed):
    initial_rows = [
        {"period": period, "net_commission": 2} for period in (202606, 202607, 202608)
    ]
    stream = feed(stream_profile_upsert, detail=initial_rows)
    stream.run()
    june_files = set((stream.output / "profile" / "month=202606").rglob("part-*"))
    stream.forget_last_batch()
    stream.deliver({"period": 202607, "net_commission": -2}, {"net_commission": 3})
    with stopped_before_commit("profile"):
        stream.run()
    assert stream.run("period", "amount") == {(202606, 2), (202608, 5)}
    assert (
        set((stream.output / "profile" / "month=202606").rglob("part-*")) == june_files
    )


@pytest.mark.parametrize(
    ("job", "table"), [(stream_profile_upsert, DETAIL), (stream_reconcile, LEGACY)]
)
def test_batch_writes_are_idempotent_and_proportional_to_batch_size(feed, job, table):
    def generate_merchant_rows(count):
        return (
            {"merchant_code": str(code), "net_commission": 1} for code in range(count)
        )

    def count_rows_per_file():
        return {
            file: pq.read_metadata(file).num_rows
            for file in stream.output.glob("*/month=*/*/*/part-*")
        }

    stream = feed(job)
    stream.deliver(*generate_merchant_rows(5000), table=table)
    stream.run()
    before = count_rows_per_file()
    stream.deliver(*generate_merchant_rows(100), table=table)
    stream.run(buckets=9)
    stream.forget_last_batch()
    assert sorted(row[-1] for row in stream.run()) == [1] * 4900 + [2] * 100
    after = count_rows_per_file()
    assert set(before) < set(after) and 50 * sum(after.values()) == 51 * sum(
        before.values()
    )


@pytest.mark.parametrize("combine", [F.sum, latest])
def test_layered_table_compacts_layers_and_matches_in_place_upserts(
    spark, tmp_path, combine
):
    keys, expected, rng = ["period", "merchant"], {}, random.Random(0)
    for batch_id, batch_size in enumerate([200, 30, 3, 3, 3, 1, 8, 150]):
        rows = [
            (None, merchant or None, rng.randint(-1, 1))
            for merchant in rng.sample(range(200), batch_size)
        ]
        table = LayeredTable(
            spark,
            str(tmp_path),
            keys,
            combine,
            col("amount") == 0,
            StreamOptions(buckets=1),
        )
        table.upsert(
            create_constant_table(
                spark, rows, "period int, merchant bigint, amount bigint"
            ),
            batch_id,
        )
        expected |= {
            key: amount + (expected.get(key, 0) if combine is F.sum else 0)
            for _, key, amount in rows
        }
        assert set(to_tuples(table.read())) == {
            (None, key, amount) for key, amount in expected.items() if amount
        }
        assert len(list(tmp_path.glob("month=0/bucket=0/*"))) <= 3
    assert spark.read.parquet(str(tmp_path)).count() == sum(
        map(bool, expected.values())
    )


def test_stream_expires_only_its_own_superseded_files(spark, feed):
    stream = feed(stream_profile_upsert, detail=[{"net_commission": 1}])
    stream.run()
    for _ in range(4):
        stream.deliver({"net_commission": 1})
    assert stream.run("amount", keep_replaced=1) == {(5,)}
    retained_files = [
        str(file) for file in (stream.output / "profile" / "_runs").rglob("part-*")
    ]
    assert sorted(to_tuples(spark.read.parquet(*retained_files).select("amount"))) == [
        (1,),
        (4,),
    ]


def test_streams_handle_many_distinct_invalid_periods(feed):
    invalid_rows = [{"period": period, "volume": 1} for period in range(10_001)]
    assert len(feed(stream_reconcile, legacy=invalid_rows).run()) == len(invalid_rows)
    stream = feed(stream_drop_replays, detail=invalid_rows)
    stream.output /= "landing"
    stream.deliver(*invalid_rows)
    assert stream.run() == {
        (period, "CORE", 2, 1, 1, 1, 0) for period in range(len(invalid_rows))
    }


def test_reconciliation_breaks_open_and_close_on_updates_from_either_source(feed):
    stream = feed(
        stream_reconcile, legacy=[{"volume": 5}, {"merchant_code": "2", "t_interch": 7}]
    )
    columns = ("merchant", "status", "open_breaks", "absolute_difference")
    assert stream.run(*columns) == {(1, "LEFT_ONLY", 1, 5), (2, "LEFT_ONLY", 1, 7)}
    stream.deliver(
        {"lake_volume": 6}, {"lake_merchant_code": "2", "lake_txns": 1}, table=MIGRATED
    )
    stream.deliver({"volume": 1}, table=LEGACY)
    with stopped_before_commit("open_breaks"):
        stream.run()
    assert stream.run(*columns) == {(2, "DIFFERENT", 2, 8)}


def test_late_rows_raise_update_and_clear_alerts(spark, feed):
    monthly_rows = [
        {"period": period, "volume": 100, "chargebacks": 2}
        for period in (202511, 202512, 202601)
    ]
    stream = feed(
        stream_chargeback_alerts,
        detail=[*monthly_rows, {"volume": 100, "chargebacks": 1}],
    )
    assert stream.run("period", "months_running") == {
        (202511, 1),
        (202512, 2),
        (202601, 3),
    }
    stream.forget_last_batch()
    stream.deliver({"period": 202512, "volume": 100}, {"chargebacks": 1})
    with stopped_before_commit("alerts"):
        stream.run()
    assert stream.run("period", "months_running") == {
        (202511, 1),
        (202601, 1),
        (202608, 1),
    }
    changes_df = (
        spark.read.parquet(str(stream.output / "changes"))
        .where("batch = 1")
        .select("period", "change")
    )
    assert sorted(to_tuples(changes_df)) == [
        (202512, "LIFTED"),
        (202601, "CHANGED"),
        (202608, "RAISED"),
    ]


def test_deduplicates_across_batches_and_restarts(spark, feed):
    row = {"volume": 1, "commission_own": 0.0}
    null_period_row = {"period": None, "commission_own": float("nan")}
    stream = feed(stream_drop_replays, detail=[row, row, null_period_row])
    stream.run()
    stream.forget_last_batch()
    duplicates = [
        row | {"loaded_at": datetime(2030, 1, 1, tzinfo=UTC)},
        row | {"commission_own": -0.0},
        null_period_row,
    ]
    stream.deliver(*duplicates, row | {"txns": 0}, row | {"merchant_code": "01"})
    with stopped_before_commit("landed"):
        stream.run()
    assert stream.run() == {
        (202608, "CORE", 6, 3, 3, 3, 0),
        (None, "CORE", 2, 1, 1, 0, 0),
    }
    landed_df = spark.read.parquet(str(stream.output / "landed"))
    assert (landed_df.count(), len(landed_df.drop("batch").columns)) == (4, 411)


def test_stream_starts_with_empty_input_directory(spark, tmp_path, settings):
    settings({ABSENT_MEASURES: "*"})
    (tmp_path / f"{DETAIL}.parquet").mkdir()
    stream = StreamHarness(
        spark, stream_profile_upsert, str(tmp_path), tmp_path / "output"
    )
    assert stream.run() == set()
    stream.deliver({"net_commission": 1})
    assert stream.run() == {(202608, 1, "net_commission", 1)}


def test_stream_fails_to_resume_without_checkpoint(feed, tmp_path_factory):
    stream = feed(stream_profile_upsert, detail=[{"net_commission": 1}])
    stream.run()
    restored_dir = tmp_path_factory.mktemp("restored")
    shutil.copytree(stream.output / "profile", restored_dir / "profile")
    stream.output = restored_dir
    with pytest.raises(FileExistsError, match="no checkpoint"):
        stream.run()
