from decimal import Decimal
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from marginbook.sources.constants import create_constant_table
from marginbook.sources.files import Folder
from marginbook.sources.publishing import PublishedTable, export_result
from marginbook.sources.workspace import SHARED_FOLDER_SETTING, shared_folder
from tests.agreement import assert_tables_equal, to_tuples


def rows(spark, *records):
    return create_constant_table(spark, records, "period int, note string").coalesce(1)


def test_replace_partitions_overwrites_only_given_periods(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.replace_all(rows(spark, (1, "old"), (2, "old"), (3, "old"), (None, "old")))
    table.replace_partitions(
        rows(spark, (1, "new"), (4, "new")), covering=[1, 2], progress={"step": 2}
    )
    expected = {(1, "new"), (3, "old"), (4, "new"), (None, "old")}
    assert set(to_tuples(table.read())) == expected
    assert (
        set(to_tuples(spark.read.parquet(str(tmp_path)).select("period", "note")))
        == expected
    )
    assert table.progress() == {"step": 2}


def test_replace_all_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("kept")
    table = PublishedTable(spark, str(tmp_path))
    table.replace_all(rows(spark, (1, "old")))
    table.replace_all(rows(spark))
    assert table.read().columns == ["period", "note"]
    assert table.read().isEmpty()
    assert (tmp_path / "_notes.txt").read_text() == "kept"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.replace_all(rows(spark, (1, "old")), progress={"step": 1})
    failing_df = rows(spark, (1, "new"), (2, "new")).where(
        assert_true(col("period") < 2).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace_all(failing_df, progress={"step": 2})
    reopened = PublishedTable(spark, str(tmp_path))
    assert (to_tuples(reopened.read()), reopened.progress()) == (
        [(1, "old")],
        {"step": 1},
    )


@pytest.mark.parametrize("moves_before_stop", range(7))
def test_replace_all_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    table = PublishedTable(spark, str(tmp_path))
    table.replace_all(rows(spark, (1, "old"), (2, "old")), progress={"version": "old"})
    original_move, move_counter = Folder.move, count()

    def move_or_interrupt(*args):
        if next(move_counter) == moves_before_stop:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_interrupt)
        table.replace_all(
            rows(spark, (1, "new"), (3, "new")), progress={"version": "new"}
        )

    reopened = PublishedTable(spark, str(tmp_path))
    expected_by_version = {
        "old": {(1, "old"), (2, "old")},
        "new": {(1, "new"), (3, "new")},
    }
    assert (
        set(to_tuples(reopened.read()))
        == expected_by_version[reopened.progress()["version"]]
    )


def test_csv_round_trip_preserves_nulls_decimals_and_special_characters(
    spark, tmp_path
):
    records = [
        (1, None, "", Decimal("0.00000001")),
        (1, -7, ' a,"b"\n\\ ', Decimal("-123456789012345678901234.12345678")),
        (None, 0, None, None),
    ]
    input_df = create_constant_table(
        spark,
        records,
        "period int, merchant bigint, measure string, amount decimal(38,8)",
    )
    assert_tables_equal(
        export_result(input_df, str(tmp_path), file_format="csv"), input_df
    )


def test_cluster_requires_shared_folder_setting():
    def make_fake_session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=SimpleNamespace(get=conf.get), sparkContext=context)

    assert (
        shared_folder(
            make_fake_session("yarn", **{SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_session("yarn"))
