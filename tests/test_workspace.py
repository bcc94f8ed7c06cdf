"""Tests for the shared workspace directory and the cleanup of staged tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from marginbook.cli import main
from marginbook.plans.close import month_end_close
from marginbook.sources import workspace
from marginbook.sources.workspace import (
    releasing_stages,
    run_staged_steps,
    shared_folder,
    staged,
)
from marginbook.streaming.dashboards import stream_segment_margins
from marginbook.streaming.feeds import StreamOptions
from tests.agreement import to_tuples


@pytest.fixture
def stages(tmp_path_factory, monkeypatch):
    """Record the directory of each table staged during the test, in creation order."""
    shared_dir = tmp_path_factory.mktemp("shared")
    stage_dirs = []
    original_output_folder = workspace.output_folder

    def record_output_folder(*args):
        stage_dirs.append(Path(folder := original_output_folder(*args)))
        return folder

    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    monkeypatch.setattr(workspace, "output_folder", record_output_folder)
    return stage_dirs


def get_remaining_stage_dirs(stage_dirs):
    assert stage_dirs
    return [folder for folder in stage_dirs if folder.exists()]


def test_local_session_reuses_checkpoint_dir_when_shared_folder_is_unset(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.marginbook.neverSet")
    assert (
        shared_folder(spark)
        == shared_folder(spark)
        == spark.sparkContext.getCheckpointDir()
    )
    assert staged(spark.range(3)).count() == 3


def test_run_staged_steps_deletes_only_its_own_staged_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    input_df = staged(spark.range(3))
    result_df = run_staged_steps(
        input_df, [lambda df: staged(df.where("id > 0")), lambda df: df.where("id < 2")]
    )
    assert (
        to_tuples(result_df) == [(1,)]
        and input_df.count() == 3
        and len(list(tmp_path.iterdir())) == 2
    )


def test_run_staged_steps_cleans_up_on_failure(spark, stages):
    with pytest.raises(Exception, match="the second step fails"):
        run_staged_steps(
            spark.range(3),
            [
                staged,
                lambda df: df.where("raise_error('the second step fails') IS NULL"),
            ],
        )
    assert len(stages) == 3 and not get_remaining_stage_dirs(stages)


def test_releasing_stages_cleans_up_only_current_thread(spark, stages):
    with releasing_stages(spark), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(staged, spark.range(2)).result()
        assert run_staged_steps(spark.range(3), [staged]).count() == 3
    assert (
        get_remaining_stage_dirs(stages) == stages[:1] and other_thread_df.count() == 2
    )


def test_cli_saves_result_and_cleans_up_staged_tables(
    spark, tables, as_if_large, stages, tmp_path, monkeypatch
):
    monkeypatch.setattr("marginbook.cli.build_session", lambda master: spark)
    main(
        [
            "consolidated_kpis",
            tables(detail=[{"volume": 5}]),
            "--save",
            str(tmp_path / "kpis"),
        ]
    )
    assert spark.read.parquet(
        str(tmp_path / "kpis")
    ).first().volume_consolidated == 5 and not get_remaining_stage_dirs(stages)


def test_stream_cleans_up_staged_tables(spark, tables, as_if_large, stages, tmp_path):
    data_dir = tables(detail=[{"net_commission": 10}])
    margins_df = stream_segment_margins(
        spark, data_dir, options=StreamOptions(str(tmp_path))
    )
    assert (
        not get_remaining_stage_dirs(stages) and margins_df.first().direct_margin == 10
    )


def test_month_end_close_cleans_up_staged_tables(
    spark, samples, as_if_large, stages, tmp_path
):
    totals_df = month_end_close(
        spark, str(samples / "sf0.001"), output_dir=str(tmp_path)
    )
    assert not get_remaining_stage_dirs(stages) and totals_df.count() == 5
