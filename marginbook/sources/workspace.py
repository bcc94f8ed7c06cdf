"""The shared working directory for checkpoints, staging tables and outputs that have no explicit path."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marginbook.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths of the staging tables this thread has created in its innermost `releasing_stages` block.
_STAGED_TABLES: ContextVar[list[str]] = ContextVar("staged")


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only local sessions fall back to a temporary one if unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        # The config itself cannot be changed in a running session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marginbook-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if set, otherwise a unique path for this job run under the shared directory."""
    return (
        str(chosen).rstrip("/")
        if chosen
        else f"{shared_folder(spark)}/{job}-{uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so that it survives executor loss."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but materialize as Parquet, which is far smaller and gives the planner its actual size.

    Iterative jobs need this: a checkpoint inherits its size estimate, which every join inflates until planning stalls.
    """
    staging_dir = output_folder(rows.sparkSession, None, "stage")
    _STAGED_TABLES.get([]).append(staging_dir)
    rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[list[str]]:
    """Yield the paths of the staging tables this thread creates in the block, and delete them on exit, even on error.

    Any result derived from these tables must be written or collected before the block exits.
    """
    token = _STAGED_TABLES.set(staging_dirs := [])
    try:
        yield staging_dirs
    finally:
        _STAGED_TABLES.reset(token)
        for staging_dir in staging_dirs:
            Folder(spark, staging_dir).remove("")


def run_staged_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and keeping only the final one in storage.

    Once a step's result is written, its intermediate staging tables and the previous result are deleted. If a step
    fails, all staging tables created by these steps are cleaned up.
    """
    result_dirs: list[str] = []
    for step in steps:
        with releasing_stages(rows.sparkSession) as staging_dirs:
            staging_dirs.extend(result_dirs)
            rows = staged(step(rows))
            result_dirs = [staging_dirs.pop()]
    _STAGED_TABLES.get([]).extend(result_dirs)
    return rows
