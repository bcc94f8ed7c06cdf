"""Idempotent, crash-safe publishing of results as plain partitioned directories.

Spark's built-in overwrite deletes a partition before its replacement is in place, keeps partitions that should have
become empty, and cannot commit job progress together with the data. New partitions are therefore written to a staging
directory, committed with a small manifest file, and then renamed into place. Opening the table completes any committed
swap that was interrupted. Replaced data stays under ``_runs``, which readers ignore and which can be expired by age.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import dirname, join
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from marginbook.functions.literals import quoted
from marginbook.sources.files import Folder

log = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "nullValue": "\\N",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_PENDING_FILE = "_pending.json"
_CURRENT_FILE = "_current.json"

# A single partition value, or the values of the leading partition columns.
Partition = int | Sequence[int | None]

# Spark's directory name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

# Per-session reference count of the active `writing_unsorted` blocks that share the config override.
_UNSORTED_WRITES: Counter = Counter()
_UNSORTED_WRITES_LOCK = Lock()


class PublishedTable:
    """A table partitioned into directories by one or more columns. Supports a single writer at a time.

    With ``keep_replaced``, a partition that this instance both wrote and replaced is deleted after that many further
    commits. Data written by earlier runs is never deleted. ``compression`` overrides the format's default codec for
    new files; existing files are readable regardless of their codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | Sequence[str] = "period",
        file_format: str = "parquet",
        keep_replaced: int | None = None,
        compression: str | None = None,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"unknown format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
            )
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = (
            [partition_by] if isinstance(partition_by, str) else list(partition_by)
        )
        self._format = file_format
        self._write_options = FORMAT_OPTIONS[file_format] | (
            {"compression": compression} if compression else {}
        )
        self._keep_replaced = keep_replaced
        self._own_partitions: set[str] = set()
        self._own_replaced: list[list[str]] = []
        self._complete_swap()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._folder.exists(_CURRENT_FILE)

    def progress(self) -> dict:
        """Return the job progress recorded in the latest commit."""
        return self._last_commit().get("progress", {})

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the published rows using the schema they were written with.

        If ``partitions`` is given, all other partition directories are pruned without being listed.
        """
        commit = self._last_commit()
        if not commit:
            raise FileNotFoundError(
                f"nothing has been published in {self._folder.path}"
            )
        schema = StructType.fromJson(commit["schema"])
        root = self._folder.path
        names = (
            [""]
            if partitions is None
            else filter(self._folder.exists, map(self._name_of, partitions))
        )
        options = {"basePath": root, **FORMAT_OPTIONS[self._format]}
        rows = self._spark.read.load(
            [f"{root}/{name}" for name in names], self._format, schema, **options
        )
        return rows.selectExpr(*map(quoted, schema.names))

    def replace_partitions(
        self,
        rows: DataFrame,
        covering: Iterable[Partition] = (),
        progress: dict | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and clear any partition in ``covering`` that has no rows."""
        run_dir = self._write_aside(rows, "", self._partition_by)
        self._commit(
            run_dir, rows.schema, self._present(map(self._name_of, covering)), progress
        )

    def replace_partition(
        self, value: int, rows: DataFrame, progress: dict | None = None
    ) -> None:
        """Overwrite one partition with rows that omit the sole partition column, avoiding dynamic partitioning."""
        (column,) = self._partition_by
        run_dir = self._write_aside(rows, self._name_of(value), [])
        self._commit(
            run_dir,
            StructType([*rows.schema, StructField(column, IntegerType())]),
            set(),
            progress,
        )

    def replace_all(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        run_dir = self._write_aside(rows, "", self._partition_by)
        self._commit(run_dir, rows.schema, set(self._partitions()), progress)

    def _write_aside(
        self, rows: DataFrame, subfolder: str, partition_by: list[str]
    ) -> str:
        run_dir = f"_runs/{uuid4().hex}"
        path = f"{self._folder.path}/{run_dir}/new/{subfolder}"
        # Sorting buffers every column at full width, even when null: 10 KB for a row of 400 high-precision decimals.
        with writing_unsorted(rows.sparkSession):
            rows.write.save(
                path, self._format, partitionBy=partition_by, **self._write_options
            )
        return run_dir

    def _commit(
        self, run_dir: str, schema: StructType, covered: set[str], progress: dict | None
    ) -> None:
        written = self._partitions(f"{run_dir}/new")
        commit = {
            "run": run_dir,
            "emptied": sorted(covered.difference(written)),
            "schema": schema.jsonValue(),
            "progress": progress or {},
        }
        self._folder.write_json(_PENDING_FILE, commit)
        self._complete_swap()
        log.info(
            "wrote %d partitions and emptied %d in %s",
            len(written),
            len(commit["emptied"]),
            self._folder.path,
        )
        if self._keep_replaced is not None:
            self._expire(run_dir, written, covered)

    def _expire(self, run_dir: str, written: list[str], covered: set[str]) -> None:
        replaced = self._own_partitions.intersection([*written, *covered])
        self._own_partitions = (self._own_partitions - replaced).union(written)
        self._own_replaced.append(
            [f"{run_dir}/replaced/{partition}" for partition in replaced]
        )
        while len(self._own_replaced) > self._keep_replaced:
            for name in self._own_replaced.pop(0):
                self._folder.remove(name)

    def _complete_swap(self) -> None:
        folder = self._folder
        if not folder.exists(_PENDING_FILE):
            return
        commit = folder.read_json(_PENDING_FILE)
        staging_dir = f"{commit['run']}/new"
        backup_dir = f"{commit['run']}/replaced"
        pending = self._partitions(staging_dir)
        existing = self._present(pending + commit["emptied"])
        for parent in {
            backup_dir,
            *map(dirname, pending),
            *(dirname(f"{backup_dir}/{name}") for name in existing),
        }:
            if not folder.exists(parent):
                folder.make(parent)
        for partition in pending + commit["emptied"]:
            if partition in existing:
                folder.move(partition, f"{backup_dir}/{partition}")
            if partition in pending:
                folder.move(f"{staging_dir}/{partition}", partition)
        if folder.exists(_CURRENT_FILE):
            folder.move(_CURRENT_FILE, f"{backup_dir}/{_CURRENT_FILE}")
        folder.move(_PENDING_FILE, _CURRENT_FILE)

    def _partitions(self, base_dir: str = "") -> list[str]:
        names = [""]
        for column in self._partition_by:
            children = (
                (parent, child)
                for parent in names
                for child in self._folder.children(f"{base_dir}/{parent}")
            )
            names = [
                join(parent, child)
                for parent, child in children
                if child.startswith(f"{column}=")
            ]
        return names

    def _present(self, partitions: Iterable[str]) -> set[str]:
        requested = set(partitions)
        parents = set(map(dirname, requested))
        return requested.intersection(
            join(parent, child)
            for parent in parents
            for child in self._folder.children(parent)
        )

    def _name_of(self, partition: Partition) -> str:
        values = [partition] if isinstance(partition, int) else partition
        names = (_NULL_PARTITION_VALUE if value is None else value for value in values)
        return "/".join(
            f"{column}={name}" for column, name in zip(self._partition_by, names)
        )

    def _last_commit(self) -> dict:
        return self._folder.read_json(_CURRENT_FILE) if self.exists() else {}


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks keep one file open per partition instead of sorting.

    A task only falls back to sorting its remaining rows when it reaches the open file limit. Spark has no per-write
    option for this, so the session config is overridden. It must not change during a write, so the last block to exit
    restores it. A value that is already set on the session is left unchanged.
    """
    session = spark._jsparkSession
    with _UNSORTED_WRITES_LOCK:
        if (
            is_overridden := session in _UNSORTED_WRITES
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _UNSORTED_WRITES[session] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _UNSORTED_WRITES_LOCK:
                _UNSORTED_WRITES[session] -= 1
                if not _UNSORTED_WRITES[session]:
                    del _UNSORTED_WRITES[session]
                    spark.conf.unset(OPEN_FILES_SETTING)


def has_published_tables(folder: Folder) -> bool:
    """Return whether any subdirectory contains a published table."""
    return bool(folder.matching(f"*/{_CURRENT_FILE}"))


def export_result(
    rows: DataFrame,
    path: str,
    covering: Iterable[int] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Publish rows partitioned by period, overwriting only the affected periods, and read the table back."""
    table = PublishedTable(rows.sparkSession, path, file_format=file_format)
    table.replace_partitions(rows, covering)
    return table.read()


def sized_by_period(rows: DataFrame) -> DataFrame:
    """Rebalance by period before writing, so a small period produces one file and a large one is split across tasks."""
    return rows.hint("rebalance", "period")
