"""File stream sources and helpers for running streaming queries."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marginbook.sources.files import Folder, list_data_files
from marginbook.sources.layout import FEED_SCHEMAS
from marginbook.sources.publishing import PublishedTable, has_published_tables
from marginbook.sources.schema import find_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import releasing_stages

PublishFn = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    Attributes:
        output_dir: Directory for results and checkpoints. Rerunning with the same directory resumes the query.
        every: Trigger interval, such as "5 minutes". If unset, the query stops after reading all available files.
        files_per_batch: Maximum number of files per micro-batch.
        bytes_per_batch: Maximum input size per micro-batch. Applies only if ``files_per_batch`` is unset.
        buckets: Number of buckets per month in a new stream's stored state. Aim for about 1 GB per bucket.
        keep_replaced: Number of batches for which a running stream retains replaced files. None retains them forever.
    """

    output_dir: str | None = None
    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 2**40
    buckets: int = 4
    keep_replaced: int | None = 12


DEFAULT_STREAM_OPTIONS = StreamOptions()


class FileStreamSource:
    """Streams a table's files as ``rows`` using its declared schema. ``measures`` lists the measures the job requires.

    With an explicit schema, a column missing from a file is read as null, so each file's footer must be validated.
    """

    def __init__(
        self,
        tables: Tables,
        table: str,
        options: StreamOptions,
        measures: Iterable[str] | None = None,
    ):
        declared_measures = set(find_measures(FEED_SCHEMAS[table]))
        self._tables = tables
        self._table = table
        self._path = tables.path(table)
        self._measures = (
            declared_measures
            if measures is None
            else declared_measures.intersection(measures)
        )
        self._checked: set[str] = set()

        reader = tables.spark.readStream.schema(FEED_SCHEMAS[table])
        if options.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", options.bytes_per_batch)

        # Late-arriving files may have old modification times, and by default Spark ignores files over a week old.
        reader = reader.option("maxFileAge", "36500d")

        # A file stream requires a directory or a glob, so a single-file table is passed as a glob pattern.
        is_single_file = Folder(tables.spark, tables.data_dir).is_file(
            f"{table}.parquet"
        )
        self.rows = tables.as_read(
            table,
            reader.parquet(
                tables.path(f"{{{table}}}") if is_single_file else self._path
            ),
        )

    def check_new_files(self) -> None:
        """Validate files added since the last check, raising on an invalid key column or a missing required measure."""
        new_files = set(list_data_files(self._tables.spark, self._path)) - self._checked
        self._tables.require_files(self._table, list(new_files), self._measures)
        self._checked |= new_files


def run_streaming_query(
    sources: Sequence[FileStreamSource],
    stream_df: DataFrame,
    output_mode: str,
    publish_fn: PublishFn,
    output_dir: str,
    options: StreamOptions,
) -> None:
    """Run a streaming query, calling ``publish_fn`` with each micro-batch and its batch ID.

    ``publish_fn`` must be idempotent, because the last batch may be replayed after a restart.

    Source files are validated before the query starts and before each batch. An invalid file fails the query before
    any of that batch is written; once the file is fixed in place, a restart ingests it. If no batch has ever been
    committed, an empty batch with ID -1 is published so that the output tables exist. Data staged by a batch is
    deleted when the batch ends.
    """
    spark = stream_df.sparkSession
    output = Folder(spark, output_dir)
    if has_published_tables(output) and not output.exists("checkpoint"):
        # Batch IDs would restart at 0, so new batches would be mistaken for already published ones.
        raise FileExistsError(
            f"{output_dir} holds tables but no checkpoint; start the stream in a new folder"
        )

    def validate_sources() -> None:
        for source in sources:
            source.check_new_files()

    def validate_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        validate_sources()
        with releasing_stages(spark):
            publish_fn(batch_df, batch_id)

    validate_sources()
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(validate_and_publish)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output.children("checkpoint/commits"):
        publish_fn(spark.createDataFrame([], stream_df.schema), -1)


def is_batch_published(table: PublishedTable, batch_id: int) -> bool:
    """Return whether the table's latest commit was for this batch or a later one."""
    progress = table.progress()
    return "batch" in progress and batch_id <= progress["batch"]
