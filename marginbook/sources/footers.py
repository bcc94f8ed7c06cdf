"""Per-file schemas and row counts, read from Parquet footers.

Spark infers a table's schema from one file and returns null for columns missing from the others. Schema merging also
hides missing columns. This module therefore reads each footer and groups the files by *layout* (physical schema).
Even a large table has only a few layouts, so each is validated just once.

Executors read the footers with Arrow. If Arrow does not support the URI scheme or lacks credentials, the driver reads
them through the session's Hadoop file system instead. It also does so for small file counts, where launching a Spark
job would be slower.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from math import inf

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkTypeError
from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, NullType

from marginbook.sources.constants import create_constant_table
from marginbook.sources.files import read_tail

# Pickle this module's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SMALL_FILE_COUNT = 8
_MAX_CONCURRENT_FETCHES = 32

# A Parquet file ends with its footer, a 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"
_TRAILER_BYTES = 8

# A file's serialized schema and row count.
_Footer = tuple[bytes, int]


@dataclass(frozen=True)
class Layout:
    """A group of files with the same physical schema.

    Attributes:
        columns: Data types by column name, in stored order. Empty for non-Parquet files.
        files: Row counts by file URI.
    """

    columns: dict[str, DataType]
    files: dict[str, int]


@dataclass(frozen=True)
class PeriodScan:
    """An inclusive range filter on a period column, used to prune files. A bound of None is unbounded."""

    column: str = "period"
    first: int | None = None
    last: int | None = None

    def skips_folder(self, file: str) -> bool:
        """Return whether partition pruning excludes the file because its period is out of range, null or non-numeric."""
        period = parse_partition_values(file).get(self.column)
        if period is None or (self.first is None and self.last is None):
            return False
        return not re.fullmatch("-?[0-9]+", period) or self._misses(
            int(period), int(period)
        )

    def skips_rows(self, metadata: pq.FileMetaData) -> bool:
        """Return whether every row group is empty or, according to its min/max statistics, out of range."""
        column_names = metadata.schema.names

        def can_skip(row_group: pq.RowGroupMetaData) -> bool:
            stats = (
                row_group.column(column_names.index(self.column)).statistics
                if self.column in column_names
                else None
            )
            bounds = stats is not None and re.fullmatch(
                "([0-9]{6}) ([0-9]{6})", f"{stats.min} {stats.max}"
            )
            return not row_group.num_rows or (
                bool(bounds) and self._misses(int(bounds[1]), int(bounds[2]))
            )

        return all(
            can_skip(metadata.row_group(index))
            for index in range(metadata.num_row_groups)
        )

    def _misses(self, lowest: int, highest: int) -> bool:
        first = -inf if self.first is None else self.first
        last = inf if self.last is None else self.last
        return highest < first or lowest > last


def read_layouts(
    spark: SparkSession, files: Sequence[str], scan: PeriodScan = PeriodScan()
) -> list[Layout]:
    """Group the file URIs not pruned by ``scan`` into layouts, sorted by descending column count."""
    files = sorted(file for file in files if not scan.skips_folder(file))
    footers = (
        _read_footers_on_executors(spark, files, scan)
        if len(files) > _SMALL_FILE_COUNT
        else {}
    )
    remaining_files = [file for file in files if file not in footers]
    with ThreadPoolExecutor(_MAX_CONCURRENT_FETCHES) as pool:
        footers.update(
            zip(
                remaining_files, pool.map(partial(_fetch, spark, scan), remaining_files)
            )
        )

    files_by_schema = defaultdict(dict)
    for file in filter(footers.get, files):
        schema, row_count = footers[file]
        files_by_schema[schema][file] = row_count
    layouts = [
        Layout(_parse_column_types(schema), row_counts)
        for schema, row_counts in files_by_schema.items()
    ]
    return sorted(layouts, key=lambda layout: -len(layout.columns))


def parse_partition_values(file: str) -> dict[str, str]:
    """Parse Hive-style partition columns and values from a file's path within its table."""
    return dict(re.findall("([^/=]+)=([^/]*)/", file.rpartition(".parquet/")[2]))


def _read_footers_on_executors(
    spark: SparkSession, files: Sequence[str], scan: PeriodScan
) -> dict[str, _Footer | None]:
    """Read footers on executors, collecting each distinct schema once with the index and row count of its files."""
    files_df = create_constant_table(spark, enumerate(files), "number int, file string")
    footers_df = files_df.mapInArrow(
        partial(_read_footer_batches, scan), "number int, schema binary, rows bigint"
    )
    schema_groups = (
        footers_df.groupBy("schema")
        .agg(collect_list(struct("number", "rows")))
        .collect()
    )
    return {
        files[index]: schema and (schema, row_count)
        for schema, entries in schema_groups
        for index, row_count in entries
    }


def _read_footer_batches(
    scan: PeriodScan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_footer(record: dict) -> dict | None:
        try:
            fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", record["file"]))
            schema, row_count = _summarize_footer(
                pq.read_metadata(path, filesystem=fs), scan
            ) or (None, 0)
        except (OSError, pa.ArrowException):
            return None
        return {"number": record["number"], "schema": schema, "rows": row_count}

    output_schema = pa.schema(
        {"number": pa.int32(), "schema": pa.binary(), "rows": pa.int64()}
    )
    with ThreadPoolExecutor(_SMALL_FILE_COUNT) as pool:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(filter(None, pool.map(read_footer, batch.to_pylist()))),
                output_schema,
            )


def _fetch(spark: SparkSession, scan: PeriodScan, file: str) -> _Footer | None:
    trailer = read_tail(spark, file, _TRAILER_BYTES)
    if not trailer.endswith(_PARQUET_MAGIC):
        return pa.schema([]).serialize().to_pybytes(), 0
    footer = read_tail(
        spark, file, int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
    )
    return _summarize_footer(
        pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer)), scan
    )


def _summarize_footer(metadata: pq.FileMetaData, scan: PeriodScan) -> _Footer | None:
    if scan.skips_rows(metadata):
        return None
    normalized_schema = pa.schema(
        (field.name, field.type) for field in metadata.schema.to_arrow_schema()
    )
    return normalized_schema.serialize().to_pybytes(), metadata.num_rows


def _parse_column_types(schema: bytes) -> dict[str, DataType]:
    def to_spark_type(arrow_type: pa.DataType) -> DataType:
        try:
            return from_arrow_type(arrow_type)
        except PySparkTypeError:
            return NullType()

    return {
        field.name: to_spark_type(field.type)
        for field in pa.ipc.read_schema(pa.py_buffer(schema))
    }
