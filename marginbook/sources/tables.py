"""Readers for the input tables.

A job's ``data_dir`` contains each table as ``<name>.parquet``, either a single file or an optionally partitioned
directory. Batch jobs also accept ``catalog:<schema>`` to read the tables or views with those names from that schema.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginbook.business_rules import BusinessRules
from marginbook.functions.codes import normalize_code
from marginbook.functions.periods import in_period_range
from marginbook.sources import layout
from marginbook.sources.chart import Line, Term, load_lines, load_terms
from marginbook.sources.files import Folder, path_of
from marginbook.sources.footers import Layout, PeriodScan, read_layouts
from marginbook.sources.publishing import sized_by_period
from marginbook.sources.schema import (
    SchemaError,
    format_missing_measures,
    find_measures,
    require_columns,
    require_measures,
)
from marginbook.sources.uniform import (
    merge_schemas,
    find_missing_measures,
    validate_layouts,
    normalize_column_case,
    mark_incomplete_measures,
)

_CATALOG_PREFIX = "catalog:"


class Tables:
    """Loads each table lazily and validates the schema of every file to be scanned before reading any rows.

    Tables with a period column are filtered to the given range, and files outside it are pruned. An invalid key column
    or a non-numeric declared measure fails immediately. A measure that is missing from some files only fails the jobs
    that use it, unless the ``rules`` declare it absent.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        first_period: int | None = None,
        last_period: int | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.in_catalog = self.data_dir.startswith(_CATALOG_PREFIX)
        self.rules = BusinessRules.of(spark)
        self.periods = first_period, last_period

    def path(self, name: str) -> str:
        """Return the path to the table's Parquet data."""
        if self.in_catalog:
            raise ValueError(
                f"this job watches files, so it needs a folder instead of {self.data_dir}"
            )
        return f"{self.data_dir}/{name}.parquet"

    def partition_column(self, name: str) -> str | None:
        """Return the table's top-level partition column, or None if it is not partitioned."""
        if self.in_catalog:
            columns = self.spark.catalog.listColumns(self._qualified(name))
            return next((column.name for column in columns if column.isPartition), None)
        partition_dirs = Folder(self.spark, self.data_dir).matching(
            f"{name}.parquet/*=*"
        )
        return partition_dirs[0].partition("=")[0] if partition_dirs else None

    def grouped_by_period(self, name: str, df: DataFrame) -> DataFrame:
        """Rebalance by period unless the table is partitioned by it, so that not every task writes every period."""
        return df if self.partition_column(name) == "period" else sized_by_period(df)

    def in_range(self, name: str, df: DataFrame) -> DataFrame:
        """Filter rows of the named table to the configured period range."""
        if name not in layout.PERIOD_COLUMNS or self.periods == (None, None):
            return df
        return df.where(
            in_period_range(df.schema[layout.PERIOD_COLUMNS[name]], *self.periods)
        )

    def as_read(self, name: str, df: DataFrame) -> DataFrame:
        """Filter raw rows of the named table to the period range and normalize the ``rules.loose_codes`` columns."""
        prefix = layout.MIGRATED_PREFIX if name == layout.MIGRATED else ""
        code_columns = {prefix + code for code in self.rules.loose_codes}.intersection(
            df.columns
        )
        df = self.in_range(name, df)
        return (
            df.withColumns({column: normalize_code(column) for column in code_columns})
            if code_columns
            else df
        )

    def read(self, name: str) -> DataFrame:
        """Read and validate the named table, using the merged schema of all scanned files."""
        df, layouts = (
            self._open_catalog(name) if self.in_catalog else self._open_files(name)
        )
        require_columns(name, df.schema, layout.REQUIRED_COLUMNS[name])
        if declared_schema := layout.FEED_SCHEMAS.get(name):
            # A declared measure that arrives as a string would otherwise be silently dropped from every report.
            require_measures(
                df.schema,
                sorted(set(find_measures(declared_schema)).intersection(df.columns)),
            )
            if missing := find_missing_measures(
                layouts, find_measures(df.schema), self.rules
            ):
                df = mark_incomplete_measures(df, missing)
        return self.as_read(name, df)

    def require_files(
        self, name: str, files: Sequence[str], measures: Iterable[str]
    ) -> None:
        """Raise ``SchemaError`` unless every file has valid key columns and all ``measures`` not declared absent."""
        if missing := find_missing_measures(
            self._sound_layouts(name, files), measures, self.rules
        ):
            raise SchemaError(format_missing_measures(missing))

    @cached_property
    def detail(self) -> DataFrame:
        """Profitability per period, source, merchant and product."""
        return self.read(layout.DETAIL)

    @cached_property
    def segments(self) -> DataFrame:
        """The merchant dimension, which contains duplicate keys."""
        return self.read(layout.SEGMENTS)

    @cached_property
    def catalog(self) -> DataFrame:
        """The product catalog."""
        return self.read(layout.CATALOG)

    @cached_property
    def legacy(self) -> DataFrame:
        """Terminal-level measures from the legacy system."""
        return self.read(layout.LEGACY)

    @cached_property
    def migrated(self) -> DataFrame:
        """Terminal-level measures from the new system."""
        return self.read(layout.MIGRATED)

    @cached_property
    def lines(self) -> list[Line]:
        """The lines of the chart of accounts."""
        return load_lines(self._read_declared(layout.ACCOUNT_LINES))

    @cached_property
    def terms(self) -> list[Term]:
        """The formula terms of the chart of accounts."""
        return load_terms(self._read_declared(layout.ACCOUNT_TERMS))

    def _qualified(self, name: str) -> str:
        return f"{self.data_dir.removeprefix(_CATALOG_PREFIX)}.{name}"

    def _open_files(self, name: str) -> tuple[DataFrame, list[Layout]]:
        df = self.spark.read.parquet(self.path(name))
        if name == layout.MIGRATED and self.partition_column(name) == "lake_period":
            # Partition type inference would otherwise treat these string values as numbers.
            schema = df.withColumn(
                "lake_period", df["lake_period"].cast("string")
            ).schema
            df = self.spark.read.schema(schema).parquet(self.path(name))

        # A single file needs no footer scan, since Spark has just inferred the schema from it.
        files = df.inputFiles()
        layouts = self._sound_layouts(name, files) if len(files) > 1 else []
        if layouts and (schema := merge_schemas(layouts, df.schema)) != df.schema:
            validated_paths = [
                path_of(file) for file_layout in layouts for file in file_layout.files
            ]
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path(name))
                .parquet(*validated_paths)
            )
        return df, layouts

    def _open_catalog(self, name: str) -> tuple[DataFrame, list[Layout]]:
        """Views and table formats enforce their own schema, but plain Parquet files may be missing catalog columns."""
        df = self.spark.table(self._qualified(name))
        metadata = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self._qualified(name)}
        ).collect()
        is_parquet = any(
            key in ("Provider", "Serde Library") and "parquet" in value.lower()
            for key, value, _ in metadata
        )
        return df, (
            self._sound_layouts(name, self.in_range(name, df).inputFiles())
            if is_parquet
            else []
        )

    def _sound_layouts(self, name: str, files: Sequence[str]) -> list[Layout]:
        period_column = layout.PERIOD_COLUMNS.get(name)
        layouts = read_layouts(
            self.spark,
            files,
            PeriodScan(period_column, *self.periods) if period_column else PeriodScan(),
        )
        if self.spark.conf.get("spark.sql.caseSensitive").lower() != "true":
            layouts = normalize_column_case(name, layouts)
        validate_layouts(name, layouts)
        return layouts

    def _read_declared(self, name: str) -> DataFrame:
        """Read without a schema inference job. Missing columns are read as null, which chart validation rejects."""
        if self.in_catalog:
            return self.read(name)
        return self.spark.read.schema(
            StructType(layout.REQUIRED_COLUMNS[name])
        ).parquet(self.path(name))
