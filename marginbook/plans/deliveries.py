"""Ingest deliveries of detail rows from files with inconsistent schemas.

A *delivery* is all rows for one period and source, and may span several files. Each file's footer schema is validated
before any data is loaded. Measures with a variant spelling are renamed. A missing or non-numeric measure would silently
corrupt the margin, so any delivery containing such a file is held back in full until the file is fixed.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count_distinct,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField, StructType

from marginbook.business_rules import BusinessRules
from marginbook.functions.amounts import money
from marginbook.functions.literals import quoted
from marginbook.operators import ledger
from marginbook.operators.joins import null_safe_join
from marginbook.sources.constants import create_constant_table
from marginbook.sources.files import list_data_files, path_of
from marginbook.sources.footers import Layout, parse_partition_values, read_layouts
from marginbook.sources.layout import DETAIL, DETAIL_KEYS, DETAIL_MEASURES, FEED_SCHEMAS
from marginbook.sources.publishing import PublishedTable
from marginbook.sources.schema import MISSING, NOT_NUMERIC, SchemaError, normalize_name
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder, staged

RESPELLED, BAD_KEY = "RESPELLED", "BAD_KEY"
LANDED, HELD = "LANDED", "HELD"

_DELIVERY_KEYS = ["period", "source"]
_DETAIL_SCHEMA = FEED_SCHEMAS[DETAIL]


@dataclass(frozen=True)
class LayoutValidation:
    """Result of validating one file layout against the detail schema.

    Attributes:
        layout: The files and their stored columns.
        sources: Mapping from each detail column to its source column in the files.
        findings: Validation issues as ``(problem, column, stored name, stored type)`` tuples.
    """

    layout: Layout
    sources: dict[str, str]
    findings: list[tuple[str, str, str | None, str | None]]

    @property
    def is_sound(self) -> bool:
        """Whether the files are valid for loading, i.e. have no issues other than variant spellings."""
        return all(problem == RESPELLED for problem, *_ in self.findings)


def land_deliveries(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    absent: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Load the valid deliveries from the Parquet files under ``inbox`` into one table and report on every delivery.

    Rows are written to ``<output_dir>/merchant_profit.parquet`` with the declared schema. Measures listed as
    ``absent``, here or in the session, are optional and load as null when missing. The ``findings`` table lists each
    missing, respelled or non-numeric measure and each invalid key with its file. The report gives each delivery's row
    and measure issue counts, plus the direct margin of its loaded rows, read back and computed with the chart in
    ``data_dir``.

    Reruns are incremental: only periods with a changed delivery are rewritten. That delivery's rows are replaced, or
    deleted if it is now held, and deliveries no longer in the inbox are retained. A file with an unreadable period or
    source could belong to any delivery, so it fails the job.
    """
    tables = Tables(spark, data_dir)
    rules = replace(
        tables.rules, absent_measures=(*tables.rules.absent_measures, *absent)
    )
    validations = [
        validate_layout(layout, rules)
        for layout in read_layouts(spark, list_data_files(spark, inbox))
    ]
    for validation in validations:
        if not set(_DELIVERY_KEYS) <= set(validation.sources):
            raise SchemaError(
                f"no integer period and text source in {next(iter(validation.layout.files))}"
            )

    folder = output_folder(spark, output_dir, "deliveries")
    findings, files = _build_findings_tables(spark, validations)
    deliveries = staged(
        _summarize_deliveries(
            _collect_delivery_stats(spark, inbox, validations), findings
        )
    )
    PublishedTable(spark, f"{folder}/findings", "problem").replace_all(
        files.join(findings, "layout").drop("layout")
    )
    target = PublishedTable(spark, f"{folder}/{DETAIL}.parquet")
    valid_dfs = [
        _read_conformed(spark, inbox, validation)
        for validation in validations
        if validation.is_sound
    ]
    periods = _write_changed_periods(
        target,
        reduce(DataFrame.union, valid_dfs, _empty_dataframe(spark, _DETAIL_SCHEMA)),
        deliveries,
    )

    postings = ledger.build_postings(
        target.read([[period] for period in periods]),
        ledger.build_margin_terms(tables.terms),
    )
    margin = when(col("status") == LANDED, money("direct_margin")).alias(
        "direct_margin"
    )
    return null_safe_join(
        deliveries,
        ledger.compute_direct_margins(postings, _DELIVERY_KEYS),
        _DELIVERY_KEYS,
        "left",
    ).select(
        *_DELIVERY_KEYS,
        "status",
        "detail_rows",
        "missing",
        "respelled",
        "not_numeric",
        margin,
    )


def validate_layout(layout: Layout, rules: BusinessRules) -> LayoutValidation:
    """Validate a layout: keys must match exactly, and measures by name or by an unambiguous normalized name."""
    stored_types = layout.columns
    partition_values = parse_partition_values(next(iter(layout.files)))
    extra_columns = defaultdict(list)
    missing_measures = defaultdict(list)
    for name in set(stored_types).difference(_DETAIL_SCHEMA.names):
        extra_columns[normalize_name(name)].append(name)
    for name in set(DETAIL_MEASURES).difference(stored_types):
        missing_measures[normalize_name(name)].append(name)

    sources, problems = {}, []
    for key in DETAIL_KEYS:
        if key.name in partition_values or stored_types.get(key.name) == key.dataType:
            sources[key.name] = key.name
        else:
            problems.append((BAD_KEY, key.name))
    for measure in DETAIL_MEASURES:
        candidates = extra_columns[normalize_name(measure)]
        if measure in stored_types:
            sources[measure] = measure
        elif len(candidates) == len(missing_measures[normalize_name(measure)]) == 1:
            sources[measure] = candidates[0]
            problems.append((RESPELLED, measure))
        elif candidates or not rules.may_lack(measure):
            problems.append((MISSING, measure))
        if measure in sources and not isinstance(
            stored_types[sources[measure]], NumericType
        ):
            problems.append((NOT_NUMERIC, measure))

    def get_stored_field(column: str) -> tuple[str | None, str | None]:
        name = sources.get(column, column)
        return (
            (name, stored_types[name].simpleString())
            if name in stored_types
            else (None, None)
        )

    return LayoutValidation(
        layout,
        sources,
        [(problem, column, *get_stored_field(column)) for problem, column in problems],
    )


def _build_findings_tables(
    spark: SparkSession, validations: Sequence[LayoutValidation]
) -> tuple[DataFrame, DataFrame]:
    """Return the findings and files DataFrames, both keyed by ``layout`` ID."""
    findings = [
        (layout_id, *finding)
        for layout_id, validation in enumerate(validations)
        for finding in validation.findings
    ]
    files = [
        (layout_id, file)
        for layout_id, validation in enumerate(validations)
        for file in validation.layout.files
    ]
    findings_schema = "layout int, problem string, column string, stored_name string, stored_type string"
    return create_constant_table(
        spark, findings, findings_schema
    ), create_constant_table(spark, files, "layout int, file string")


def _collect_delivery_stats(
    spark: SparkSession, inbox: str, validations: Sequence[LayoutValidation]
) -> DataFrame:
    """Return the row count and a fingerprint (``stamp``) of file paths, sizes and mtimes per delivery and layout."""
    key_schema = StructType([_DETAIL_SCHEMA[name] for name in _DELIVERY_KEYS])
    fingerprint = xxhash64(
        *[
            f"_metadata.file_{attribute}"
            for attribute in ("path", "size", "modification_time")
        ]
    )
    empty_df = _empty_dataframe(spark, key_schema).withColumns(
        {"layout": lit(0), "stamp": lit(0)}
    )
    scans = [
        _read_layout_files(spark, inbox, validation.layout, key_schema).select(
            *_DELIVERY_KEYS, lit(layout_id), fingerprint
        )
        for layout_id, validation in enumerate(validations)
    ]
    by_file = (
        reduce(DataFrame.union, scans, empty_df)
        .groupBy(*_DELIVERY_KEYS, "layout", "stamp")
        .count()
    )
    by_layout = by_file.groupBy(*_DELIVERY_KEYS, "layout")
    return staged(
        by_layout.agg(F.sum("count").alias("rows"), bit_xor("stamp").alias("stamp"))
    )


def _summarize_deliveries(census: DataFrame, findings: DataFrame) -> DataFrame:
    problem = col("problem")
    problem_counts = [
        count_distinct(when(problem == problem_type, col("column")))
        .cast("int")
        .alias(problem_type.lower())
        for problem_type in (MISSING, RESPELLED, NOT_NUMERIC)
    ]
    status = when(bool_or(problem != RESPELLED), HELD).otherwise(LANDED).alias("status")
    statuses = (
        census.join(findings, "layout", "left")
        .groupBy(*_DELIVERY_KEYS)
        .agg(status, *problem_counts)
    )
    stats = census.groupBy(*_DELIVERY_KEYS).agg(
        F.sum("rows").alias("detail_rows"), bit_xor("stamp").alias("stamp")
    )
    return null_safe_join(stats, statuses, _DELIVERY_KEYS, "inner")


def _read_conformed(
    spark: SparkSession, inbox: str, validation: LayoutValidation
) -> DataFrame:
    """Read a valid layout's files and conform them to the detail schema. A cast that overflows raises an error."""
    sources = validation.sources
    stored_types = validation.layout.columns
    read_schema = StructType(
        [
            StructField(name, stored_types.get(name) or _DETAIL_SCHEMA[name].dataType)
            for name in sources.values()
        ]
    )
    source_exprs = {
        field: quoted(sources[field.name]) if field.name in sources else "NULL"
        for field in _DETAIL_SCHEMA
    }
    casts = [
        f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"
        for field, expr in source_exprs.items()
    ]
    return _read_layout_files(spark, inbox, validation.layout, read_schema).selectExpr(
        *casts
    )


def _write_changed_periods(
    target: PublishedTable, incoming_df: DataFrame, deliveries: DataFrame
) -> set[int | None]:
    """Rewrite periods whose delivery fingerprints changed since the last commit; return all periods in ``deliveries``."""
    delivery_rows = deliveries.select(
        *_DELIVERY_KEYS, when(col("status") == LANDED, col("stamp"))
    ).collect()
    current = {
        (period, source): fingerprint for period, source, fingerprint in delivery_rows
    }
    committed = {
        (period, source): fingerprint
        for period, source, fingerprint in target.progress().get("receipts", [])
    }
    stale_periods = {
        period
        for (period, source), fingerprint in current.items()
        if committed.get((period, source)) != fingerprint
    }
    if stale_periods or not target.exists():
        is_stale = coalesce(
            col("period").isin(list(stale_periods - {None})), lit(False)
        )
        held_deliveries = deliveries.where(col("status") == HELD)
        rows = incoming_df.where(
            is_stale | (col("period").isNull() & lit(None in stale_periods))
        )
        rows = null_safe_join(rows, held_deliveries, _DELIVERY_KEYS, "left_anti")
        partitions = [[period] for period in stale_periods]
        if target.exists():
            rows = rows.union(
                null_safe_join(
                    target.read(partitions), deliveries, _DELIVERY_KEYS, "left_anti"
                )
            )
        updated_receipts = [
            [*delivery_key, fingerprint]
            for delivery_key, fingerprint in (committed | current).items()
        ]
        target.replace_partitions(rows, partitions, {"receipts": updated_receipts})
    return {period for period, _ in current}


def _read_layout_files(
    spark: SparkSession, inbox: str, layout: Layout, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("basePath", str(inbox))
        .parquet(*map(path_of, layout.files))
    )


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_constant_table(spark, [], schema.toDDL())
