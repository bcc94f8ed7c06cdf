"""Reconciliation of the legacy (left) and migrated (right) systems, from control totals down to individual rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    map_concat,
    map_from_arrays,
    size,
    struct,
    when,
)

from marginbook.business import (
    CORE,
    CURRENT_PERIOD,
    SPONSOR_MERCHANT,
    SPONSOR_TERMINAL,
    SUB,
    TOLERANCE,
)
from marginbook.functions.amounts import AMOUNT_TYPE, total
from marginbook.functions.codes import parse_numeric_key
from marginbook.functions.literals import quoted, sql_text, string_array_literal
from marginbook.operators import compare
from marginbook.operators.conform import (
    MERCHANT_KEYS,
    TERMINAL_KEYS,
    Systems,
    conform_migrated,
    conform_systems,
)
from marginbook.operators.filters import filter_sources
from marginbook.operators.reshape import collect_amount_map
from marginbook.sources import layout
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.schema import find_measures
from marginbook.sources.tables import Tables

_BREAK_COLUMNS = ("measure", "left_value", "right_value", "difference")


def read_systems(
    spark: SparkSession, data_dir: str, period: int | None = None
) -> Systems:
    """Read both terminal tables with conformed column names, for one period or for all non-null periods."""
    tables = Tables(spark, data_dir, period, period)
    systems = conform_systems(tables.legacy, tables.migrated)
    return systems.where(col("period").isNotNull()) if period is None else systems


def reconcile_merchants(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    source: str | None = None,
    merchant: int | None = None,
    tolerance: Decimal = TOLERANCE,
    null_safe: bool = False,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Return the measures whose sums per source and merchant differ. An empty result means the systems reconcile.

    Unless ``null_safe`` is set, a null source or unparseable merchant code never matches and is reported once per side.
    """
    systems = read_systems(spark, data_dir, period).drill_down(
        source=source, merchant=merchant
    )
    compared_measures = systems.measures if measures is None else measures
    breaks = compare.reconcile(
        systems.left,
        systems.right,
        MERCHANT_KEYS,
        compared_measures,
        tolerance,
        null_safe,
    )
    return breaks.select(
        *MERCHANT_KEYS, *_BREAK_COLUMNS, compare.status().alias("status")
    )


def reconcile_with_stubs(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Return the expected differences, from measures that exist in only one system and default to 0 in the other."""
    return reconcile_merchants(
        spark, data_dir, period, measures=layout.LEGACY_ONLY + layout.MIGRATED_ONLY
    )


def merchants_side_by_side(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    merchant: int | None = None,
) -> DataFrame:
    """Return both systems' sums of each merchant's non-zero measures, matching or not, as context for its breaks."""
    systems = read_systems(spark, data_dir, period).drill_down(merchant=merchant)
    aligned = compare.align_sides(
        systems.left, systems.right, MERCHANT_KEYS, systems.measures
    )
    has_amount = (col("measure") != EACH_ROW) & (
        (col("left_value") != 0) | (col("right_value") != 0)
    )
    return aligned.where(has_amount).select(*MERCHANT_KEYS, *_BREAK_COLUMNS)


def reconcile_terminals(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return each terminal and month with a break, and the measure that differs most. Key matching is null-safe."""
    systems = read_systems(spark, data_dir)
    breaks = compare.reconcile(
        systems.left,
        systems.right,
        TERMINAL_KEYS,
        systems.paired,
        tolerance,
        null_safe=True,
    )
    abs_difference = F.abs("difference")
    largest_break = F.min(struct(-abs_difference, "measure", "difference"))
    return breaks.groupBy(*TERMINAL_KEYS, compare.status().alias("status")).agg(
        count("*").cast("int").alias("differing_measures"),
        total(abs_difference).alias("absolute_difference"),
        largest_break["measure"].alias("worst_measure"),
        largest_break["difference"].alias("worst_difference"),
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per period and source, the rows with an exact match in the other system and the unmatched rows."""
    tables = Tables(spark, data_dir)
    systems = conform_systems(tables.legacy, tables.migrated)

    def select_row_signatures(df: DataFrame, is_left: bool) -> DataFrame:
        signature = compare.row_signature(df, systems.paired)
        return df.select(
            *TERMINAL_KEYS, signature.alias("values"), lit(is_left).alias("is_left")
        )

    signature_counts = (
        select_row_signatures(systems.left, True)
        .union(select_row_signatures(systems.right, False))
        .groupBy(*TERMINAL_KEYS, "values")
        .agg(
            count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
        )
    )
    matched_count = F.sum(least("left", "right"))
    return signature_counts.groupBy("period", "source").agg(
        F.sum("left").alias("left_rows"),
        F.sum("right").alias("right_rows"),
        matched_count.alias("matched_rows"),
        (F.sum("left") - matched_count).alias("left_surplus"),
        (F.sum("right") - matched_count).alias("right_surplus"),
    )


def reconcile_detail_to_terminals(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reconcile the finance detail against the migrated terminal table by merchant, excluding the subsidiary."""
    tables = Tables(spark, data_dir, period, period)
    renamed = tables.detail.withColumnsRenamed(layout.DETAIL_RENAMES)
    detail = filter_sources(renamed, [SUB], exclude=True).withColumn(
        "merchant", parse_numeric_key("merchant_code")
    )
    terminals = filter_sources(conform_migrated(tables.migrated), [SUB], exclude=True)
    common_measures = sorted(
        set(find_measures(renamed.schema)).intersection(terminals.columns)
    )
    return compare.reconcile(
        detail, terminals, ["merchant"], common_measures, tolerance, null_safe=True
    ).select(
        "merchant",
        "measure",
        col("left_value").alias("detail_value"),
        col("right_value").alias("terminal_value"),
        "difference",
        compare.status("DETAIL_ONLY", "MIGRATED_ONLY").alias("status"),
    )


def compare_source_totals(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD, source: str = CORE
) -> DataFrame:
    """Return both systems' totals of every measure for one month and source."""
    systems = read_systems(spark, data_dir, period).drill_down(source=source)
    return _compute_long_totals(systems, ["period", "source"])


def compare_terminal_totals(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    source: str = CORE,
    merchant: int = SPONSOR_MERCHANT,
    terminal: str = SPONSOR_TERMINAL,
) -> DataFrame:
    """Return both systems' totals of every measure for one terminal in one month."""
    systems = read_systems(spark, data_dir, period).drill_down(
        source=source, merchant=merchant, terminal=terminal
    )
    return _compute_long_totals(systems, TERMINAL_KEYS)


def control_totals(
    spark: SparkSession,
    data_dir: str,
    period: int | None = None,
    source: str | None = None,
    merchant: int | None = None,
    terminal: str | None = None,
) -> DataFrame:
    """Return control totals for sign-off: one row per system, period and source, with one column per measure.

    If ``merchant`` or ``terminal`` is given, the rows are filtered on it and it is added as a key column.
    """
    key_filters = {
        name: value
        for name, value in (("merchant", merchant), ("terminal", terminal))
        if value is not None
    }
    systems = read_systems(spark, data_dir, period).drill_down(
        source=source, **key_filters
    )
    keys = ["period", "source", *key_filters]
    total_exprs = [
        f"totals[{sql_text(name)}] AS {quoted(name)}"
        for name in sorted(systems.measures)
    ]
    return _compute_side_totals(systems, keys).selectExpr("side", *keys, *total_exprs)


def _compute_side_totals(systems: Systems, keys: Sequence[str]) -> DataFrame:
    """Build a ``totals`` map per side and key. Measures missing from a side are 0; all-null measures have no entry."""
    entries = compare.union_sides(
        systems.left, systems.right, keys, [*systems.measures, EACH_ROW]
    )
    is_left = col("is_left")
    missing_measures = when(
        is_left, string_array_literal(systems.right_only)
    ).otherwise(string_array_literal(systems.left_only))
    zero_defaults = map_from_arrays(
        missing_measures, array_repeat(lit(0).cast(AMOUNT_TYPE), size(missing_measures))
    )
    return (
        entries.groupBy("is_left", *keys, "measure")
        .agg(total("amount").alias("amount"))
        .groupBy("is_left", *keys)
        .agg(collect_amount_map("measure", "amount").alias("sums"))
        .withColumn("side", when(is_left, "LEFT").otherwise("RIGHT"))
        .select("side", *keys, map_concat("sums", zero_defaults).alias("totals"))
    )


def _compute_long_totals(systems: Systems, keys: Sequence[str]) -> DataFrame:
    exploded = _compute_side_totals(systems, keys).withColumn(
        "measure", explode(string_array_literal(systems.measures))
    )
    return exploded.select(
        "side", *keys, "measure", col("totals")[col("measure")].alias("total")
    )
