"""Apply the legacy-to-migrated column mapping and validate it against the data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    explode,
    lit,
    size,
    struct,
    when,
)

from marginbook.functions.amounts import AMOUNT_TYPE, CENTS_TYPE, sum_amount_array
from marginbook.functions.literals import quoted
from marginbook.operators import compare
from marginbook.operators.bundles import estimate_task_count
from marginbook.operators.conform import (
    MERCHANT_KEYS,
    TERMINAL_KEYS,
    conform_legacy,
    legacy_keys,
    migrated_keys,
)
from marginbook.operators.reshape import sum_measures
from marginbook.sources import layout
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.constants import create_constant_table
from marginbook.sources.publishing import PublishedTable
from marginbook.sources.schema import exact_sql, find_measures, require_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder

_SPOT_CHECK_COLUMNS = (
    "lake_volume",
    "lake_interchange",
    "lake_rev_membership",
    "lake_commission_billed",
)


def conform_legacy_terminals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a row-for-row copy of the legacy terminal table with the migrated column names and key formats.

    Returns each written row's keys, four measures for spot checks, and the count and sum of its non-null measures.
    """
    tables = Tables(spark, data_dir)
    legacy = conform_legacy(tables.grouped_by_period(layout.LEGACY, tables.legacy))
    require_measures(legacy.schema, layout.PAIRED_MEASURES + layout.LEGACY_ONLY)
    source_exprs = dict.fromkeys(layout.MIGRATED_ONLY, "0") | {
        field.name: exact_sql(field) for field in legacy.schema
    }
    measure_exprs = {
        quoted(layout.MIGRATED_PREFIX + name): source_exprs[name]
        for name in layout.TERMINAL_MEASURES
    }
    key_exprs = {
        field.name: key
        for field, key in zip(
            layout.REQUIRED_COLUMNS[layout.MIGRATED], TERMINAL_KEYS, strict=True
        )
    }

    target = PublishedTable(
        spark, output_folder(spark, output_dir, "conformed_terminals"), "lake_period"
    )
    target.replace_all(
        legacy.selectExpr(
            *[
                f"CAST({expr} AS string) AS {column}"
                for column, expr in key_exprs.items()
            ],
            *[
                f"CAST({expr} AS {AMOUNT_TYPE}) AS {column}"
                for column, expr in measure_exprs.items()
            ],
        )
    )
    non_null_amounts = array_compact(F.expr(f"array({', '.join(measure_exprs)})"))
    return (
        target.read()
        .select(*key_exprs, *_SPOT_CHECK_COLUMNS, non_null_amounts.alias("filled"))
        .withColumns(
            {
                "filled_measures": size("filled"),
                "measure_total": sum_amount_array(col("filled")),
            }
        )
        .drop("filled")
    )


def infer_measure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each legacy column, find the migrated column whose per-merchant sums most often match it to the cent.

    Matching is based on values rather than column names, so the result can confirm or correct the name-based mapping.
    """
    tables = Tables(spark, data_dir)

    def sum_columns(df: DataFrame, keys: dict[str, Column], is_left: bool) -> DataFrame:
        valid_rows = df.withColumns(keys).where(~compare.any_null(MERCHANT_KEYS))
        sums = sum_measures(
            valid_rows,
            MERCHANT_KEYS,
            [*find_measures(df.schema), EACH_ROW],
            estimate_task_count(valid_rows),
        )
        return sums.withColumn("is_left", lit(is_left))

    sums = sum_columns(tables.legacy, legacy_keys(), True).union(
        sum_columns(tables.migrated, migrated_keys(), False)
    )
    is_left = col("is_left")
    cents = col("amount").cast(CENTS_TYPE)
    on_both_sides = F.max(~is_left).over(Window.partitionBy(*MERCHANT_KEYS))

    # Columns can only match on the same key and amount. The same pattern of left and right column names recurs across
    # many keys, so count the distinct patterns before exploding them into pairs.
    patterns = (
        sums.withColumn("on_both_sides", on_both_sides)
        .where(col("on_both_sides") & (col("measure") != EACH_ROW) & (cents != 0))
        .groupBy(*MERCHANT_KEYS, cents)
        .agg(
            compare.collect_measure_names(is_left).alias("lefts"),
            compare.collect_measure_names(~is_left).alias("rights"),
        )
        .groupBy("lefts", "rights")
        .count()
    )

    # Also pair each left column with null, so that the same aggregation counts its non-zero keys.
    right_column = col("right_column")
    key_count = col("keys")
    best_match = F.min(
        when(right_column.isNotNull(), struct(-key_count, right_column, key_count))
    )
    matches = (
        patterns.withColumn("left_column", explode("lefts"))
        .withColumn(
            "right_column", explode(array_append("rights", lit(None).cast("string")))
        )
        .groupBy("left_column", "right_column")
        .agg(F.sum("count").alias("keys"))
        .groupBy("left_column")
        .agg(
            best_match["right_column"].alias("right_column"),
            F.max(key_count).alias("nonzero_keys"),
            best_match["keys"].alias("agreeing_keys"),
        )
    )
    legacy_columns = create_constant_table(
        spark,
        [(name,) for name in find_measures(tables.legacy.schema)],
        "left_column string",
    )
    return legacy_columns.join(matches, "left_column", "left").fillna(0)
