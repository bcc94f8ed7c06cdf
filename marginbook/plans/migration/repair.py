"""Repair one month of the migrated terminal totals, using the legacy system as the source of truth.

The target table has one row per period, source, merchant and terminal. Its ``amounts`` map holds the non-zero sums by
measure, which takes a twentieth of the space of one column per measure.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, map_values, map_zip_with, when

from marginbook.business import CURRENT_PERIOD, TOLERANCE
from marginbook.functions.amounts import AMOUNT_TYPE, sum_amount_array, money
from marginbook.operators.conform import TERMINAL_KEYS
from marginbook.operators.filters import scan_periods
from marginbook.operators.joins import null_safe_join
from marginbook.operators.reshape import collect_amount_map, sum_measures
from marginbook.plans.migration.reconciliation import read_systems
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.publishing import PublishedTable
from marginbook.sources.workspace import checkpoint, output_folder

KEPT = "KEPT"


def repair_migrated_merge(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    tolerance: Decimal = TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge one month of legacy totals into the stored migrated totals and return the action for every terminal.

    The target is initialized from the migrated table if it does not exist yet. The input tables are never modified.
    """
    systems = read_systems(spark, data_dir)
    target = PublishedTable(spark, output_folder(spark, output_dir, "terminal_totals"))
    if not target.exists():
        target.replace_all(terminal_totals(systems.right, systems.paired))
    legacy_totals = terminal_totals(
        scan_periods(systems.left, period, period), systems.paired
    )
    changes = merge_period(target, legacy_totals, period, tolerance)

    amounts = col("amounts")
    target_totals = target.read().select(
        *TERMINAL_KEYS,
        money(amounts["volume"]).alias("volume"),
        sum_amount_array(map_values(amounts)).alias("measure_total"),
    )
    report = null_safe_join(target_totals, changes, TERMINAL_KEYS, "full").fillna(
        KEPT, ["action"]
    )
    return report.select(*TERMINAL_KEYS, "action", "volume", "measure_total")


def terminal_totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate one system's rows into the target table's schema."""
    sums = sum_measures(df, TERMINAL_KEYS, [*measures, EACH_ROW])
    has_amount = (col("measure") != EACH_ROW) & (col("amount") != 0)
    return sums.groupBy(*TERMINAL_KEYS).agg(
        collect_amount_map(
            "measure", col("amount").cast(AMOUNT_TYPE), has_amount
        ).alias("amounts")
    )


def merge_period(
    target: PublishedTable,
    source_df: DataFrame,
    period: int,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Sync one period of the target with ``source_df`` and return the changed keys with their ``action``.

    The period's partition is overwritten as a whole. The write is skipped if nothing changed.
    """
    target_df = scan_periods(target.read(), period, period)
    amounts = col("amounts")
    source_amounts = col("true_amounts")
    abs_differences = map_zip_with(
        amounts, source_amounts, lambda _, old, new: F.abs(money(old) - money(new))
    )
    action = (
        when(amounts.isNull(), "INSERTED")
        .when(source_amounts.isNull(), "DELETED")
        .when(array_max(map_values(abs_differences)) > tolerance, "UPDATED")
        .otherwise(KEPT)
    )
    merged = checkpoint(
        null_safe_join(
            target_df,
            source_df.withColumnRenamed("amounts", "true_amounts"),
            TERMINAL_KEYS,
            "full",
        )
        .withColumn("action", action)
        .withColumn(
            "amounts", when(col("action") == KEPT, amounts).otherwise(source_amounts)
        )
        .drop("true_amounts")
    )
    changes = merged.where(col("action") != KEPT).drop("amounts")
    if not changes.isEmpty():
        target.replace_partitions(
            merged.where(amounts.isNotNull()).drop("action"), covering=[period]
        )
    return changes
