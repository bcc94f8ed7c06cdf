"""Resumable export of the profile for every period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
)

from marginbook.functions.amounts import PROFILE_AMOUNT_TYPE
from marginbook.functions.periods import month_index, plausible_period_or_zero
from marginbook.operators.bundles import apply_bundled
from marginbook.operators.joins import lookup_join
from marginbook.operators.profile import PROFILE_KEYS, ProfileOptions, profile
from marginbook.operators.reshape import measure_name
from marginbook.sources.constants import create_constant_table
from marginbook.sources.publishing import PublishedTable, sized_by_period
from marginbook.sources.schema import find_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder


def profile_history_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods_per_step: int = 6,
    csv_compression: str = "gzip",
) -> DataFrame:
    """Export every period's profile to Parquet and CSV, then read the files back and return summary statistics.

    Detail rows are aggregated once into the ``staged`` table. Each format is then committed in steps of
    ``periods_per_step`` calendar months, with one extra step for all invalid periods. An interrupted export resumes
    with the pending steps; after a completed export, the next run exports only new periods. Setting
    ``csv_compression`` to ``none`` writes plain-text CSV files about five times the size.
    """
    folder = output_folder(spark, output_dir, "profile_history")
    staging_table = PublishedTable(
        spark, f"{folder}/staged", "step", compression="zstd"
    )
    parquet_table = PublishedTable(spark, f"{folder}/parquet")
    csv_table = PublishedTable(
        spark, f"{folder}/csv", file_format="csv", compression=csv_compression
    )
    if not staging_table.exists() or not _get_pending_steps(csv_table, staging_table):
        step = floor(
            month_index(plausible_period_or_zero(col("period"))) / periods_per_step
        ).cast("int")
        detail = Tables(spark, data_dir).detail
        measures = find_measures(detail.schema)
        profile_df = _repartition_profile(
            _profile_new_periods(detail, measures, csv_table), measures
        ).withColumn("step", step)
        staging_table.replace_all(
            profile_df,
            progress={"export": staging_table.progress().get("export", 0) + 1},
        )

    for table in (parquet_table, csv_table):
        for step in _get_pending_steps(table, staging_table):
            table.replace_partitions(
                staging_table.read([step]).drop("step"),
                progress=staging_table.progress() | {"step": step},
            )
    return _summarize_export(parquet_table.read(), "parquet").union(
        _summarize_export(csv_table.read(), "csv")
    )


def _profile_new_periods(
    detail: DataFrame, measures: Sequence[str], export_table: PublishedTable
) -> DataFrame:
    pending_df = detail.where(col("period").isNotNull())
    if export_table.exists():
        exported_periods = (
            export_table.read()
            .select("period", lit(True).alias("_exported"))
            .distinct()
        )
        pending_df = lookup_join(pending_df, exported_periods, ["period"]).where(
            col("_exported").isNull()
        )
    return profile(pending_df, measures, ProfileOptions(period=None))


def _repartition_profile(profile_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Repartition the profile by period, bundling rows and replacing measure names with IDs for the shuffle."""
    measure_ids = broadcast(
        create_constant_table(
            profile_df.sparkSession,
            enumerate(measures),
            "measure_id int, measure string",
        )
    )
    repartitioned_df = apply_bundled(
        profile_df.join(measure_ids, "measure").drop("measure"),
        PROFILE_KEYS,
        sized_by_period,
    )
    return repartitioned_df.select(*PROFILE_KEYS, measure_name(measures), "amount")


def _get_pending_steps(
    table: PublishedTable, staging_table: PublishedTable
) -> list[int]:
    """Return the steps not yet committed to ``table``. An empty export has one step so its tables are still created."""
    steps = sorted(
        row.step for row in staging_table.read().select("step").distinct().collect()
    ) or [0]
    progress = table.progress()
    has_started = progress.get("export") == staging_table.progress()["export"]
    return [step for step in steps if not has_started or step > progress["step"]]


def _summarize_export(exported_df: DataFrame, file_format: str) -> DataFrame:
    return exported_df.groupBy(lit(file_format).alias("file_format"), "period").agg(
        count("*").alias("profile_rows"),
        count_if(col("merchant").isNull()).alias("null_merchant_rows"),
        count_distinct("merchant").alias("merchants"),
        count_distinct("measure").alias("measures"),
        F.sum(F.abs("amount")).cast(PROFILE_AMOUNT_TYPE).alias("absolute_total"),
    )
