"""Running totals per merchant and measure. There are too many keys for a state store, so state is kept in a table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from marginbook.business import CURRENT_PERIOD, SUB, TOLERANCE, YEAR_START
from marginbook.functions.amounts import PROFILE_AMOUNT_TYPE, total
from marginbook.operators import compare
from marginbook.operators.conform import MERCHANT_KEYS, conform_systems
from marginbook.operators.filters import filter_sources
from marginbook.operators.profile import PROFILE_KEYS
from marginbook.operators.reshape import to_long
from marginbook.operators.segments import with_party_keys
from marginbook.sources import layout
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder
from marginbook.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    FileStreamSource,
    StreamOptions,
    run_streaming_query,
)
from marginbook.streaming.layers import LayeredTable, latest

# Measure names under which each side's row count is stored in the differences table.
_LEFT_ROW_COUNT_MEASURE = "*left"
_RIGHT_ROW_COUNT_MEASURE = "*right"


def stream_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    first_period: int = YEAR_START,
    last_period: int = CURRENT_PERIOD,
    measures: Sequence[str] = layout.COMMISSION_MEASURES,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert commission measures into the long-format profile as detail files arrive, excluding the subsidiary."""
    output_dir = output_folder(spark, options.output_dir, "profile_upsert")
    profile_table = open_profile_table(spark, output_dir, options)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(_sum_by_measure(batch_df, PROFILE_KEYS)) as increments_df:
            profile_table.upsert(increments_df, batch_id)

    source = FileStreamSource(
        Tables(spark, data_dir, first_period, last_period),
        layout.DETAIL,
        options,
        measures,
    )
    long_df = to_long(
        with_party_keys(filter_sources(source.rows, [SUB], exclude=True)),
        PROFILE_KEYS,
        measures,
    )
    stream_df = long_df.withColumn("amount", col("amount").cast(PROFILE_AMOUNT_TYPE))
    run_streaming_query(
        [source], stream_df, "append", publish_batch, output_dir, options
    )
    return profile_table.read()


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    tolerance: Decimal = TOLERANCE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track merchants with open reconciliation breaks as files arrive for the legacy or migrated terminal table."""
    output_dir = output_folder(spark, options.output_dir, "running_reconciliation")
    differences_table = _open_totals_table(
        spark, f"{output_dir}/differences", MERCHANT_KEYS, options
    )
    breaks_table = open_breaks_table(spark, output_dir, options)
    measure = col("measure")
    amount = col("amount")
    is_left = col("is_left")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(_sum_by_measure(batch_df, MERCHANT_KEYS)) as increments_df:
            differences_table.upsert(increments_df, batch_id)
            # Recompute breaks only for the merchants in this batch.
            affected_df = differences_table.read(
                increments_df.select(*MERCHANT_KEYS).distinct()
            )
            with _cached(_find_breaks(affected_df, tolerance)) as breaks_df:
                breaks_table.upsert(breaks_df, batch_id)

    sources = [
        FileStreamSource(Tables(spark, data_dir), table, options)
        for table in (layout.LEGACY, layout.MIGRATED)
    ]
    systems = conform_systems(*[source.rows for source in sources]).where(
        ~compare.any_null(MERCHANT_KEYS)
    )
    is_row_count = measure == EACH_ROW
    stream_df = compare.union_sides(
        systems.left, systems.right, MERCHANT_KEYS, [*systems.paired, EACH_ROW]
    ).select(
        *MERCHANT_KEYS,
        when(~is_row_count, measure)
        .when(is_left, _LEFT_ROW_COUNT_MEASURE)
        .otherwise(_RIGHT_ROW_COUNT_MEASURE)
        .alias("measure"),
        when(is_left | is_row_count, amount).otherwise(-amount).alias("amount"),
    )
    run_streaming_query(
        sources, stream_df, "append", publish_batch, output_dir, options
    )
    return breaks_table.read()


def open_profile_table(
    spark: SparkSession,
    output_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> LayeredTable:
    """Open the table maintained by :func:`stream_profile_upsert`. Each key's amount is summed across layers."""
    return _open_totals_table(spark, f"{output_dir}/profile", PROFILE_KEYS, options)


def open_breaks_table(
    spark: SparkSession,
    output_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> LayeredTable:
    """Open the table maintained by :func:`stream_reconcile`.

    The latest row for each key wins, and a row with no open breaks deletes the key.
    """
    return LayeredTable(
        spark,
        f"{output_dir}/open_breaks",
        MERCHANT_KEYS,
        latest,
        col("open_breaks") == 0,
        options,
    )


def _open_totals_table(
    spark: SparkSession, path: str, keys: Sequence[str], options: StreamOptions
) -> LayeredTable:
    return LayeredTable(
        spark, path, [*keys, "measure"], F.sum, col("amount") == 0, options
    )


def _sum_by_measure(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    amount_sum = F.sum("amount").cast(df.schema["amount"].dataType).alias("amount")
    return df.groupBy(*keys, "measure").agg(amount_sum)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _find_breaks(differences_df: DataFrame, tolerance: Decimal) -> DataFrame:
    measure = col("measure")
    abs_difference = F.abs("amount")
    is_break = ~measure.isin(_LEFT_ROW_COUNT_MEASURE, _RIGHT_ROW_COUNT_MEASURE) & (
        abs_difference > tolerance
    )
    return (
        differences_df.groupBy(*MERCHANT_KEYS)
        .agg(
            F.max(measure == _LEFT_ROW_COUNT_MEASURE).alias("in_left"),
            F.max(measure == _RIGHT_ROW_COUNT_MEASURE).alias("in_right"),
            count_if(is_break).cast("int").alias("open_breaks"),
            total(abs_difference, is_break).alias("absolute_difference"),
        )
        .select(
            *MERCHANT_KEYS,
            compare.status().alias("status"),
            "open_breaks",
            "absolute_difference",
        )
    )
