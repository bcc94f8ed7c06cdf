"""Streaming alerts for merchants with a high chargeback ratio."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, row_number, struct, when

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.periods import month_index
from marginbook.operators import ledger
from marginbook.operators.filters import scan_months
from marginbook.operators.ranking import with_run_ids
from marginbook.sources.chart import CHARGEBACKS, filter_terms_under
from marginbook.sources.layout import DETAIL
from marginbook.sources.publishing import PublishedTable, sized_by_period
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint, output_folder
from marginbook.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    FileStreamSource,
    StreamOptions,
    is_batch_published,
    run_streaming_query,
)

_KEYS = ["merchant", "period"]
_METRIC_COLUMNS = ["volume", "chargebacks", "months_running"]


def stream_chargeback_alerts(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    limit: Decimal = Decimal("0.01"),
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Flag the months in which a merchant's chargeback-to-volume ratio exceeds ``limit``, updating for late data.

    Monthly totals per merchant are kept in the state store. The ``alerts`` table holds the active alerts, and
    ``changes`` logs the alerts that each micro-batch raised, changed or lifted.
    """
    output_dir = output_folder(spark, options.output_dir, "chargeback_alerts")
    alerts_table = PublishedTable(
        spark, f"{output_dir}/alerts", keep_replaced=options.keep_replaced
    )
    changes_table = PublishedTable(spark, f"{output_dir}/changes", "batch")
    numerator, denominator = limit.as_integer_ratio()
    exceeds_limit = (col("volume") > 0) & (
        col("chargebacks") * denominator > col("volume") * numerator
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only updated when the batch is consumed, so materialize it first, even for a replayed batch.
        batch_df = checkpoint(batch_df)
        if is_batch_published(alerts_table, batch_id):
            return
        alerts_df = (
            alerts_table.read()
            if alerts_table.exists()
            else _with_consecutive_months(batch_df.limit(0))
        )

        # Re-evaluate only this batch's merchants, but across all their months, since streaks can merge or split.
        before_df = alerts_df.join(batch_df, "merchant", "left_semi")
        retained_df = before_df.select(*batch_df.columns).join(
            batch_df, _KEYS, "left_anti"
        )
        after_df = _with_consecutive_months(
            retained_df.unionByName(batch_df.where(exceeds_limit))
        )
        changes_table.replace_partition(batch_id, _diff_alerts(before_df, after_df))

        # The number of collected periods is bounded by the period range.
        changes_df = changes_table.read([batch_id])
        periods = [
            row.period for row in changes_df.select("period").distinct().collect()
        ]
        merged_df = _apply_alert_changes(
            alerts_df.where(col("period").isin(periods)), changes_df
        )
        alerts_table.replace_partitions(
            sized_by_period(merged_df), covering=periods, progress={"batch": batch_id}
        )

    tables = Tables(spark, data_dir, first_period, last_period)
    terms = filter_terms_under(tables.terms, CHARGEBACKS) + ledger.build_plain_terms(
        "volume"
    )
    source = FileStreamSource(tables, DETAIL, options, [term.measure for term in terms])
    monthly_totals_df = (
        ledger.build_postings(scan_months(source.rows), terms)
        .where(col("merchant").isNotNull())
        .groupBy(*_KEYS)
        .agg(
            ledger.plain_total("volume").alias("volume"),
            ledger.line_total(CHARGEBACKS).alias("chargebacks"),
        )
    )
    run_streaming_query(
        [source], monthly_totals_df, "update", publish_batch, output_dir, options
    )
    return alerts_table.read()


def _with_consecutive_months(alerts_df: DataFrame) -> DataFrame:
    """Add ``months_running``, the number of consecutive alert months up to and including each row's month."""
    runs_df = with_run_ids(
        alerts_df.withColumn("month", month_index(col("period"))), ["merchant"]
    )
    streak_length = row_number().over(
        Window.partitionBy("merchant", "run").orderBy("month")
    )
    return runs_df.select(*alerts_df.columns, streak_length.alias("months_running"))


def _diff_alerts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the alerts that differ between two snapshots, with their new metrics, or their previous ones if lifted."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "RAISED").when(new.isNull(), "LIFTED").otherwise("CHANGED")
    )
    return (
        before_df.select(*_KEYS, struct(*_METRIC_COLUMNS).alias("old"))
        .join(
            after_df.select(*_KEYS, struct(*_METRIC_COLUMNS).alias("new")),
            _KEYS,
            "full",
        )
        .where(~old.eqNullSafe(new))
        .select(
            *_KEYS,
            change_type.alias("change"),
            *[coalesce(new, old)[name].alias(name) for name in _METRIC_COLUMNS],
        )
    )


def _apply_alert_changes(alerts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert raised and changed alerts, and delete lifted ones."""
    upserts_df = changes_df.where(col("change") != "LIFTED").select(*alerts_df.columns)
    return upserts_df.unionByName(alerts_df.join(changes_df, _KEYS, "left_anti"))
