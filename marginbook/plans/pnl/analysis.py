"""Margin analysis reports: breakdowns, trends and period-over-period changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    grouping_id,
    lag,
    lit,
    make_date,
    row_number,
    substring_index,
    when,
)

from marginbook.business import COMPARABLE_START, CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import money, prorate, total
from marginbook.functions.periods import (
    add_months,
    month_index,
    month_index_to_period,
    to_utc_date,
    period_to_year,
)
from marginbook.functions.products import product_key
from marginbook.operators import ledger
from marginbook.operators.filters import scan_months, exclude_subsidiary
from marginbook.operators.reshape import fill_missing_months
from marginbook.operators.segments import classify, with_party_keys
from marginbook.operators.statement import (
    SEGMENT_KEYS,
    StatementOptions,
    filter_lines,
    build_segment_postings,
)
from marginbook.sources import chart
from marginbook.sources.tables import Tables


def margin_cube(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return revenue, margins and distinct merchant counts, cubed by year, source, segment and product.

    ``rolled_up`` is the grouping ID: one bit per aggregated dimension, with year as the most significant bit.
    It distinguishes subtotal rows from null dimension values.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    options = StatementOptions(first_period, last_period)
    dimensions = ["year", "source", "segment", "product_key"]
    detail = tables.detail.withColumn("product_key", product_key(tables.rules))
    postings = build_segment_postings(
        detail, tables.segments, ledger.build_margin_terms(tables.terms), options
    )

    # Pre-aggregate the postings by merchant and year, because the cube expands each input row 16 times.
    merchant_years = ledger.margins(
        postings.withColumn("year", period_to_year(col("period"))),
        [*dimensions, "merchant"],
    )
    cube = merchant_years.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count_distinct("merchant").alias("merchants"),
        *[total(layer).alias(layer) for layer in ledger.LAYERS],
    )
    return ledger.with_margins(cube).select(
        "rolled_up", *dimensions, "merchants", "revenue", *ledger.MARGINS
    )


def margin_trends(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return each segment's monthly direct margin with year-to-date, trailing 12-month and prior-year values."""
    tables = Tables(spark, data_dir, first_period, last_period)
    detail = scan_months(tables.detail)
    options = StatementOptions(first_period, last_period)
    postings = build_segment_postings(
        detail, tables.segments, ledger.build_margin_terms(tables.terms), options
    )
    series_keys = ["source", "segment"]
    margins = ledger.compute_direct_margins(postings, SEGMENT_KEYS)
    monthly = fill_missing_months(
        margins, series_keys, "direct_margin", first_period, last_period
    )

    series_window = Window.partitionBy(*series_keys).orderBy("month")
    ytd_window = Window.partitionBy(
        *series_keys, period_to_year(col("period"))
    ).orderBy("month")
    return monthly.select(
        *SEGMENT_KEYS,
        "direct_margin",
        F.sum("direct_margin").over(ytd_window).alias("year_to_date"),
        F.sum("direct_margin")
        .over(series_window.rowsBetween(-11, 0))
        .alias("trailing_year"),
        lag("direct_margin", 12).over(series_window).alias("year_before"),
    )


def margin_bridge(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Break down each segment's month-over-month direct margin change by line, ranked by absolute effect."""
    tables = Tables(spark, data_dir, add_months(period, -1), period)
    leaf_lines = [line for line in tables.lines if line.kind == chart.LEAF]
    terms = chart.filter_terms_under(tables.terms, [line.code for line in leaf_lines])
    options = StatementOptions(add_months(period, -1), period)
    amounts = (
        build_segment_postings(tables.detail, tables.segments, terms, options)
        .groupBy("segment", "line_code")
        .agg(
            total("amount", col("period") == options.first_period).alias(
                "previous_amount"
            ),
            total("amount", col("period") == period).alias("current_amount"),
        )
    )
    change = col("current_amount") - col("previous_amount")
    rank_window = Window.partitionBy("segment").orderBy(
        F.abs("effect").desc(), "line_code"
    )
    return (
        filter_lines(amounts.where(change != 0), leaf_lines)
        .select(
            *amounts.columns,
            when(ledger.is_under_headings(chart.REVENUE), change)
            .otherwise(-change)
            .alias("effect"),
        )
        .withColumn("effect_rank", row_number().over(rank_window))
    )


def pnl_late_restatements(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    closing_day: int = 7,
) -> DataFrame:
    """Return the effect of late-arriving rows on each month's direct margin.

    A row is late if it was loaded at or after the close, which is 00:00 UTC on ``closing_day`` of the next month.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    next_period = month_index_to_period(month_index(col("period")) + 1)
    closing_date = date_add(
        make_date(period_to_year(next_period), next_period % 100, lit(1)),
        closing_day - 1,
    )
    late_loaded_at = when(
        to_utc_date(col("loaded_at")) >= closing_date, col("loaded_at")
    )
    detail = scan_months(tables.detail).withColumn("late_at", late_loaded_at)

    options = StatementOptions(first_period, last_period)
    is_late, effect = col("late"), col("effect")
    return (
        build_segment_postings(
            detail, tables.segments, ledger.build_margin_terms(tables.terms), options
        )
        .groupBy(*SEGMENT_KEYS, col("late_at").isNotNull().alias("late"))
        .agg(
            ledger.row_count().alias("rows"),
            F.max("late_at").alias("latest"),
            total(ledger.margin_effect()).alias("effect"),
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum(when(is_late, col("rows"))).alias("late_rows"),
            F.max("latest").alias("last_loaded_at"),
            total(effect, ~is_late).alias("margin_at_close"),
            total(effect).alias("margin_now"),
            total(effect, is_late).alias("restatement"),
        )
        .where(col("late_rows") > 0)
    )


def scheme_fee_rates(
    spark: SparkSession,
    data_dir: str,
    first_period: int = COMPARABLE_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Return the acquirer's card-network fees by year, MCC and fee heading, in basis points of volume."""
    tables = Tables(spark, data_dir, first_period, last_period)
    detail = exclude_subsidiary(tables.detail)
    terms = chart.filter_terms_under(
        tables.terms, chart.ACQUIRING_FEES
    ) + ledger.build_plain_terms("volume")
    heading_totals = (
        ledger.build_postings(detail, terms)
        .withColumns(
            {
                "year": period_to_year(col("period")),
                "line_code": substring_index("line_code", ".", 3),
            }
        )
        .groupBy("year", "mcc", "line_code")
        .agg(total("amount").alias("fees"))
    )
    is_volume = col("line_code") == ledger.plain_line_code("volume")
    fees = col("fees")
    volume = col("volume")
    return (
        heading_totals.withColumn(
            "volume",
            money(F.max(when(is_volume, fees)).over(Window.partitionBy("year", "mcc"))),
        )
        .where(~is_volume & (fees != 0))
        .withColumn(
            "basis_points",
            when(volume > 0, (fees * 10_000).cast("double") / volume.cast("double")),
        )
    )


def commission_price_volume(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Split each segment's year-over-year net commission change into new/lost merchant, volume and price effects."""
    prior_year_period = add_months(period, -12)
    tables = Tables(spark, data_dir, prior_year_period, period)
    detail = with_party_keys(
        tables.detail.where(col("period").isin(prior_year_period, period))
    )
    is_current = col("period") == period
    merchant_totals = (
        classify(detail.where(col("merchant").isNotNull()), tables.segments)
        .groupBy("segment", "merchant")
        .agg(
            total("volume", ~is_current).alias("old_volume"),
            total("volume", is_current).alias("new_volume"),
            total("net_commission", ~is_current).alias("old"),
            total("net_commission", is_current).alias("new"),
        )
    )
    old_volume = col("old_volume")
    new_volume = col("new_volume")
    was_active = old_volume > 0
    is_active = new_volume > 0
    change = col("new") - col("old")
    volume_effect = when(
        was_active & is_active, prorate(col("old"), new_volume - old_volume, old_volume)
    )
    return (
        merchant_totals.withColumn("at_old_price", money(volume_effect))
        .groupBy("segment")
        .agg(
            total("old").alias("previous_commission"),
            total(change, ~was_active & is_active).alias("new_effect"),
            total(change, was_active & ~is_active).alias("lost_effect"),
            total("at_old_price").alias("volume_effect"),
            total(change - col("at_old_price"), was_active & is_active).alias(
                "price_effect"
            ),
            total(change, ~was_active & ~is_active).alias("other_effect"),
            total("new").alias("current_commission"),
        )
    )
