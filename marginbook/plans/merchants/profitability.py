"""Merchant P&L, profitability rankings and overhead allocation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, row_number, when

from marginbook.business import (
    CURRENT_PERIOD,
    HISTORY_START,
    NO_GROUP,
    TRAILING_YEAR_START,
)
from marginbook.functions.amounts import (
    CENTS_TYPE,
    WHOLE_NUMBER_TYPE,
    to_millionths,
    money,
    multiply_divide,
    sign,
    total,
)
from marginbook.operators import ledger
from marginbook.operators.filters import scan_periods
from marginbook.operators.joins import lookup_join
from marginbook.operators.ranking import with_running_totals
from marginbook.operators.statement import StatementOptions, build_segment_postings
from marginbook.sources import chart
from marginbook.sources.publishing import export_result, sized_by_period
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint, output_folder


def merchant_pnl(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish volume, revenue, costs and margins per period, source and merchant, and read them back."""
    tables = Tables(spark, data_dir, first_period, last_period)
    detail = tables.detail
    margins = ledger.margins(
        ledger.build_postings(
            detail, ledger.build_margin_terms(tables.terms, "volume", "txns")
        ),
        ["period", "source", "merchant"],
        volume=ledger.plain_total("volume"),
        txns=ledger.plain_total("txns"),
    )
    folder = output_folder(spark, output_dir, "merchant_pnl")
    published_df = export_result(
        sized_by_period(margins), folder, covering=range(first_period, last_period + 1)
    )
    return scan_periods(published_df, first_period, last_period)


def top_bottom_merchants(
    spark: SparkSession,
    data_dir: str,
    first_period: int = TRAILING_YEAR_START,
    last_period: int = CURRENT_PERIOD,
    places: int = 20,
) -> DataFrame:
    """Return the most and least profitable merchants in each segment, breaking ties by lowest merchant ID."""
    tables = Tables(spark, data_dir, first_period, last_period)
    options = StatementOptions(first_period, last_period)
    postings = build_segment_postings(
        tables.detail, tables.segments, ledger.build_margin_terms(tables.terms), options
    )
    merchants = ledger.compute_direct_margins(
        postings.where(col("merchant").isNotNull()),
        ["segment", "merchant"],
        revenue=ledger.line_total(chart.REVENUE),
    )
    margin = col("direct_margin")
    sort_key = when(col("ranking") == "TOP", -margin).otherwise(margin)

    # Spark applies the row_number limit in each task before the shuffle, so no segment is shuffled in full.
    rank = row_number().over(
        Window.partitionBy("segment", "ranking").orderBy(sort_key, "merchant")
    )
    return (
        merchants.withColumn("ranking", explode(lit(["TOP", "BOTTOM"])))
        .withColumn("place", rank)
        .where(col("place") <= places)
        .select("segment", "ranking", "place", "merchant", "revenue", "direct_margin")
    )


def profit_concentration(
    spark: SparkSession,
    data_dir: str,
    first_period: int = TRAILING_YEAR_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Rank all merchants by direct margin, with deciles and a running total to show where profits and losses lie."""
    tables = Tables(spark, data_dir, first_period, last_period)
    postings = ledger.build_postings(
        tables.detail, ledger.build_margin_terms(tables.terms)
    )
    merchants = ledger.compute_direct_margins(
        postings.where(col("merchant").isNotNull()), ["merchant"]
    )
    ranked = with_running_totals(
        merchants,
        [],
        [desc("direct_margin"), "merchant"],
        {"merchants": lit(1), "margin": col("direct_margin")},
    )
    return ranked.select(
        "merchant",
        col("running_merchants").alias("place"),
        expr("10 * (running_merchants - 1) div total_merchants + 1")
        .cast("int")
        .alias("decile"),
        "direct_margin",
        money("running_margin").alias("running_margin"),
    )


def group_loss_makers(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Return each economic group's loss-making merchants, flagging whether the group is profitable overall."""
    tables = Tables(spark, data_dir, period, period)
    terms = ledger.build_margin_terms(tables.terms)
    options = StatementOptions(period, period)
    postings = build_segment_postings(
        tables.detail, tables.segments, terms, options, with_groups=True
    )
    is_group_member = col("merchant").isNotNull() & (col("economic_group") != NO_GROUP)
    members = checkpoint(
        ledger.compute_direct_margins(
            postings.where(is_group_member), ["economic_group", "merchant"]
        )
    )

    margin = col("direct_margin")
    group_totals = members.groupBy("economic_group").agg(
        count("*").alias("group_members"),
        total(margin).alias("group_margin"),
        total(margin, margin < 0).alias("losses"),
    )
    return lookup_join(
        members.where(margin < 0), group_totals, ["economic_group"]
    ).select(
        *members.columns,
        "group_members",
        "group_margin",
        (col("group_margin") > 0).alias("carried"),
        (margin.cast("double") / col("losses").cast("double")).alias("loss_share"),
    )


def overhead_reallocation(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Reallocate each segment's allocated expenses to its merchants by volume, alongside the booked amounts.

    Uses the largest remainder method: shares are truncated to whole cents and the leftover cents go to the largest
    remainders, so the shares sum exactly to the segment total.
    """
    tables = Tables(spark, data_dir, period, period)
    terms = chart.filter_terms_under(
        tables.terms, chart.ALLOCATED_EXPENSES
    ) + ledger.build_plain_terms("volume")
    merchants = checkpoint(
        build_segment_postings(
            tables.detail, tables.segments, terms, StatementOptions(period, period)
        )
        .groupBy("segment", "merchant")
        .agg(
            ledger.plain_total("volume").alias("volume"),
            ledger.line_total(chart.ALLOCATED_EXPENSES).alias("booked"),
        )
    )
    is_eligible = col("merchant").isNotNull() & (col("volume") > 0)
    pools = merchants.groupBy("segment").agg(
        (total("booked") * 100).cast(WHOLE_NUMBER_TYPE).alias("pool"),
        total("volume", is_eligible).alias("pool_volume"),
    )
    abs_pool_cents = F.abs("pool")
    share = multiply_divide(
        abs_pool_cents, to_millionths(col("volume")), to_millionths(col("pool_volume"))
    )
    shares = (
        lookup_join(merchants.where(is_eligible), pools, ["segment"])
        .withColumn("share", share)
        .select(*merchants.columns, "pool", "share.*")
    )
    ranked = with_running_totals(
        shares,
        ["segment"],
        [desc("remainder"), "merchant"],
        {"place": lit(1), "cents": col("quotient")},
    )
    gets_extra_cent = col("running_place") <= abs_pool_cents - col("total_cents")
    cents = (col("quotient") + gets_extra_cent.cast("int")) * sign("pool")
    return ranked.select(
        *merchants.columns, (cents / 100).cast(CENTS_TYPE).alias("allocated")
    )
