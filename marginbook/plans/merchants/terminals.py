"""Allocate merchant profitability to terminals, since the finance detail has no terminal-level breakdown."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, struct, when

from marginbook.business import CURRENT_PERIOD, PARALLEL_RUN_START
from marginbook.functions.amounts import (
    AMOUNT_TYPE,
    to_millionths,
    money,
    multiply_divide,
    sign,
    total,
)
from marginbook.operators import ledger
from marginbook.operators.conform import MERCHANT_KEYS, TERMINAL_KEYS, conform_migrated
from marginbook.operators.filters import scan_periods
from marginbook.operators.joins import null_safe_join, salted_join
from marginbook.operators.reshape import collect_amount_map, sum_measures
from marginbook.sources import chart, layout
from marginbook.sources.publishing import export_result, sized_by_period
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder, staged

_METRIC_COLUMNS = ("revenue", "direct_margin")

# Allocation basis that gives every terminal a weight of 1. An account's row count is allocated on this basis, which
# ensures that all of its terminals appear in the output.
_EQUAL_SPLIT_BASIS = ledger.plain_line_code(chart.EACH_ROW)


def terminal_profitability(
    spark: SparkSession,
    data_dir: str,
    first_period: int = PARALLEL_RUN_START,
    last_period: int = CURRENT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Allocate each merchant's revenue and direct margin to its migrated terminals, publish them and read them back.

    Each measure's contribution is weighted by the absolute value of each terminal's total for that measure, falling
    back to volume and then to an equal split. Shares are truncated to four decimals and the remainder goes to the
    terminal with the largest weight, so the rows for a period, source and merchant sum exactly to its ``merchant_pnl``.
    A merchant with no terminals has its full amounts assigned to a null terminal.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    terms = ledger.build_margin_terms(tables.terms)
    migrated = conform_migrated(tables.migrated)
    weights = staged(
        _compute_terminal_weights(
            migrated, {"volume", *(term.measure for term in terms)}
        )
    )
    postings = ledger.build_postings(tables.detail, terms)
    contributions = staged(
        _with_allocation_pools(_compute_measure_contributions(postings), weights)
    )

    # The top-weighted terminal starts with the full amount and is debited every share, leaving it with the remainder.
    weighted_contributions = salted_join(
        weights, contributions, [*MERCHANT_KEYS, "basis"]
    ).where(col("pool").isNotNull())
    shares = weighted_contributions.select(
        *TERMINAL_KEYS,
        "heaviest",
        *[_allocated_share(col(name)).alias(name) for name in _METRIC_COLUMNS],
    )
    credit_cols = [col(name) for name in _METRIC_COLUMNS]
    debit_cols = [-col(name) for name in _METRIC_COLUMNS]
    transfers = stack(lit(2), "terminal", *credit_cols, "heaviest", *debit_cols).alias(
        "terminal", *_METRIC_COLUMNS
    )
    by_terminal = (
        shares.select(*MERCHANT_KEYS, transfers)
        .union(contributions.select(*MERCHANT_KEYS, "heaviest", *_METRIC_COLUMNS))
        .groupBy(*TERMINAL_KEYS)
        .agg(*[total(name).alias(name) for name in _METRIC_COLUMNS])
    )
    folder = output_folder(spark, output_dir, "terminal_profitability")
    published_df = export_result(
        sized_by_period(by_terminal),
        folder,
        covering=range(first_period, last_period + 1),
    )
    return scan_periods(published_df, first_period, last_period)


def _compute_terminal_weights(migrated: DataFrame, measures: set[str]) -> DataFrame:
    """Compute each terminal's positive ``weight`` for each allocation ``basis``."""
    renamed_df = migrated.withColumnsRenamed(
        {name: column for column, name in layout.DETAIL_RENAMES.items()}
    )
    bases = [*sorted(measures.intersection(renamed_df.columns)), chart.EACH_ROW]
    terminal_totals = sum_measures(renamed_df, TERMINAL_KEYS, bases)
    is_row_count = col("measure") == chart.EACH_ROW
    return terminal_totals.where(col("amount") != 0).select(
        *TERMINAL_KEYS,
        when(is_row_count, _EQUAL_SPLIT_BASIS).otherwise(col("measure")).alias("basis"),
        money(when(is_row_count, 1).otherwise(F.abs("amount"))).alias("weight"),
    )


def _compute_measure_contributions(postings: DataFrame) -> DataFrame:
    """Compute each measure's contribution to revenue and direct margin per period, source and merchant."""
    measure = (
        when(col("line_code") == _EQUAL_SPLIT_BASIS, _EQUAL_SPLIT_BASIS)
        .otherwise(col("measure"))
        .alias("measure")
    )
    return ledger.compute_direct_margins(
        postings, [*MERCHANT_KEYS, measure], revenue=ledger.line_total(chart.REVENUE)
    )


def _with_allocation_pools(contributions: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the allocation ``basis``, its total weight (``pool``) and its top-weighted terminal (``heaviest``)."""
    top_terminal = F.min(struct(-col("weight"), "terminal"))["terminal"]
    pools = (
        weights.groupBy(*MERCHANT_KEYS, "basis")
        .agg(F.sum("weight").alias("pool"), top_terminal.alias("heaviest"))
        .groupBy(*MERCHANT_KEYS)
        .agg(
            collect_amount_map("basis", struct("basis", "pool", "heaviest")).alias(
                "pools"
            )
        )
    )
    selected_pool = coalesce(
        *[
            col("pools")[basis]
            for basis in (col("measure"), "volume", _EQUAL_SPLIT_BASIS)
        ]
    )
    joined = null_safe_join(contributions, pools, MERCHANT_KEYS, "left")
    return joined.withColumn("chosen", selected_pool).select(
        *MERCHANT_KEYS, *_METRIC_COLUMNS, "chosen.*"
    )


def _allocated_share(amount: Column) -> Column:
    scaled_share = multiply_divide(
        to_millionths(F.abs(amount)),
        to_millionths(col("weight")),
        to_millionths(col("pool")) * 100,
    )
    # Skip the calculation for a pool with a single terminal, which receives the full amount as the remainder.
    is_split = (amount != 0) & (col("weight") < col("pool"))
    return money(
        when(
            is_split,
            (scaled_share["quotient"] * sign(amount) / 10**4).cast(AMOUNT_TYPE),
        )
    )
