"""Estimate the unit costs of card network fees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, try_divide, when

from marginbook.business import COMPARABLE_START, CURRENT_PERIOD
from marginbook.operators import ledger
from marginbook.operators.filters import exclude_subsidiary
from marginbook.operators.joins import lookup_join
from marginbook.operators.statement import StatementOptions, build_segment_postings
from marginbook.sources import chart
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint

# Ratios whose relative difference is below this are equal up to floating-point rounding.
_COLLINEARITY_TOLERANCE = 1e-15


def scheme_fee_model(
    spark: SparkSession,
    data_dir: str,
    first_period: int = COMPARABLE_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Fit a least-squares regression of merchants' monthly network fees on volume and transactions, per segment.

    Both unit costs are null if all observations have the same average ticket, as the predictors are then collinear.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    terms = chart.filter_terms_under(
        tables.terms, chart.ACQUIRING_FEES
    ) + ledger.build_plain_terms("volume", "txns")
    options = StatementOptions(first_period, last_period)
    volume = col("volume")
    txns = col("txns")
    fees = col("fees")
    observations = checkpoint(
        build_segment_postings(
            exclude_subsidiary(tables.detail), tables.segments, terms, options
        )
        .groupBy("segment", "period", "merchant")
        .agg(
            ledger.plain_total("volume").cast("double").alias("volume"),
            ledger.plain_total("txns").cast("double").alias("txns"),
            ledger.line_total(chart.ACQUIRING_FEES).cast("double").alias("fees"),
        )
        .where(col("merchant").isNotNull() & (volume > 0))
        .drop("period", "merchant")
    )

    # One very large merchant causes catastrophic cancellation in the normal equations. To avoid this, first regress
    # transactions and fees on volume, then regress the fee residuals on the transaction residuals.
    txns_per_volume = txns / volume
    volume_slopes = observations.groupBy("segment").agg(
        (F.sum(txns * volume) / F.sum(volume * volume)).alias("txns_slope"),
        (F.sum(fees * volume) / F.sum(volume * volume)).alias("fees_slope"),
        (
            F.max(txns_per_volume) - F.min(txns_per_volume)
            > _COLLINEARITY_TOLERANCE * F.max(F.abs(txns_per_volume))
        ).alias("unique"),
    )
    txns_residual = txns - col("txns_slope") * volume
    fees_residual = fees - col("fees_slope") * volume
    per_txn = when(
        first("unique"),
        try_divide(
            F.sum(txns_residual * fees_residual), F.sum(txns_residual * txns_residual)
        ),
    )
    return (
        lookup_join(observations, checkpoint(volume_slopes), ["segment"])
        .groupBy("segment")
        .agg(
            count("*").alias("observations"),
            (first("fees_slope") - first("txns_slope") * per_txn).alias("per_volume"),
            per_txn.alias("per_txn"),
        )
    )
