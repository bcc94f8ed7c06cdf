"""Approximate counts of merchants and legal entities. Only sketches are shuffled, never the raw keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.periods import month_index, month_index_to_period
from marginbook.operators.filters import scan_months
from marginbook.operators.segments import with_party_keys
from marginbook.sources.tables import Tables

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14

# Number of intermediate groups in the two-stage merge, so no single task has to merge every partition's sketch.
_MERGE_GROUPS = 256


def approx_active_merchants(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Estimate distinct transacting merchants per source, for each month and its trailing 12-month window."""
    detail = with_party_keys(
        scan_months(Tables(spark, data_dir, first_period, last_period).detail)
    )
    monthly_sketches = (
        detail.where((col("txns") > 0) & col("merchant").isNotNull())
        .groupBy("period", "source")
        .agg(hll_sketch_agg("merchant", _HLL_PRECISION).alias("sketch"))
    )
    month_offset = col("months_on")
    return (
        monthly_sketches.withColumn("months_on", explode(sequence(lit(0), lit(11))))
        .groupBy(
            month_index_to_period(month_index(col("period")) + month_offset).alias(
                "period"
            ),
            "source",
        )
        .agg(
            F.max(when(month_offset == 0, hll_sketch_estimate("sketch"))).alias(
                "month_merchants"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_merchants"),
        )
        .where(col("month_merchants").isNotNull())
    )


def approx_heavy_tax_ids(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return heavy hitters: legal entities with more than ``1 / one_in`` of the detail rows, with estimated counts.

    Entities below half that threshold are never reported, and the count error is at most a quarter of the threshold.
    """
    tax_numbers = (
        with_party_keys(Tables(spark, data_dir).detail).select("tax_number").dropna()
    )

    # The frequent-items sketch's error is less than 3 / max_items_tracked of the total row count.
    max_items_tracked = 12 * one_in
    partial_sketches = tax_numbers.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(tax_number, {max_items_tracked})").alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )

    # Group by a constant so that empty input, which has no sketches to combine, returns no rows.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")), "total_rows"
        )
        .where(col("count") * (4 * one_in) >= col("total_rows") * 3)
        .toDF("tax_number", "estimated_rows", "total_rows")
    )
