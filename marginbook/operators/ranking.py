"""Ranks, running totals and exact quantiles for groups that are too large for one task.

A window function processes each group in a single task, which causes skew: one segment can hold a third of all
merchants. Here the rows are range-partitioned into sorted blocks instead, so windows only run within a block and over
the per-block totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
)

from marginbook.sources.workspace import checkpoint


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """For each named value, add its cumulative sum as ``running_<name>`` and its group total as ``total_<name>``.

    ``order_by`` must be unique within a group. Pass the constant 1 as a value to get the rank and group size.
    """
    # Range boundaries come from sampling, so checkpoint to give both reads below the same blocks.
    blocks_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    blocks_df = blocks_df.withColumns(
        {f"_{name}": value for name, value in values.items()}
    )
    block_keys = [*keys, "_block"]

    # Without keys, all rows form a single group. This window only sees one row per block.
    group_window = Window.partitionBy(*keys or [col("_block") < 0])
    preceding_blocks_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    headers_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in values])
        .select(
            *block_keys,
            lit(True).alias("_header"),
            *[
                F.sum(f"_{name}").over(preceding_blocks_window).alias(f"_before_{name}")
                for name in values
            ],
            *[
                F.sum(f"_{name}").over(group_window).alias(f"_total_{name}")
                for name in values
            ],
        )
    )

    # A header row sorts first in each block and supplies the sum of the preceding blocks, which avoids a join.
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(desc("_header"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_inputs = {
        f"running_{name}": coalesce(f"_{name}", f"_before_{name}") for name in values
    }
    sum_inputs |= {f"total_{name}": col(f"_total_{name}") for name in values}
    return (
        blocks_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in sum_inputs.items()
            }
        )
        .where(col("_header").isNull())
        .select(*df.columns, *sum_inputs)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return, per key and ``percent``, the lowest value with at least that percentage of rows at or below it."""
    frequencies_df = df.groupBy(*keys, value_col).count()
    cumulative_df = with_running_totals(
        frequencies_df, keys, [value_col], {"rows": col("count")}
    )
    count_below = col("running_rows") - col("count")
    count_at_or_below = col("running_rows")

    def contains_percentile(percentile: Column) -> Column:
        target = percentile * col("total_rows")
        return (count_below * 100 < target) & (target <= count_at_or_below * 100)

    return cumulative_df.select(
        *keys,
        explode(F.filter(lit(list(percentiles)), contains_percentile)).alias("percent"),
        value_col,
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median per key as ``output_col``, using the lower middle value when the row count is even."""
    return exact_quantiles(df, keys, value_col, [50]).select(
        *keys, col(value_col).alias(output_col)
    )


def with_run_ids(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run``, an ID shared by a key's consecutive months (gaps and islands). Expects one row per key and ``month``."""
    return monthly_df.withColumn(
        "run",
        col("month") - row_number().over(Window.partitionBy(*keys).orderBy("month")),
    )
