"""Coverage and duplicate-key checks for the merchant dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from marginbook.business import CURRENT_PERIOD, HISTORY_START, SUB
from marginbook.functions.amounts import money, total
from marginbook.functions.codes import parse_numeric_key
from marginbook.operators.segments import (
    classify,
    dedupe_dimension,
    filter_merchant_dimension,
    with_party_keys,
)
from marginbook.sources.tables import Tables


def segment_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated merchant code and tax ID lookups used by reports, flagging keys with conflicting rows."""
    dimension = Tables(spark, data_dir).segments
    has_conflict = (F.min("segment") != F.max("segment")) | (
        F.min("economic_group") != F.max("economic_group")
    )
    aggregations = count("*").alias("dimension_rows"), has_conflict.eqNullSafe(
        True
    ).alias("conflicting")
    by_code, by_tax_id = (
        dedupe_dimension(dimension, key_column, *aggregations).select(
            lit(key_column).alias("lookup"), "*"
        )
        for key_column in ("merchant_code", "tax_id")
    )
    return by_code.union(by_tax_id)


def segment_match_coverage(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Summarize rows and volume by segment match type (merchant code, tax ID or none), counting lookup conflicts."""
    tables = Tables(spark, data_dir, first_period, last_period)
    code_segment = col("code_segment")
    tax_segment = col("tax_segment")
    matched_by = (
        when(col("source") == SUB, "SUB")
        .when(code_segment.isNotNull(), "CODE")
        .when(tax_segment.isNotNull(), "TAX_ID")
        .otherwise("NONE")
    )
    return (
        classify(with_party_keys(tables.detail), tables.segments)
        .groupBy("period", "source", matched_by.alias("matched_by"))
        .agg(
            count("*").alias("detail_rows"),
            count_distinct("merchant").alias("merchants"),
            count_if(code_segment != tax_segment).alias("disagreeing_rows"),
            total("volume").alias("volume"),
        )
    )


def segment_join_inflation(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD
) -> DataFrame:
    """Measure how much join fan-out inflates totals when using distinct dimension rows instead of one per merchant."""
    tables = Tables(spark, data_dir, period, period)
    merchant = parse_numeric_key("merchant_code").alias("merchant")
    measures = ["volume", "net_commission"]
    sums = [total(name).alias(name) for name in measures]
    key_counts_df = (
        filter_merchant_dimension(tables.segments)
        .distinct()
        .groupBy(merchant)
        .agg(count("*").alias("copies"))
    )
    return (
        tables.detail.groupBy("source", merchant)
        .agg(count("*").alias("rows"), *sums)
        .join(key_counts_df, "merchant", "left")
        .fillna(1, ["copies"])
        .groupBy("source", "copies")
        .agg(F.sum("rows").alias("detail_rows"), *sums)
        .withColumns(
            {
                f"excess_{name}": money(col(name) * (col("copies") - 1))
                for name in measures
            }
        )
    )
