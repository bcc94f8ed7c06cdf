"""Checks that the chart of accounts posts every amount exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import total
from marginbook.functions.periods import period_to_year
from marginbook.functions.products import product_key
from marginbook.operators import ledger
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.layout import BASKET_MEASURES
from marginbook.sources.tables import Tables


def chart_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Report amounts posted to no numbered line or to more than one, by period, source and measure."""
    tables = Tables(spark, data_dir, first_period, last_period)
    terms = [
        term
        for term in tables.terms
        if "0" <= term.line_code[:1] <= "9" and term.measure != EACH_ROW
    ]
    compiled_terms = ledger.CompiledTerms(tables.detail, terms)

    # Rows with the same period and tags match the same terms, so pre-aggregate them before counting matches.
    keys = ["period", "source", *compiled_terms.tags.columns, "measure_id", "measure"]
    aggregated_df = (
        compiled_terms.entries().groupBy(*keys).agg(F.sum("amount").alias("amount"))
    )
    match_counts_df = (
        compiled_terms.match(aggregated_df, "left")
        .groupBy(*aggregated_df.columns)
        .agg(count("line_code").alias("uses"))
    )
    match_count = col("uses")
    return (
        match_counts_df.groupBy("period", "source", "measure")
        .agg(
            total("amount", match_count == 0).alias("unbooked"),
            total("amount", match_count == 1).alias("booked_once"),
            total("amount", match_count > 1).alias("booked_again"),
        )
        .where((col("unbooked") != 0) | (col("booked_again") != 0))
    )


def processing_revenue_routes(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Report the lines each product's revenue is posted to, by year. Unmatched revenue is labeled ``UNROUTED``."""
    tables = Tables(spark, data_dir, first_period, last_period)
    routing_terms = [term for term in tables.terms if term.measure in BASKET_MEASURES]
    detail = tables.detail.withColumn("product_key", product_key(tables.rules))
    compiled_terms = ledger.CompiledTerms(detail, routing_terms, BASKET_MEASURES)
    return (
        compiled_terms.match(compiled_terms.entries().where(col("amount") != 0), "left")
        .fillna("UNROUTED", ["line_code"])
        .groupBy(
            period_to_year(col("period")).alias("year"), "product_key", "line_code"
        )
        .agg(
            count("*").alias("bookings"), total(ledger.signed_amount()).alias("amount")
        )
    )
