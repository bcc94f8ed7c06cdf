"""Impact of the cutover to the migrated system on the P&L statement and on merchant segments."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from marginbook.business import ACQUIRING, CURRENT_PERIOD, TOLERANCE
from marginbook.functions.amounts import total
from marginbook.functions.tags import depends_on_source_alone
from marginbook.operators import compare, ledger
from marginbook.operators.conform import MERCHANT_KEYS
from marginbook.operators.segments import assign_segment, dedupe_dimension
from marginbook.plans.migration.reconciliation import read_systems
from marginbook.sources import chart, layout
from marginbook.sources.tables import Tables

# Detail columns that are missing from the terminal tables or are dropped when those tables are conformed.
_UNKNOWN_ATTRIBUTES = ("merchant_code", "tax_id", "product", "subproduct")

_ROUTED_HEADING = "2.1"


def reconcile_margin_impact(
    spark: SparkSession, data_dir: str, period: int | None = None
) -> DataFrame:
    """Post both systems to the chart of accounts and return the differing lines with their direct margin impact.

    ``margin_effect`` is the margin gained if the migrated amount replaces the legacy one. Terminal rows have no
    product, service or tax id, so revenue routed by product is reported under its heading, 2.1, and the rest is posted
    as acquiring business with the basic product. ``assumed`` flags the lines affected by these assumptions.
    """
    systems = read_systems(spark, data_dir, period)
    postable_measures = (
        set(layout.TERMINAL_MEASURES)
        .union(layout.DETAIL_RENAMES)
        .difference(layout.BASKET_MEASURES)
    )
    margin_terms = chart.filter_terms_under(
        Tables(spark, data_dir).terms, chart.MARGIN_LINES
    )
    terms = [term for term in margin_terms if term.measure in postable_measures]
    assumed_lines = {
        term.line_code
        for term in terms
        if not all(map(depends_on_source_alone, term.only_if + term.skip_if))
    }
    terms += [
        chart.Term(_ROUTED_HEADING, measure) for measure in layout.BASKET_MEASURES
    ]
    default_columns = dict.fromkeys(_UNKNOWN_ATTRIBUTES, lit(None).cast("string")) | {
        "service": lit(ACQUIRING)
    }
    keys = ["period", "source", "line_code"]

    def build_side_postings(df: DataFrame, is_left: bool) -> DataFrame:
        renamed = df.withColumnsRenamed(
            {name: column for column, name in layout.DETAIL_RENAMES.items()}
        )
        postings = ledger.build_postings(renamed.withColumns(default_columns), terms)
        return postings.select(*keys, "amount", lit(is_left).alias("is_left"))

    is_left = col("is_left")
    difference = col("difference")
    return (
        build_side_postings(systems.left, True)
        .union(build_side_postings(systems.right, False))
        .groupBy(*keys)
        .agg(
            total("amount", is_left).alias("left_amount"),
            total("amount", ~is_left).alias("right_amount"),
        )
        .withColumn("difference", col("left_amount") - col("right_amount"))
        .where(difference != 0)
        .withColumn(
            "margin_effect",
            when(ledger.is_under_headings(chart.REVENUE), -difference).otherwise(
                difference
            ),
        )
        .withColumn("assumed", col("line_code").isin(_ROUTED_HEADING, *assumed_lines))
    )


def reconcile_by_segment(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Count, per source and segment, the merchants that reconcile on every paired measure and are ready for cutover.

    Rows with a null source or an unparseable merchant code are excluded. Segments are looked up by merchant code.
    """
    systems = read_systems(spark, data_dir, period).where(
        ~compare.any_null(MERCHANT_KEYS)
    )
    is_break = (col("measure") != chart.EACH_ROW) & compare.exceeds_tolerance(tolerance)

    # Include the row count measure so that merchants without any amounts still get a row.
    merchant_breaks = (
        compare.net_differences(
            systems.left,
            systems.right,
            MERCHANT_KEYS,
            [*systems.paired, chart.EACH_ROW],
        )
        .groupBy(*MERCHANT_KEYS)
        .agg(
            count_if(is_break).alias("breaks"),
            total(F.abs("difference"), is_break).alias("size"),
        )
    )

    # Each merchant is already aggregated to one row per source, so the join key is not skewed.
    segment_lookup = dedupe_dimension(Tables(spark, data_dir).segments, "merchant_code")
    return (
        merchant_breaks.join(
            segment_lookup.withColumnRenamed("lookup_key", "merchant"),
            "merchant",
            "left",
        )
        .withColumn("segment", assign_segment("segment"))
        .groupBy("period", "source", "segment")
        .agg(
            count("*").alias("merchants"),
            count_if(col("breaks") == 0).alias("agreeing_merchants"),
            F.sum("breaks").alias("breaks"),
            total("size").alias("absolute_difference"),
        )
    )
