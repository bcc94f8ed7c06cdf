"""Cleaning and validation of the detail table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from marginbook.business import CURRENT_PERIOD, HISTORY_START, SOURCES, SUB, TOLERANCE
from marginbook.business_rules import BusinessRules
from marginbook.functions.amounts import (
    AMOUNT_TYPE,
    PROFILE_AMOUNT_TYPE,
    money,
    sum_amounts,
    total,
)
from marginbook.functions.codes import (
    is_sponsored,
    parse_numeric_key,
    resolve_merchant_key,
)
from marginbook.functions.periods import is_plausible_period, plausible_period_or_zero
from marginbook.functions.products import product_key
from marginbook.functions.tags import build_tag_conditions
from marginbook.operators import compare
from marginbook.operators.filters import drop_immaterial, filter_sources, scan_periods
from marginbook.operators.reshape import to_long, apply_with_packed_columns
from marginbook.operators.segments import classify, with_party_keys
from marginbook.sources.layout import DETAIL
from marginbook.sources.publishing import PublishedTable, export_result
from marginbook.sources.schema import exact_columns, find_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder

OK = "OK"


def enriched_detail(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all detail rows with normalized keys, segment and economic group; read back their keys and volume."""
    tables = Tables(spark, data_dir, first_period, last_period)
    detail = tables.detail

    def enrich(df: DataFrame) -> DataFrame:
        key_columns = {
            "reporting_merchant": resolve_merchant_key(tables.rules),
            "product_key": product_key(tables.rules),
        }
        keyed_df = with_party_keys(df).withColumns(key_columns)
        classified_df = classify(keyed_df, tables.segments, with_groups=True)
        return tables.grouped_by_period(
            DETAIL, classified_df.select(*keyed_df.columns, "segment", "economic_group")
        )

    enriched_df = apply_with_packed_columns(
        detail, find_measures(detail.schema), enrich
    )
    output_path = output_folder(spark, output_dir, "enriched_detail")
    published_df = export_result(
        enriched_df, output_path, covering=range(first_period, last_period + 1)
    )
    return scan_periods(published_df, first_period, last_period).select(
        *(
            "period",
            "source",
            "merchant_code",
            "merchant",
            "reporting_merchant",
            "tax_number",
        ),
        *("product_key", "segment", "economic_group", col("volume").cast(AMOUNT_TYPE)),
    )


def detail_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the detail rows partitioned by validation outcome and month, and return row counts and totals per outcome.

    The outcome is ``OK`` or the first failed check, in this order: period, source, merchant, tax ID, sponsored code,
    product. Valid and quarantined rows are overwritten together, in a single scan and a single commit.
    """
    tables = Tables(spark, data_dir)
    validated_df = tables.grouped_by_period(DETAIL, tables.detail).withColumns(
        {
            "outcome": _validation_status(tables.rules),
            "month": plausible_period_or_zero(col("period")),
        }
    )
    output_table = PublishedTable(
        spark,
        output_folder(spark, output_dir, "detail_quarantine"),
        ["outcome", "month"],
    )
    output_table.replace_all(validated_df)
    by_outcome = output_table.read().groupBy("period", "outcome")
    return by_outcome.agg(
        count("*").alias("detail_rows"),
        total("volume").alias("volume"),
        total("net_commission").alias("net_commission"),
    )


def invalid_key_amounts(
    spark: SparkSession, data_dir: str, excluded_sources: Sequence[str] = (SUB,)
) -> DataFrame:
    """Sum the amounts of rows whose merchant code cannot be parsed as a number, by period and measure."""
    detail = filter_sources(
        Tables(spark, data_dir).detail, excluded_sources, exclude=True
    )
    invalid_df = detail.where(parse_numeric_key("merchant_code").isNull())
    return drop_immaterial(
        to_long(invalid_df, ["period"], find_measures(detail.schema))
        .groupBy("period", "measure")
        .agg(
            F.sum("amount").cast(PROFILE_AMOUNT_TYPE).alias("amount"),
            count("*").alias("filled_rows"),
        )
    )


def commission_split_check(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Find merchants with rows whose gross or net commission differs from the sum of its six card-type splits."""
    detail = Tables(spark, data_dir).detail

    def split_difference(kind: str) -> Column:
        column_names = [
            f"{kind}_commission",
            *(f"{kind}_split_{card_type}" for card_type in range(1, 7)),
        ]
        commission, *splits = exact_columns(detail.schema, column_names)
        return (money(commission) - sum_amounts(splits)).alias(kind)

    keys = ["period", "merchant"]
    kinds = ["gross", "net"]
    differences_df = (
        with_party_keys(detail)
        .select(*keys, *map(split_difference, kinds))
        .unpivot(keys, kinds, "kind", "gap")
    )
    return (
        drop_immaterial(differences_df, tolerance, "gap")
        .groupBy(*keys, "kind")
        .agg(
            count("*").alias("failing_rows"),
            total("gap").alias("total_gap"),
            F.max(F.abs("gap")).alias("largest_gap"),
        )
    )


def sponsor_elimination_check(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Find merchants whose sponsor volume eliminated on consolidation differs from the subsidiary's own volume."""
    tables = Tables(spark, data_dir, first_period, last_period)
    tag_conditions = build_tag_conditions(tables.rules)
    is_sponsor, is_subsidiary = (
        tag_conditions[name].eqNullSafe(True)
        for name in ("sponsor_own", "sub_acquiring")
    )
    merchant = parse_numeric_key(
        when(is_sponsor, col("sponsored_code")).otherwise(col("merchant_code"))
    )
    sponsor_volume = col("sponsor_volume")
    sub_volume = col("sub_volume")
    return (
        tables.detail.where(is_sponsor | is_subsidiary)
        .groupBy("period", merchant.alias("merchant"))
        .agg(
            F.sum(when(is_sponsor, money("volume"))).alias("sponsor_volume"),
            F.sum(when(is_subsidiary, money("volume"))).alias("sub_volume"),
        )
        .withColumn("difference", money(sponsor_volume) - money(sub_volume))
        .where(compare.exceeds_tolerance(tolerance))
        .withColumn(
            "status",
            when(sub_volume.isNull(), "SPONSOR_ONLY")
            .when(sponsor_volume.isNull(), "SUB_ONLY")
            .otherwise(compare.DIFFERENT),
        )
    )


def _validation_status(rules: BusinessRules) -> Column:
    checks = {
        "BAD_PERIOD": is_plausible_period(col("period")),
        "BAD_SOURCE": col("source").isin(*SOURCES),
        "BAD_MERCHANT": parse_numeric_key("merchant_code").isNotNull(),
        "BAD_TAX_ID": parse_numeric_key("tax_id").isNotNull(),
        "BAD_SPONSORED_CODE": ~is_sponsored(rules)
        | parse_numeric_key("sponsored_code").isNotNull(),
        "BAD_PRODUCT": product_key(rules).isNotNull(),
    }
    return coalesce(
        *[
            when(~is_valid.eqNullSafe(True), error_code)
            for error_code, is_valid in checks.items()
        ],
        lit(OK),
    )
