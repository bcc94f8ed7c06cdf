"""Data quality checks for the product codes used to route processing revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marginbook.functions.amounts import total
from marginbook.functions.products import product_key, raw_key
from marginbook.sources.tables import Tables

# Products with a dedicated revenue line, and the default period to check.
ROUTED_PRODUCTS = (
    *(f"VT-{variant}" for variant in range(1, 7)),
    *(f"VD-{variant}" for variant in range(10)),
    *(f"VF-{variant}" for variant in range(1, 4)),
    *(f"VV-{variant}" for variant in range(1, 4)),
    *("VL-1", "VP-0", "PS-CP", "MC-4"),
)
CATALOG_CHECK_PERIOD = 202605


def orphan_products(
    spark: SparkSession,
    data_dir: str,
    period: int = CATALOG_CHECK_PERIOD,
    watched: Sequence[str] = ROUTED_PRODUCTS,
) -> DataFrame:
    """Find ``watched`` products sold in the period but missing from the catalog. An empty result means the check passed."""
    tables = Tables(spark, data_dir, period, period)
    join_key = raw_key().alias("raw_key")
    sales_df = tables.detail.where(raw_key().isin(*watched))
    product_counts_df = sales_df.groupBy(join_key).agg(count("*").alias("detail_rows"))
    return product_counts_df.join(
        tables.catalog.select(join_key), "raw_key", "left_anti"
    )


def product_key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source, product and subproduct to its canonical product key, with row count, period range and volume."""
    tables = Tables(spark, data_dir)
    return tables.detail.groupBy(
        "source",
        "product",
        "subproduct",
        product_key(tables.rules).alias("product_key"),
    ).agg(
        count("*").alias("detail_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        total("volume").alias("volume"),
    )
