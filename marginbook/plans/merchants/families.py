"""Group related merchant codes into families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    when,
)

from marginbook.business import NO_GROUP
from marginbook.operators.components import connected_components, build_star_edges
from marginbook.operators.joins import lookup_join
from marginbook.operators.segments import with_party_keys
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint


def merchant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each merchant to a family: the connected component linked by shared tax numbers or economic groups.

    The family ID is the lowest merchant ID in the component.
    """
    merchants = with_party_keys(Tables(spark, data_dir).segments).where(
        col("merchant").isNotNull()
    )
    group = col("economic_group")
    link_keys = array(
        concat(lit("tax "), col("tax_number")),
        when(~group.isin("", NO_GROUP), concat(lit("group "), group)),
    )
    merchant_links = merchants.select(
        "merchant", explode(link_keys).alias("tie")
    ).where(col("tie").isNotNull())
    components = connected_components(build_star_edges(merchant_links, ["tie"]))

    merchant_tax_numbers = merchants.select("merchant", "tax_number").distinct()
    merchant_components = checkpoint(
        lookup_join(merchant_tax_numbers, components, ["merchant"]).withColumn(
            "component", coalesce("component", "merchant")
        )
    )
    families = merchant_components.groupBy("component").agg(
        F.min("merchant").alias("family"),
        count_distinct("merchant").alias("family_merchants"),
        count_distinct("tax_number").alias("family_tax_ids"),
    )
    return lookup_join(
        merchant_components.select("merchant", "component").distinct(),
        families,
        ["component"],
    ).drop("component")
