"""Raw and canonical product keys of a detail row."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, trim, when

from marginbook.business import SUB
from marginbook.business_rules import BusinessRules

BLANK_PRODUCTS = ("", "0")


def raw_key() -> Column:
    """Concatenate the stored product and subproduct with a hyphen. Null if either is null."""
    return concat("product", lit("-"), "subproduct")


def product_key(rules: BusinessRules) -> Column:
    """Build the canonical ``family-variant`` key used to route revenue, or null if it cannot be determined.

    A row without a product defaults to its business's basic product, provided its source is not null. ``rules``
    defines the basic, generic and renumbered products, and the product overrides by tax id. If a key has several
    renumberings, the latest one in effect for the row's period applies.
    """
    source = col("source")
    product = col("product")
    subproduct = col("subproduct")
    basic_family, basic_variant, basic_subproduct = (
        when(source == SUB, subsidiary).when(source != SUB, acquirer)
        for acquirer, subsidiary in zip(rules.acquirer_basic, rules.subsidiary_basic)
    )
    renumberings = sorted(rules.renumberings, reverse=True)
    is_blank = product.isNull() | product.isin(*BLANK_PRODUCTS)

    family = coalesce(
        when(is_blank | (subproduct == basic_subproduct), basic_family), product
    )
    specific_variant = coalesce(
        when(is_blank, basic_variant),
        *[
            when((raw_key() == key) & (col("period") >= since), new)
            for key, since, new in renumberings
        ],
        subproduct,
    )
    is_generic = subproduct.isin(*rules.generic_subproducts) | (
        (subproduct == "") & (product != "")
    )
    variant = when(is_generic, product).otherwise(specific_variant)
    normalized_key = concat(trim(family), lit("-"), trim(variant))
    overrides = rules.fixed_products.items()
    return coalesce(
        *[when(col("tax_id") == tax_id, key) for tax_id, key in overrides],
        normalized_key,
    )
