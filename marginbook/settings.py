"""Library-specific Spark config keys and defaults. They apply to every job in a session, keeping reports consistent."""

from pyspark.sql import SparkSession

from marginbook import business

BROADCAST_BYTES = "spark.marginbook.broadcastBytes"
ROWS_PER_SALT = "spark.marginbook.rowsPerSalt"
ROWS_PER_TASK = "spark.marginbook.rowsPerTask"
SPONSOR_TAX_IDS = "spark.marginbook.sponsorTaxIds"
FIXED_PRODUCTS = "spark.marginbook.fixedProducts"
ACQUIRER_BASIC = "spark.marginbook.acquirerBasicProduct"
SUBSIDIARY_BASIC = "spark.marginbook.subsidiaryBasicProduct"
GENERIC_SUBPRODUCTS = "spark.marginbook.genericSubproducts"
RENUMBERED_PRODUCTS = "spark.marginbook.renumberedProducts"
ABSENT_MEASURES = "spark.marginbook.absentMeasures"
LOOSE_CODES = "spark.marginbook.looseCodes"

TUNING_DEFAULTS = {
    BROADCAST_BYTES: str(128 * 2**20),
    ROWS_PER_SALT: "250000",
    ROWS_PER_TASK: "50000",
}
BUSINESS_DEFAULTS = {
    SPONSOR_TAX_IDS: business.SPONSOR_TAX_ID,
    FIXED_PRODUCTS: business.FIXED_PRODUCT,
    ACQUIRER_BASIC: business.ACQUIRER_BASIC,
    SUBSIDIARY_BASIC: business.SUBSIDIARY_BASIC,
    GENERIC_SUBPRODUCTS: business.GENERIC_SUBPRODUCT,
    RENUMBERED_PRODUCTS: business.RENUMBERED_PRODUCT,
    ABSENT_MEASURES: "",
    LOOSE_CODES: "",
}


def number(spark: SparkSession, name: str) -> int:
    """Return a tuning setting as an integer, falling back to its default."""
    return int(spark.conf.get(name, TUNING_DEFAULTS[name]))
