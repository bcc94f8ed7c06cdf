"""Business constants shared across jobs."""

from decimal import Decimal

# Sources: the acquirer, its payment-facilitator subsidiary, and third-party processing.
CORE = "CORE"
SUB = "SUB"
PROC = "PROC"
SOURCES = (CORE, SUB, PROC)

# The sponsor is the merchant under which the subsidiary's transactions are duplicated in the acquirer's data.
SPONSOR_TAX_ID = "90000000001"
SPONSOR_MERCHANT = 700000001
SPONSOR_TERMINAL = "0000000001"

# Product override, as TAX_ID=PRODUCT_KEY: all rows of this legal entity map to a single product.
FIXED_PRODUCT = "90000000002=VL-5"

# Each business's basic (default) product: its family, its variant, and the subproduct that implies the family.
ACQUIRER_BASIC = "BS,BP,BP"
SUBSIDIARY_BASIC = "PK,BA,PR"

# Placeholder subproduct code that refers to the product itself.
GENERIC_SUBPRODUCT = "20"

# A product renumbering, as RAW_KEY@FIRST_PERIOD=NEW_VARIANT.
RENUMBERED_PRODUCT = "VD-2@202401=8"

# String columns that are matched against codes: those that determine a detail row's postings, then the full set.
POSTING_CODES = ("source", "service", "product", "subproduct", "tax_id")
CODE_COLUMNS = (*POSTING_CODES, "source_flag", "terminal")

ACQUIRING = "ACQUIRING"
NON_ACQUIRING_SERVICES = ("LOANS", "TOPUPS")

# The source flag of the dimension rows used to classify merchants, and constant labels that need no lookup.
OWN_SOURCE_FLAG = "N"
SUB_SEGMENT = "10.SUB"
NO_GROUP = "-"

# Default reporting calendar, as yyyymm. Every job takes its periods as options.
CURRENT_PERIOD = 202608
PARALLEL_RUN_START = 202605
YEAR_START = 202601
TRAILING_YEAR_START = 202509
COMPARABLE_START = 202401
HISTORY_START = 202309

# Two amounts match if they differ by at most TOLERANCE; a difference above MATERIAL_DIFFERENCE is material.
TOLERANCE = Decimal("0.01")
MATERIAL_DIFFERENCE = Decimal(1)
