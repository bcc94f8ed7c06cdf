"""Declared schemas of the input tables.

Batch jobs validate key columns against these definitions and infer the measures from the files. Streaming jobs can
start before any file has arrived, so they read with the full schemas defined here.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def expand_measure_names(patterns: str) -> tuple[str, ...]:
    """Expand a whitespace-separated list of measure names, where ``x:3`` is shorthand for ``x_1 x_2 x_3``."""
    names = []
    for pattern in patterns.split():
        prefix, _, count = pattern.partition(":")
        names += (
            [f"{prefix}_{number}" for number in range(1, int(count) + 1)]
            if count
            else [prefix]
        )
    return tuple(names)


def _fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


DETAIL = "merchant_profit"
SEGMENTS = "merchant_segments"
CATALOG = "product_catalog"
LEGACY = "terminal_legacy"
MIGRATED = "terminal_migrated"
ACCOUNT_LINES = "account_lines"
ACCOUNT_TERMS = "account_terms"

MIGRATED_PREFIX = "lake_"
PERIOD_COLUMNS = {DETAIL: "period", LEGACY: "period", MIGRATED: "lake_period"}

# Terminal measures that exist in only one system, and irregular column names that need an explicit mapping.
LEGACY_ONLY = ("cost_mailing",)
MIGRATED_ONLY = ("cost_transfers",)
LEGACY_RENAMES = {"t_interch": "interchange", "revmenbership": "rev_membership"}
DETAIL_RENAMES = {"rev_menbership": "rev_membership"}

_FLOAT_COMMISSIONS = expand_measure_names("""
    commission_billed commission_own commission_own_first issuer_share_total issuer_share_domestic issuer_share_foreign
""")
COMMISSION_MEASURES = (
    expand_measure_names("gross_commission net_commission gross_split:6 net_split:6")
    + _FLOAT_COMMISSIONS
)
HEADLINE_MEASURES = expand_measure_names("volume txns gross_commission net_commission")

# Revenue measures that are booked by product.
BASKET_MEASURES = expand_measure_names("rev_basket:5")

# Measures shared by the detail and terminal tables: activity, network fees, revenue, costs and miscellaneous.
_COMMON_MEASURES = COMMISSION_MEASURES + expand_measure_names("""
    volume volume_foreign txns vas_txns vas_volume billable_terminals screenings_pre screenings_post

    fee_a_fixed:10 fee_a_band:14 fee_a_foreign:25 fee_a_domestic:21 fee_a_general:3
    fee_b_fixed:14 fee_b_band:44 fee_b_foreign:14 fee_b_domestic:14 fee_b_general:5
    fee_retry:3 fee_fine:2 fee_integrity:2 fee_subscription:2 fee_annual:2 fee_push:13 fee_conversion:5

    rev_acquiring:5 rev_collection:3 rev_processing:6 rev_basket:5 rev_loans rev_topups rev_topups_sub
    rev_topups_core rev_signup:2 rev_service:17 rev_rental:2 rev_conversion rev_maintenance:3

    cost_authentication:2 cost_processing:3 cost_topups cost_topups_sub cost_topups_core cost_service:7
    cost_affiliation:9 cost_merchant:7 cost_staff:6 cost_field:19 cost_install cost_install_express cost_platform:2
    cost_online:9 cost_depreciation:7 cost_disputes cost_calls:3 chargebacks bad_debt cost_marketing:4

    foreign_adjustment:4 conversion_discount network_contribution retired:3
""")
DETAIL_MEASURES = _COMMON_MEASURES + expand_measure_names("""
    movement status issuershare_foreign rev_menbership cost_portfolio:15 cost_overhead:5 cost_technology:11
""")
PAIRED_MEASURES = _COMMON_MEASURES + expand_measure_names("""
    rev_membership volume_domestic txns_domestic txns_foreign volume_split:6 txns_split:6 interchange aux:25
""")
TERMINAL_MEASURES = PAIRED_MEASURES + LEGACY_ONLY + MIGRATED_ONLY

_DEFAULT_MEASURE_TYPE = DecimalType(18, 4)
_MEASURE_TYPE_OVERRIDES = {
    **dict.fromkeys((*_FLOAT_COMMISSIONS, "issuershare_foreign"), DoubleType()),
    **dict.fromkeys(("movement", "status"), IntegerType()),
    **dict.fromkeys(("screenings_pre", "screenings_post"), LongType()),
    "billable_terminals": ShortType(),
}

DETAIL_KEYS = [
    *_fields(IntegerType(), "period"),
    *_fields(
        StringType(),
        "source merchant_code sponsored_code tax_id product subproduct service",
    ),
    *_fields(IntegerType(), "mcc"),
    *_fields(LongType(), "document_number"),
    *_fields(IntegerType(), "document_type"),
    *_fields(TimestampType(), "loaded_at"),
]

# Columns that are validated for each table before a job reads any rows.
REQUIRED_COLUMNS = {
    DETAIL: DETAIL_KEYS
    + [StructField(name, _DEFAULT_MEASURE_TYPE) for name in HEADLINE_MEASURES],
    SEGMENTS: [
        *_fields(
            StringType(), "merchant_code tax_id source_flag segment economic_group"
        ),
        *_fields(DateType(), "joined_on"),
    ],
    CATALOG: _fields(StringType(), "product subproduct"),
    LEGACY: _fields(IntegerType(), "period")
    + _fields(StringType(), "source merchant_code terminal"),
    MIGRATED: _fields(
        StringType(), "lake_period lake_source lake_merchant_code lake_terminal"
    ),
    ACCOUNT_LINES: _fields(StringType(), "line_code label kind")
    + _fields(BooleanType(), "hidden"),
    ACCOUNT_TERMS: [
        *_fields(LongType(), "term_id"),
        *_fields(StringType(), "line_code measure treatment"),
        *_fields(IntegerType(), "coefficient first_period last_period"),
        *_fields(ArrayType(StringType()), "only_if skip_if"),
    ],
}


def _legacy_column_name(measure: str) -> str:
    overrides = {name: column for column, name in LEGACY_RENAMES.items()}
    return overrides.get(
        measure,
        measure.replace("_", "") if measure.startswith(("rev_", "cost_")) else measure,
    )


FEED_SCHEMAS = {
    DETAIL: StructType(
        DETAIL_KEYS
        + [
            StructField(name, _MEASURE_TYPE_OVERRIDES.get(name, _DEFAULT_MEASURE_TYPE))
            for name in DETAIL_MEASURES
        ]
    ),
    LEGACY: StructType(
        REQUIRED_COLUMNS[LEGACY]
        + [
            StructField(
                _legacy_column_name(name),
                _MEASURE_TYPE_OVERRIDES.get(name, _DEFAULT_MEASURE_TYPE),
            )
            for name in PAIRED_MEASURES + LEGACY_ONLY
        ]
    ),
    MIGRATED: StructType(
        REQUIRED_COLUMNS[MIGRATED]
        + [
            StructField(MIGRATED_PREFIX + name, DecimalType(18, 6))
            for name in PAIRED_MEASURES + MIGRATED_ONLY
        ]
    ),
}
