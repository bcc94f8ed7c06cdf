"""Per-merchant measure totals, typically the first step in reconciling two tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook.business import CORE, PROC, SPONSOR_MERCHANT
from marginbook.functions.amounts import PROFILE_AMOUNT_TYPE
from marginbook.operators.conform import migrated_keys
from marginbook.operators.filters import drop_immaterial, scan_periods
from marginbook.operators.profile import (
    PROFILE_KEYS,
    ProfileOptions,
    describe_measures,
    estimate_profile_size,
    sort_profile,
    pivot_by_merchant,
    profile,
    filter_profile_rows,
    find_unmatched_measures,
)
from marginbook.operators.reshape import control_totals, sum_measures
from marginbook.sources import layout
from marginbook.sources.constants import create_constant_table
from marginbook.sources.publishing import PublishedTable, sized_by_period
from marginbook.sources.schema import (
    SchemaError,
    find_measures,
    get_measure_metadata,
    resolve_measures,
)
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder

log = logging.getLogger(__name__)

CURRENT_MONTH_OPTIONS = ProfileOptions()
TRIAL_RUN_OPTIONS = ProfileOptions(first_merchants=500)
KEY_ACCOUNTS = (SPONSOR_MERCHANT, 700001001, 700001002, 700001003, 700001004)
SIDE_BY_SIDE_OPTIONS = ProfileOptions(merchants=KEY_ACCOUNTS[:4])
KEY_ACCOUNT_HISTORY_OPTIONS = ProfileOptions(
    period=None,
    sources=(CORE, PROC),
    exclude_sources=False,
    merchants=KEY_ACCOUNTS,
    use_sponsored=True,
    threshold=Decimal("0.005"),
    ordered=True,
)

# Measures the finance team regularly requests, in their original spelling.
FINANCE_REQUESTED_MEASURES = (
    "Gross Commission",
    "NET-COMMISSION",
    "net_commission",
    *(f"GrossSplit{number}" for number in range(1, 7)),
    *(f"Net Split {number}" for number in range(1, 7)),
    "Commission Billed",
    "Commission Own",
    "Commission Own First",
    "Issuer Share Total",
    "Issuer Share Domestic",
    "Issuer Share Foreign",
    "Product",
    "Bonus",
)


def profile_all_measures(
    spark: SparkSession,
    data_dir: str,
    options: ProfileOptions = CURRENT_MONTH_OPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Sum every numeric measure by period and merchant, write the result in long format, and read it back.

    Profiling a single period overwrites only that partition of the output table.
    """
    detail = Tables(spark, data_dir, *options.periods).detail
    output_table = PublishedTable(spark, output_folder(spark, output_dir, "profile"))
    profile_df = profile(
        detail, find_measures(detail.schema), replace(options, ordered=False)
    )
    if options.period is None:
        output_table.replace_all(sized_by_period(profile_df))
    else:
        output_table.replace_partitions(profile_df, covering=[options.period])
    published_df = scan_periods(output_table.read(), options.period, options.period)
    return sort_profile(published_df) if options.ordered else published_df


def profile_selected_measures(
    spark: SparkSession,
    data_dir: str,
    requested: Sequence[str] = FINANCE_REQUESTED_MEASURES,
    options: ProfileOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Profile the requested measures, resolving spelling variants to column names.

    Resolved columns and unresolved names are logged; :func:`list_measures` returns them as a DataFrame.
    """
    detail = Tables(spark, data_dir, *options.periods).detail
    return profile(detail, _resolve_requested_measures(detail, requested), options)


def profile_first_merchants(
    spark: SparkSession, data_dir: str, options: ProfileOptions = TRIAL_RUN_OPTIONS
) -> DataFrame:
    """Profile all measures for the merchants with the lowest codes, as a trial run to check format and runtime."""
    detail = Tables(spark, data_dir, *options.periods).detail
    return profile(detail, find_measures(detail.schema), options)


def profile_listed_merchants(
    spark: SparkSession,
    data_dir: str,
    options: ProfileOptions = KEY_ACCOUNT_HISTORY_OPTIONS,
) -> DataFrame:
    """Profile the full history of the listed merchants, resolving sponsored codes and dropping rounding residue."""
    detail = Tables(spark, data_dir, *options.periods).detail
    return profile(detail, find_measures(detail.schema), options)


def profile_size_estimate(
    spark: SparkSession,
    data_dir: str,
    requested: Sequence[str] | None = None,
    options: ProfileOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return an upper bound on the profile's row count per period, for all measures or the requested ones."""
    detail = Tables(spark, data_dir, *options.periods).detail
    return estimate_profile_size(
        detail, _resolve_requested_measures(detail, requested), options
    )


def list_measures(
    spark: SparkSession, data_dir: str, requested: Sequence[str] | None = None
) -> DataFrame:
    """List the position, name and type of each column to be profiled, and the ``problem`` with each unresolved name."""
    detail = Tables(spark, data_dir).detail
    resolution = resolve_measures(
        detail.schema, find_measures(detail.schema) if requested is None else requested
    )
    unresolved_df = create_constant_table(
        spark, resolution.unresolved.items(), "measure string, problem string"
    )
    return describe_measures(detail, resolution.columns).unionByName(
        unresolved_df, allowMissingColumns=True
    )


def profile_period_totals(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = layout.COMMISSION_MEASURES,
    options: ProfileOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return per-period totals of the given measures in long format. Raises if any measure is missing."""
    detail = Tables(spark, data_dir, *options.periods).detail
    totals = sum_measures(filter_profile_rows(detail, options), ["period"], measures)
    return drop_immaterial(
        totals.withColumn("amount", col("amount").cast(PROFILE_AMOUNT_TYPE)),
        options.threshold,
    )


def profile_wide(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = layout.COMMISSION_MEASURES,
    options: ProfileOptions = CURRENT_MONTH_OPTIONS,
) -> DataFrame:
    """Return totals in wide format: one row per period and merchant, one column per measure."""
    filtered_df = filter_profile_rows(
        Tables(spark, data_dir, *options.periods).detail, options
    )
    return control_totals(filtered_df, PROFILE_KEYS, measures, PROFILE_AMOUNT_TYPE)


def profile_pivot_by_merchant(
    spark: SparkSession, data_dir: str, options: ProfileOptions = SIDE_BY_SIDE_OPTIONS
) -> DataFrame:
    """Pivot the profile of the listed merchants to one row per measure and one column per merchant."""
    detail = Tables(spark, data_dir, *options.periods).detail
    return pivot_by_merchant(
        profile(detail, find_measures(detail.schema), options), options.merchants
    )


def profile_migrated_measures(
    spark: SparkSession, data_dir: str, options: ProfileOptions = CURRENT_MONTH_OPTIONS
) -> DataFrame:
    """Profile the migrated terminal table in the same format as the detail table, keeping its own column names."""
    if options.use_sponsored:
        raise ValueError("the terminal tables have no sponsored codes")
    migrated = Tables(spark, data_dir, *options.periods).migrated
    keyed_df = migrated.withColumns(
        migrated_keys() | {"merchant_code": col("lake_merchant_code")}
    )
    return profile(
        keyed_df, find_measures(migrated.schema), replace(options, period=None)
    )


def unpaired_measures(
    spark: SparkSession, data_dir: str, options: ProfileOptions = CURRENT_MONTH_OPTIONS
) -> DataFrame:
    """Return the measures that have amounts in either the detail profile or the migrated profile, but not both."""
    detail = Tables(spark, data_dir, *options.periods).detail
    profiles = {
        "DETAIL_ONLY": profile(detail, find_measures(detail.schema), options),
        "MIGRATED_ONLY": profile_migrated_measures(spark, data_dir, options),
    }
    return find_unmatched_measures(
        profiles, layout.MIGRATED_PREFIX, layout.DETAIL_RENAMES
    )


def _resolve_requested_measures(
    detail: DataFrame, requested: Sequence[str] | None
) -> list[str]:
    if requested is None:
        return find_measures(detail.schema)
    resolution = resolve_measures(detail.schema, requested)
    for name, ordinal, data_type in get_measure_metadata(
        detail.schema, resolution.columns
    ):
        log.info("profiling column %d, %s, of type %s", ordinal, name, data_type)
    for name, reason in resolution.unresolved.items():
        log.warning("requested measure %r is left out: %s", name, reason)
    if not resolution.columns:
        raise SchemaError(
            f"none of the requested names is a numeric column: {resolution.unresolved}"
        )
    return resolution.columns
