"""Measure profiles: the sum of each measure per period and merchant, in long format."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    substr,
    when,
)

from marginbook.business import CURRENT_PERIOD, SUB
from marginbook.business_rules import BusinessRules
from marginbook.functions.amounts import PROFILE_AMOUNT_TYPE
from marginbook.functions.codes import resolve_merchant_key
from marginbook.operators.bundles import estimate_task_count
from marginbook.operators.filters import (
    drop_immaterial,
    filter_merchants,
    filter_sources,
    sort_report,
    scan_periods,
)
from marginbook.operators.joins import null_safe_join
from marginbook.operators.reshape import sum_measures
from marginbook.sources.constants import create_constant_table
from marginbook.sources.schema import get_measure_metadata

PROFILE_KEYS = ("period", "merchant")


@dataclass(frozen=True)
class ProfileOptions:
    """Row filters and output options for a profile.

    Attributes:
        period: A single period as yyyymm, or None for all periods.
        sources: Sources to exclude or include; empty means no filter.
        exclude_sources: Whether the listed sources are excluded rather than included.
        merchants: Merchants to include; empty means all.
        use_sponsored: Attribute the sponsor's rows to its sponsored merchants.
        threshold: Drop sums whose magnitude is at or below this value.
        first_merchants: Limit a trial run to this many (period, merchant) pairs, lowest merchant first.
        ordered: Sort by merchant, measure and period.
    """

    period: int | None = CURRENT_PERIOD
    sources: Sequence[str] = (SUB,)
    exclude_sources: bool = True
    merchants: Sequence[int] = ()
    use_sponsored: bool = False
    threshold: Decimal = Decimal(0)
    first_merchants: int | None = None
    ordered: bool = False

    @property
    def periods(self) -> tuple[int | None, int | None]:
        """The period range as ``(first, last)``."""
        return self.period, self.period

    @property
    def is_whole_history(self) -> bool:
        """Whether the profile covers all periods of all merchants."""
        return (
            self.period is None and not self.merchants and self.first_merchants is None
        )


def filter_profile_rows(df: DataFrame, options: ProfileOptions) -> DataFrame:
    """Apply the row filters in ``options`` and add the ``merchant`` column."""
    filtered_df = scan_periods(df, options.period, options.period)
    filtered_df = filter_sources(filtered_df, options.sources, options.exclude_sources)
    merchant_key = resolve_merchant_key(
        BusinessRules.of(df.sparkSession), options.use_sponsored
    )
    filtered_df = filter_merchants(
        filtered_df.withColumn("merchant", merchant_key), options.merchants
    )
    return (
        filtered_df
        if options.first_merchants is None
        else first_merchants(filtered_df, options.first_merchants)
    )


def first_merchants(df: DataFrame, limit: int) -> DataFrame:
    """Return all rows of the first ``limit`` (period, merchant) pairs, ranked by merchant (nulls first), then period."""
    keys_df = sort_report(
        df.select(*PROFILE_KEYS).distinct(), ["merchant", "period"]
    ).limit(limit)
    return null_safe_join(df, keys_df, PROFILE_KEYS, "left_semi")


def profile(
    df: DataFrame, measures: Sequence[str], options: ProfileOptions
) -> DataFrame:
    """``(period, merchant, measure, amount)`` for each sum above the threshold. Unreadable codes are one merchant."""
    filtered_df = filter_profile_rows(df, options)
    sums_df = sum_measures(
        filtered_df,
        PROFILE_KEYS,
        measures,
        estimate_task_count(filtered_df) if options.is_whole_history else None,
    )
    material_df = drop_immaterial(
        sums_df.withColumn("amount", col("amount").cast(PROFILE_AMOUNT_TYPE)),
        options.threshold,
    )
    return sort_profile(material_df) if options.ordered else material_df


def sort_profile(profile_df: DataFrame) -> DataFrame:
    """Sort a profile by merchant, measure and period."""
    return sort_report(profile_df, ["merchant", "measure", "period"])


def estimate_profile_size(
    df: DataFrame, measures: Sequence[str], options: ProfileOptions
) -> DataFrame:
    """Return one row with the distinct merchant count, the measure count and their product. Reads only key columns."""
    merchant_count = count_distinct("merchant")
    measure_count = lit(len(measures)).cast("bigint")
    return filter_profile_rows(df, options).agg(
        merchant_count.alias("merchants"),
        measure_count.alias("measures"),
        (merchant_count * measure_count).alias("max_rows"),
    )


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return a DataFrame with the ``ordinal`` and ``data_type`` of each ``measure``."""
    metadata = get_measure_metadata(df.schema, measures)
    return create_constant_table(
        df.sparkSession, metadata, "measure string, ordinal int, data_type string"
    )


def pivot_by_merchant(profile_df: DataFrame, merchants: Sequence[int]) -> DataFrame:
    """Pivot to one row per measure and one ``m_<merchant>`` column per given merchant, filling missing amounts with 0."""
    if not merchants:
        raise ValueError(
            "name the merchants to show: all of them would be too many columns"
        )

    def sum_for_merchant(merchant: int) -> Column:
        amount = F.sum(when(col("merchant") == merchant, col("amount")))
        return coalesce(amount, lit(0)).cast(PROFILE_AMOUNT_TYPE).alias(f"m_{merchant}")

    return (
        filter_merchants(profile_df, merchants)
        .groupBy("measure")
        .agg(*map(sum_for_merchant, dict.fromkeys(merchants)))
    )


def find_unmatched_measures(
    profiles: Mapping[str, DataFrame], prefix: str, renames: Mapping[str, str]
) -> DataFrame:
    """Return the measures that occur in exactly one of two profiles. ``profiles`` is keyed by ``side`` name.

    Before comparison, measure names are lowercased, stripped of ``prefix`` and mapped through ``renames``.
    """
    left_df, right_df = (
        df.select(lit(side).alias("side"), "measure", "amount")
        for side, df in profiles.items()
    )
    by_side_and_measure = left_df.union(right_df).groupBy("side", "measure")
    totals_df = by_side_and_measure.agg(
        count("*").alias("rows"), F.sum("amount").alias("sum")
    )
    lower_name = lower("measure")
    normalised_name = when(
        lower_name.startswith(prefix), substr(lower_name, lit(len(prefix) + 1))
    ).otherwise(lower_name)
    return (
        totals_df.withColumn("measure", normalised_name)
        .replace(dict(renames), subset="measure")
        .groupBy("measure")
        .agg(
            when(F.min("side") == F.max("side"), F.min("side")).alias("side"),
            F.sum("rows").alias("profile_rows"),
            F.sum("sum").cast(PROFILE_AMOUNT_TYPE).alias("total"),
        )
        .where(col("side").isNotNull())
    )
