"""Row filters. Where possible, each compares stored columns with literals to allow predicate pushdown."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marginbook.business import SUB
from marginbook.functions.periods import in_period_range, has_valid_month
from marginbook.sources.constants import create_constant_table

# Longer merchant lists use a semi join instead of being inlined in the query plan.
_INLINE_LIST_LIMIT = 200


def scan_periods(
    df: DataFrame,
    first: int | None = None,
    last: int | None = None,
    column: str = "period",
) -> DataFrame:
    """Filter to an inclusive period range, where None means unbounded. The column may be numeric or a string.

    If both bounds are None, rows with a null period are kept as well.
    """
    if first is None and last is None:
        return df
    return df.where(in_period_range(df.schema[column], first, last))


def scan_months(
    df: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Filter like :func:`scan_periods`, and also drop periods that are not calendar months, such as 202413."""
    return scan_periods(df, first, last).where(has_valid_month(col("period")))


def filter_sources(rows: DataFrame, sources: Sequence[str], exclude: bool) -> DataFrame:
    """Include or exclude the listed sources. A null source never matches the list; an empty list is a no-op."""
    if not sources:
        return rows
    is_listed = col("source").isin(*sources)
    return rows.where(col("source").isNull() | ~is_listed if exclude else is_listed)


def exclude_subsidiary(rows: DataFrame) -> DataFrame:
    """Drop the subsidiary's rows. Rows with a null source are dropped as well."""
    return rows.where(col("source") != SUB)


def filter_merchants(rows: DataFrame, merchants: Sequence[int]) -> DataFrame:
    """Filter to the listed merchants. The list may have any length; an empty list is a no-op."""
    if not merchants:
        return rows
    if len(merchants) <= _INLINE_LIST_LIMIT:
        return rows.where(col("merchant").isin(*merchants))
    ids_df = create_constant_table(
        rows.sparkSession,
        [(merchant,) for merchant in set(merchants)],
        "merchant bigint",
    )
    return rows.join(ids_df, "merchant", "left_semi")


def filter_group(rows: DataFrame, group: str | None) -> DataFrame:
    """Filter to one economic group. ``'-'`` selects the rows without a group, and None selects all rows."""
    return drill_down(rows, economic_group=group)


def drill_down(rows: DataFrame, **keys: object) -> DataFrame:
    """Filter to the rows that match all the given key values. Keys set to None are ignored."""
    for name, value in keys.items():
        if value is not None:
            rows = rows.where(col(name) == value)
    return rows


def drop_immaterial(
    rows: DataFrame, threshold: Decimal = Decimal(0), column: str = "amount"
) -> DataFrame:
    """Keep the rows whose absolute amount is strictly greater than the threshold."""
    return rows.where(F.abs(column) > threshold)


def sort_report(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by the keys, nulls first."""
    return rows.orderBy(*[col(key).asc_nulls_first() for key in keys])
