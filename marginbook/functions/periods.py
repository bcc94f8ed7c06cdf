"""Period helpers. A period is a yyyymm integer; a month index numbers the months so consecutive ones differ by 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    pmod,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType, StructField

PLAUSIBLE_PERIOD_RANGE = (200001, 209912)

_SECONDS_PER_DAY = 86_400


def period_to_index(period: int) -> int:
    """Convert a scalar period, such as a job option, to a month index."""
    year, month = divmod(period, 100)
    if not 1 <= month <= 12:
        raise ValueError(f"{period} is not a month in the form yyyymm")
    return year * 12 + month - 1


def add_months(period: int, months: int) -> int:
    """Shift a period by a number of calendar months, which may be negative."""
    year, month = divmod(period_to_index(period) + months, 12)
    return year * 100 + month + 1


def has_valid_month(period: Column) -> Column:
    """Check whether the period's month is between 01 and 12."""
    return (period % 100).between(1, 12)


def is_plausible_period(period: Column) -> Column:
    """Check whether the period is a valid month in the years 2000 to 2099."""
    return period.between(*PLAUSIBLE_PERIOD_RANGE) & has_valid_month(period)


def plausible_period_or_zero(period: Column) -> Column:
    """Replace implausible periods with 0. Cardinality is at most 1,201, so it is safe for planning and partitioning."""
    return when(is_plausible_period(period), period).otherwise(0)


def period_to_year(period: Column) -> Column:
    """Extract the year from a period by dropping its last two digits."""
    return (period / 100).cast("int")


def month_index(period: Column) -> Column:
    """Convert a period column to a month index."""
    return period_to_year(period) * 12 + period % 100 - 1


def month_index_to_period(index: Column) -> Column:
    """Convert a month index to a period."""
    return (floor(index / 12) * 100 + pmod(index, 12) + 1).cast("int")


def date_to_period(date: Column) -> Column:
    """Return the period that contains the date."""
    return F.year(date) * 100 + F.month(date)


def parse_period(text: Column) -> Column:
    """Parse a period from a string. Return null unless it is exactly six ASCII digits."""
    return when(text.rlike(r"\A[0-9]{6}\z"), text.try_cast("int"))


def in_period_range(field: StructField, first: int | None, last: int | None) -> Column:
    """Check whether a numeric or string period is within an inclusive range. At least one bound is required.

    The column is compared in its stored type to allow predicate pushdown.
    """
    if first is not None and last is not None and first > last:
        raise ValueError(f"the period range starts at {first}, after its end {last}")
    period = col(field.name)
    is_string = isinstance(field.dataType, StringType)
    low, high = (
        f"{bound:06d}" if is_string and bound is not None else bound
        for bound in (first, last)
    )
    in_range = parse_period(period).isNotNull() if is_string else period.isNotNull()
    if low is not None:
        in_range &= period >= low
    if high is not None:
        in_range &= period <= high
    return period == low if low == high else in_range


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
