"""Exact monetary arithmetic. Amounts are always decimals, so results do not depend on summation order."""

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    lpad,
    regexp_extract_all,
    signum,
    struct,
    when,
)

AMOUNT_TYPE = "decimal(38,6)"
PROFILE_AMOUNT_TYPE = "decimal(38,8)"
CENTS_TYPE = "decimal(38,2)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"

_LIMB_DIGITS = 8
_NUM_LIMBS = 5


def money(amount: Column | str) -> Column:
    """Cast the amount to six decimal places, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(AMOUNT_TYPE)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate function: sum the amount as :func:`money`, optionally only over rows matching ``condition``."""
    column = col(amount) if isinstance(amount, str) else amount
    return money(F.sum(column if condition is None else when(condition, column)))


def sum_amounts(amounts: Iterable[Column | str]) -> Column:
    """Sum several amount columns row-wise, treating nulls as 0."""
    return reduce(add, map(money, amounts))


def sum_amount_array(amounts: Column) -> Column:
    """Sum an array of amounts, which must not contain nulls."""
    return aggregate(
        amounts,
        lit(0).cast(AMOUNT_TYPE),
        lambda acc, amount: (acc + amount).cast(AMOUNT_TYPE),
    )


def sign(amount: Column | str) -> Column:
    """Return the sign of the amount as an integer: -1, 0 or 1."""
    return signum(amount).cast("int")


def scale_by(amount: Column, factor: Fraction) -> Column:
    """Multiply the amount by an exact ratio, rounding once (half away from zero) to six decimal places."""
    return (amount.cast(AMOUNT_TYPE) * factor.numerator / factor.denominator).cast(
        AMOUNT_TYPE
    )


def to_millionths(amount: Column) -> Column:
    """Convert an amount with six decimal places to an integer number of millionths."""
    return (amount.cast(AMOUNT_TYPE) * 10**6).cast(WHOLE_NUMBER_TYPE)


def quotient(dividend: Column, divisor: Column) -> Column:
    """Floor-divide two non-negative integers. Unlike with ``div``, the result may exceed 64 bits."""
    return ((dividend - dividend % divisor) / divisor).cast(WHOLE_NUMBER_TYPE)


def multiply_divide(factor: Column, multiplier: Column, divisor: Column) -> Column:
    """Compute ``factor * multiplier / divisor`` for non-negative integers, as a struct of quotient and remainder.

    The product of two large totals can overflow 38 digits even when the quotient is small, so this uses long
    division, processing the multiplier one limb (a fixed-size group of digits) at a time.
    """
    base = 10**_LIMB_DIGITS
    digits = lpad(
        multiplier.cast(WHOLE_NUMBER_TYPE).cast("string"),
        _NUM_LIMBS * _LIMB_DIGITS,
        "0",
    )
    limbs = regexp_extract_all(digits, lit(f"([0-9]{{{_LIMB_DIGITS}}})"))

    def make_state(quot: Column, rem: Column) -> Column:
        return struct(
            quot.cast(WHOLE_NUMBER_TYPE).alias("quotient"),
            rem.cast(WHOLE_NUMBER_TYPE).alias("remainder"),
        )

    def process_limb(acc: Column, limb: Column) -> Column:
        dividend = acc["remainder"] * base + factor * limb.cast("int")
        return make_state(
            acc["quotient"] * base + quotient(dividend, divisor), dividend % divisor
        )

    return aggregate(limbs, make_state(lit(0), lit(0)), process_limb)


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """Compute ``amount * part / whole`` for ``whole > 0``, rounding once (half away from zero) to two decimals."""
    thousandths = multiply_divide(
        to_millionths(F.abs(amount)),
        to_millionths(F.abs(part)),
        to_millionths(whole) * 1000,
    )
    return (thousandths["quotient"] * sign(amount) * sign(part) / 1000).cast(CENTS_TYPE)
