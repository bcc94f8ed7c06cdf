"""Parsing and normalization of merchant codes, tax ids and other codes that arrive as free text."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rtrim, upper, when

from marginbook.business import CORE
from marginbook.business_rules import BusinessRules

# Stricter than a cast, which would also accept tabs and line breaks around the digits.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_numeric_key(code: Column | str) -> Column:
    """Parse a code as a bigint, or return null if it is invalid. ``'007'`` and ``' 7'`` both parse to 7."""
    code_col = col(code) if isinstance(code, str) else code
    return when(code_col.rlike(_INTEGER_PATTERN), code_col.try_cast("bigint"))


def normalize_code(code: Column | str) -> Column:
    """Uppercase a code and trim its trailing spaces. Leading spaces remain significant."""
    return upper(rtrim(code))


def has_sponsor_id(rules: BusinessRules) -> Column:
    """Check whether a detail row's tax id exactly matches a sponsor tax id. Null if the tax id is null."""
    return when(col("tax_id").isNotNull(), col("tax_id").isin(*rules.sponsor_tax_ids))


def is_sponsored(rules: BusinessRules) -> Column:
    """Check whether a detail row is the acquirer's record of a sponsored merchant. Never null."""
    return ((col("source") == CORE) & has_sponsor_id(rules)).eqNullSafe(True)


def resolve_merchant_key(rules: BusinessRules, enabled: bool = True) -> Column:
    """Return a detail row's merchant key. If ``enabled``, sponsored rows resolve to the sponsored merchant.

    An unparseable sponsored code yields null. Falling back to the sponsor would mask the bad value.
    """
    code = col("merchant_code")
    return parse_numeric_key(
        when(is_sponsored(rules), col("sponsored_code")).otherwise(code)
        if enabled
        else code
    )
