"""Detail row tags, which the terms in the chart of accounts use to filter rows.

A null attribute produces no tag. A row with a null source therefore fails "only if non_sub" and is not excluded by
"skip if source:SUB", so it has revenue but no volume.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from marginbook.business import NON_ACQUIRING_SERVICES, SUB
from marginbook.business_rules import BusinessRules
from marginbook.functions.codes import has_sponsor_id
from marginbook.functions.literals import sql_text
from marginbook.functions.products import product_key, raw_key

_BITS_PER_WORD = 63


def build_tag_conditions(rules: BusinessRules) -> dict[str, Column]:
    """Return the condition for each tag that depends on multiple attributes."""
    source = col("source")
    service = col("service")
    is_sponsor = has_sponsor_id(rules)
    return {
        "non_sub": source != SUB,
        "sponsor_own": (source != SUB) & is_sponsor,
        "non_sponsor": (source != SUB) & ~is_sponsor,
        "sub_other": (source == SUB) & service.isin(*NON_ACQUIRING_SERVICES),
        "sub_acquiring": (source == SUB) & ~service.isin(*NON_ACQUIRING_SERVICES),
    }


def depends_on_source_alone(tag: str) -> bool:
    """Return whether the tag can be evaluated from a row's source alone."""
    return tag == "non_sub" or tag.startswith("source:")


def build_tag_attributes(rules: BusinessRules) -> dict[str, Column]:
    """Return the value expression for each attribute used in ``attribute:value`` tags."""
    stored_columns = {name: col(name) for name in ("source", "service", "product")}
    return stored_columns | {"raw": raw_key(), "key": product_key(rules)}


class TagBitset:
    """Bitset encoding of the tags used by a chart of accounts, stored in one or more integer columns (*words*).

    Terms are tested against every populated measure of every row, so the test must be cheaper than string comparison.
    """

    def __init__(self, tags: Iterable[str]):
        groups = list(batched(sorted(set(tags)), _BITS_PER_WORD)) or [()]
        self._words = {
            f"tags_{index}": {tag: 1 << bit for bit, tag in enumerate(group)}
            for index, group in enumerate(groups)
        }

    @property
    def columns(self) -> list[str]:
        """The names of the bitmask columns."""
        return list(self._words)

    def of_tags(self, tags: Iterable[str]) -> list[int]:
        """Encode a constant set of tags as one bitmask per word."""
        return [
            sum(bits.get(tag, 0) for tag in set(tags)) for bits in self._words.values()
        ]

    def of_row(self, rules: BusinessRules) -> dict[str, Column]:
        """Build the bitmask expressions for a detail row's tags, keyed by column name."""
        return {
            name: _build_row_bitmask(bits, rules) for name, bits in self._words.items()
        }

    def row_has_any(self, masks: Column) -> Column:
        """Check whether the row has any of the tags encoded in ``masks``, an array with one bitmask per word."""
        return reduce(
            or_,
            [col(name).bitwiseAND(masks[i]) != 0 for i, name in enumerate(self._words)],
        )


def _build_row_bitmask(bits: dict[str, int], rules: BusinessRules) -> Column:
    bit_exprs = [
        when(condition, bits[tag])
        for tag, condition in build_tag_conditions(rules).items()
        if tag in bits
    ]
    for name, value in build_tag_attributes(rules).items():
        prefix = f"{name}:"
        pairs = [
            f"{sql_text(tag.removeprefix(prefix))}, {bit}L"
            for tag, bit in bits.items()
            if tag.startswith(prefix)
        ]
        if pairs:
            bit_exprs.append(expr(f"map({', '.join(pairs)})")[value])
    return sum((coalesce(bit, lit(0)) for bit in bit_exprs), lit(0).cast("bigint"))
