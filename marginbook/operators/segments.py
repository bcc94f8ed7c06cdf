"""Look up segments and economic groups in a merchant dimension that has duplicate keys.

The detail table is far larger than the dimension, so the join strategy avoids shuffling it whenever sizes allow:

1. A dimension within the broadcast limit is broadcast in full, once for both lookups.
2. A larger one is reduced to the *parties*, the (merchant, tax number) pairs, present in the rows. Finding them reads
   two columns of the detail. Their labels are dictionary-encoded, and the codes and dictionary are broadcast if they fit.
3. Otherwise the rows are shuffled once to join with their resolved parties, and skewed keys are salted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from marginbook.business import NO_GROUP, OWN_SOURCE_FLAG, SUB, SUB_SEGMENT
from marginbook.business_rules import BusinessRules
from marginbook.functions.codes import parse_numeric_key, resolve_merchant_key
from marginbook.operators.joins import (
    broadcast_join,
    broadcast_limit,
    fits_broadcast,
    salted_join,
)
from marginbook.sources.workspace import staged

_PARTY_KEYS = ("merchant", "tax_number")

# For each dimension label, the result columns of the lookups by merchant and by tax number.
_LOOKUP_RESULT_COLUMNS = {
    "segment": ("code_segment", "tax_segment"),
    "economic_group": ("code_group", "tax_group"),
}

# An encoded party is three numbers. The codes may use half of the broadcast limit, and their dictionary the other half.
_ENCODED_PARTY_BYTES = 32


def with_party_keys(detail_df: DataFrame, use_sponsored: bool = False) -> DataFrame:
    """Add the numeric join keys ``merchant`` and ``tax_number``, parsed from each detail row's codes."""
    merchant_key = resolve_merchant_key(
        BusinessRules.of(detail_df.sparkSession), use_sponsored
    )
    return detail_df.withColumns(
        {"merchant": merchant_key, "tax_number": parse_numeric_key("tax_id")}
    )


def filter_merchant_dimension(dimension_df: DataFrame) -> DataFrame:
    """Return the dimension rows used to classify merchants."""
    return dimension_df.where(col("source_flag") == OWN_SOURCE_FLAG)


def dedupe_dimension(
    dimension_df: DataFrame, code_col: str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate to one row per ``lookup_key``, parsed from ``code_col``, so join fan-out cannot inflate amounts.

    ``segment`` and ``economic_group`` each take the lexicographic maximum, and may come from different rows.
    """
    return (
        filter_merchant_dimension(dimension_df)
        .withColumn("lookup_key", parse_numeric_key(code_col))
        .where(col("lookup_key").isNotNull())
        .groupBy("lookup_key")
        .agg(
            F.max("segment").alias("segment"),
            F.max("economic_group").alias("economic_group"),
            *extra_aggs,
        )
    )


def build_code_segment_lookup(dimension_df: DataFrame) -> DataFrame:
    """Return one ``(merchant, segment)`` row per merchant in the dimension, using only the merchant code lookup."""
    return dedupe_dimension(dimension_df, "merchant_code").select(
        col("lookup_key").alias("merchant"), "segment"
    )


@dataclass(frozen=True)
class Classifier:
    """A lookup join prepared for a specific set of parties.

    Attributes:
        apply: Adds the labels to rows of those parties, without dropping or duplicating any row.
        shuffles: Whether ``apply`` shuffles the rows, in which case they should be as compact as possible.
    """

    apply: Callable[[DataFrame], DataFrame]
    shuffles: bool


class SegmentLookups:
    """Dimension lookups by merchant and by tax number.

    Provides ``segment``, plus each lookup's result as ``code_segment`` and ``tax_segment``. Setting ``with_groups`` also
    provides ``economic_group``, ``code_group`` and ``tax_group``; the long group names are most of the dimension's size.
    """

    def __init__(
        self,
        dimension_df: DataFrame,
        default_segment: str | None = None,
        ignored_tax_numbers: Sequence[int] = (),
        with_groups: bool = False,
    ):
        if ignored_tax_numbers:
            dimension_df = dimension_df.withColumn(
                "tax_id",
                when(
                    ~parse_numeric_key("tax_id").isin(*ignored_tax_numbers),
                    col("tax_id"),
                ),
            )
        self._dimension = dimension_df
        self._labels = {
            "segment": assign_segment(
                "code_segment", "tax_segment", lit(default_segment)
            )
        }
        if with_groups:
            self._labels["economic_group"] = assign_group()

    def for_parties(self, rows: DataFrame) -> Classifier:
        """Return the cheapest classifier for the parties in ``rows``. Choosing the join strategy triggers Spark jobs."""
        join_fn, shuffles = self._choose_join(rows)
        return Classifier(lambda df: join_fn(df).withColumns(self._labels), shuffles)

    def _choose_join(
        self, rows: DataFrame
    ) -> tuple[Callable[[DataFrame], DataFrame], bool]:
        # Each dimension row's labels appear under at most two lookup keys.
        if fits_broadcast(
            filter_merchant_dimension(self._dimension).select(*self._labels),
            copies=len(_PARTY_KEYS),
        ):
            return self._join_whole, False

        key_counts_df = staged(rows.groupBy(*_PARTY_KEYS).count())
        party_count, row_count = key_counts_df.agg(count("*"), F.sum("count")).first()
        resolved = self._resolve(key_counts_df.drop("count"), party_count)
        if 2 * party_count * _ENCODED_PARTY_BYTES < broadcast_limit(rows):
            resolved = staged(resolved)
            dictionary = staged(
                resolved.drop(*_PARTY_KEYS)
                .distinct()
                .withColumn("_code", monotonically_increasing_id())
            )
            if fits_broadcast(dictionary, copies=2):
                return partial(_join_dictionary_encoded, resolved, dictionary), False
        return (
            partial(
                salted_join,
                lookup=resolved,
                keys=_PARTY_KEYS,
                census=key_counts_df,
                total=row_count or 0,
            ),
            True,
        )

    def _join_whole(self, rows: DataFrame) -> DataFrame:
        exploded_keys = posexplode(
            array(parse_numeric_key("merchant_code"), parse_numeric_key("tax_id"))
        ).alias("role", "number")
        slots = [
            (key_index, label)
            for key_index in range(len(_PARTY_KEYS))
            for label in self._labels
        ]
        max_labels = [
            F.max(when(col("role") == key_index, col(label)))
            for key_index, label in slots
        ]
        # Spark does not prune array elements, so both joins use an identical table that is read and broadcast once.
        lookup_df = broadcast(
            filter_merchant_dimension(self._dimension)
            .select(exploded_keys, *self._labels)
            .groupBy("number")
            .agg(array(*max_labels).alias("labels"))
        )
        for join_key in _PARTY_KEYS:
            rows = rows.join(
                lookup_df.toDF(join_key, f"_as_{join_key}"), join_key, "left"
            )
        result_cols = {
            _LOOKUP_RESULT_COLUMNS[label][key_index]: col(
                f"_as_{_PARTY_KEYS[key_index]}"
            )[slot]
            for slot, (key_index, label) in enumerate(slots)
        }
        return rows.withColumns(result_cols).drop("_as_merchant", "_as_tax_number")

    def _resolve(self, parties_df: DataFrame, party_count: int) -> DataFrame:
        """Join the distinct parties to both lookups. Uses salted joins, as one tax number can cover a large share of them."""
        resolved = parties_df
        key_counts_df = parties_df.withColumn("count", lit(1))
        for key_index, code_col in enumerate(("merchant_code", "tax_id")):
            lookup_df = dedupe_dimension(self._dimension, code_col).select(
                "lookup_key", *self._labels
            )
            renamed_df = lookup_df.toDF(
                _PARTY_KEYS[key_index],
                *[_LOOKUP_RESULT_COLUMNS[label][key_index] for label in self._labels],
            )
            resolved = salted_join(
                resolved,
                renamed_df,
                [_PARTY_KEYS[key_index]],
                key_counts_df,
                party_count,
            )
        return resolved


def classify(
    rows: DataFrame, dimension_df: DataFrame, with_groups: bool = False
) -> DataFrame:
    """Add the :class:`SegmentLookups` labels to rows that already have the party key columns."""
    return (
        SegmentLookups(dimension_df, with_groups=with_groups)
        .for_parties(rows)
        .apply(rows)
    )


def assign_segment(*candidates: Column | str) -> Column:
    """Return ``SUB_SEGMENT`` for the subsidiary's rows, and the first non-null candidate for all others."""
    return when(col("source") == SUB, SUB_SEGMENT).otherwise(coalesce(*candidates))


def assign_group() -> Column:
    """Return the economic group by merchant, falling back to tax number, then ``'-'``. Also applies to the subsidiary."""
    return coalesce("code_group", "tax_group", lit(NO_GROUP))


def _join_dictionary_encoded(
    resolved: DataFrame, dictionary: DataFrame, rows: DataFrame
) -> DataFrame:
    codes_df = broadcast_join(
        resolved, dictionary, dictionary.drop("_code").columns
    ).select(*_PARTY_KEYS, "_code")
    return broadcast_join(
        broadcast_join(rows, codes_df, _PARTY_KEYS), dictionary, ["_code"]
    ).drop("_code")
