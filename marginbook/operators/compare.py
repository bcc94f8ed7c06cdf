"""Compare two tables that have the same measure columns.

The populated values of both sides are unioned and summed in a single aggregation instead of being joined. Map-side
partial aggregation makes this robust to skew, even when one merchant has a third of the rows.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    get,
    lit,
    replace,
    sort_array,
    when,
)

from marginbook.business import TOLERANCE
from marginbook.functions.amounts import AMOUNT_TYPE, money
from marginbook.functions.literals import array_sql
from marginbook.operators.reshape import measure_name, to_long
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.schema import SchemaError, exact_sql

DIFFERENT = "DIFFERENT"
LEFT_ONLY = "LEFT_ONLY"
RIGHT_ONLY = "RIGHT_ONLY"


def any_null(keys: Sequence[str]) -> Column:
    """Return whether any of the key columns is null."""
    return reduce(or_, [col(key).isNull() for key in keys])


def status(left_only: str = LEFT_ONLY, right_only: str = RIGHT_ONLY) -> Column:
    """Return the match status of a key, based on the ``in_left`` and ``in_right`` columns."""
    return (
        when(~col("in_right"), left_only)
        .when(~col("in_left"), right_only)
        .otherwise(DIFFERENT)
    )


def union_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot and union both sides, flagged by ``is_left``. A measure may be missing on one side."""
    known_cols = {*left.columns, *right.columns, EACH_ROW}
    if unknown := [name for name in measures if name not in known_cols]:
        raise SchemaError(f"measures that neither side has: {', '.join(unknown)}")

    def unpivot_side(df: DataFrame, is_left: bool) -> DataFrame:
        available_cols = {*df.columns, EACH_ROW}
        measure_ids = {
            name: index for index, name in enumerate(measures) if name in available_cols
        }
        shared_id = get(
            expr(array_sql(map(str, measure_ids.values()), "int")), "measure_id"
        )
        return to_long(df, keys, list(measure_ids)).withColumns(
            {"measure_id": shared_id, "is_left": lit(is_left)}
        )

    return unpivot_side(left, True).union(unpivot_side(right, False))


def align_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    null_safe: bool = False,
    difference_filter: Column | None = None,
) -> DataFrame:
    """Align both sides' sums per key and measure where either has a value, with row counts under ``EACH_ROW``.

    Returns ``left_value``, ``right_value``, ``difference``, ``in_left`` and ``in_right``. A side that lacks the key has
    a null value, treated as 0 in the difference. Unless ``null_safe``, a key containing a null never matches and
    appears once per side. ``difference_filter`` filters rows on their difference before the second, smaller shuffle.
    """
    all_measures = [*measures, EACH_ROW]
    entries = union_sides(left, right, keys, all_measures)
    is_left = col("is_left")
    amount = col("amount")
    is_left_null_key = lit(False) if null_safe else any_null(keys) & is_left
    sums = (
        entries.groupBy(*keys, is_left_null_key.alias("_apart"), "measure_id")
        .agg(
            F.sum(when(is_left, amount)).alias("left_value"),
            F.sum(when(~is_left, amount)).alias("right_value"),
        )
        .select(
            *keys, "_apart", measure_name(all_measures), "left_value", "right_value"
        )
        .withColumn("difference", money("left_value") - money("right_value"))
    )
    if difference_filter is not None:
        sums = sums.where(difference_filter | (col("measure") == EACH_ROW))

    # Each window partition has at most one row per measure.
    key_window = Window.partitionBy(*keys, "_apart")
    sides = ("left", "right")
    return (
        sums.withColumns(
            {
                f"in_{side}": F.max(col(f"{side}_value").isNotNull()).over(key_window)
                for side in sides
            }
        )
        .withColumns(
            {
                f"{side}_value": when(col(f"in_{side}"), money(f"{side}_value"))
                for side in sides
            }
        )
        .drop("_apart")
    )


def exceeds_tolerance(tolerance: Decimal) -> Column:
    """Return whether the absolute ``difference`` exceeds the tolerance."""
    return F.abs("difference") > tolerance


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Decimal = TOLERANCE,
    null_safe: bool = False,
) -> DataFrame:
    """Return reconciliation breaks: the rows of :func:`align_sides` whose sums differ by more than the tolerance."""
    return align_sides(
        left, right, keys, measures, null_safe, exceeds_tolerance(tolerance)
    ).where(col("measure") != EACH_ROW)


def net_differences(
    left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute left minus right per key and measure in one shuffle, without tracking which sides have the key."""
    signed_amount = when(col("is_left"), col("amount")).otherwise(-col("amount"))
    return (
        union_sides(left, right, keys, measures)
        .groupBy(*keys, "measure_id")
        .agg(F.sum(signed_amount).cast(AMOUNT_TYPE).alias("difference"))
        .select(*keys, measure_name(measures), "difference")
    )


def collect_measure_names(condition: Column) -> Column:
    """Return an aggregate that collects the sorted names of the measures meeting the condition."""
    return sort_array(collect_list(when(condition, col("measure"))))


def row_signature(df: DataFrame, measures: Sequence[str]) -> Column:
    """Build a string that matches for two rows if and only if all measures are numerically equal, with null as 0."""
    fields = {field.name: field for field in df.schema}
    type_groups = groupby(
        (fields[name] for name in measures), key=lambda field: field.dataType
    )
    arrays = [
        f"CAST(array({', '.join(map(exact_sql, group))}) AS array<{AMOUNT_TYPE}>)"
        for _, group in type_groups
    ]
    serialized = array_join(
        expr(f"concat(array(NULL), {', '.join(arrays)})").cast("array<string>"), ",", ""
    )
    return replace(serialized, lit(",0.000000"), lit(","))
