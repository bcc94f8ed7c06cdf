"""Reshape between wide format (one column per measure) and long format (``(measure, amount)`` rows).

The data is sparse: a row populates about 18 of its 400 measures. Summing all columns updates 400 decimal buffers per
row and shuffles as many per group. Dropping the nulls first and summing one long-format column is several times faster,
and Spark still applies partial aggregation before the shuffle.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from marginbook.functions.amounts import AMOUNT_TYPE, money
from marginbook.functions.literals import (
    array_sql,
    quoted,
    sql_text,
    string_array_literal,
)
from marginbook.functions.periods import period_to_index, month_index_to_period
from marginbook.operators.bundles import apply_bundled
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.schema import exact_sql, require_measures

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Packing:
    """SQL expressions that pack a row's measures into two arrays.

    Most measures share one compact decimal type and go into ``slots`` without a cast. Every other measure has a 0
    placeholder in ``slots`` and its value in ``others``, as a wide decimal. ``places`` holds each measure's index in
    ``others``, or -1 if it has the common type. ``filled`` lists the indices of the non-null slots.
    """

    slots: str
    others: str
    places: str
    filled: str
    amount_type: str

    @classmethod
    def of(cls, schema: StructType, measures: Sequence[str]) -> "_Packing":
        stored_measures = [name for name in measures if name != EACH_ROW]
        require_measures(schema, stored_measures)
        if duplicates := [
            name for name, count in Counter(measures).items() if count > 1
        ]:
            raise ValueError(
                f"measures that would be counted twice: {', '.join(duplicates)}"
            )
        fields = {field.name: field for field in schema}
        type_counts = Counter(
            dtype
            for name in stored_measures
            if isinstance(dtype := fields[name].dataType, DecimalType)
        )
        common_type = max(type_counts, key=type_counts.get, default=DecimalType(18, 0))
        slot_type = common_type.simpleString()
        amount_type = f"decimal(38,{max([6, *(dtype.scale for dtype in type_counts)])})"

        slot_exprs = []
        other_exprs = []
        other_indices = []
        for name in measures:
            if name != EACH_ROW and fields[name].dataType == common_type:
                slot_exprs.append(quoted(name))
                other_indices.append("-1")
            else:
                slot_exprs.append(f"CAST(0 AS {slot_type})")
                other_indices.append(str(len(other_exprs)))
                other_exprs.append(
                    f"CAST({'1' if name == EACH_ROW else exact_sql(fields[name])} AS {amount_type})"
                )
        slot_indices_sql = array_sql(
            (
                f"IF({slot} IS NULL, -1S, {index}S)"
                for index, slot in enumerate(slot_exprs)
            ),
            "smallint",
        )
        arrays = (
            array_sql(slot_exprs, slot_type),
            array_sql(other_exprs, amount_type),
            array_sql(other_indices, "int"),
        )
        return cls(*arrays, f"array_remove({slot_indices_sql}, -1S)", amount_type)


def to_long(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    measures: Sequence[str],
    row_transform: Step | None = None,
    compact: bool = False,
) -> DataFrame:
    """Unpivot to one row per non-null measure, with the ``id_cols``, ``measure`` and the exact ``amount``.

    ``measure_id`` is the measure's index in ``measures``, and the measure ``EACH_ROW`` is 1 in every row.
    ``row_transform`` may join, filter or add to the ID columns. It runs before the explode, while the measures are
    packed in arrays, which keeps the plan narrow enough for code generation. If it shuffles or sorts, set ``compact``:
    rows then hold only their non-null slots, at a tenth of the size.
    """
    packing = _Packing.of(df.schema, measures)
    arrays = {"_slots": packing.slots, "_others": packing.others}
    if compact:
        arrays |= {"_slots": f"array_compact({packing.slots})", "_ids": packing.filled}
    packed_df = df.select(
        *id_cols, *[expr(f"{array} AS {name}") for name, array in arrays.items()]
    )
    other_index = f"get({packing.places}, measure_id)"
    return (
        (row_transform(packed_df) if row_transform else packed_df)
        # The outer explode stops Spark from inferring a filter that would build the array a second time.
        .selectExpr("*", "posexplode_outer(_slots) AS (_slot, _value)")
        .withColumn(
            "measure_id", expr("CAST(get(_ids, _slot) AS int)" if compact else "_slot")
        )
        .where(
            f"_value IS NOT NULL AND ({other_index} < 0 OR get(_others, {other_index}) IS NOT NULL)"
        )
        .select(
            expr(f"* EXCEPT (_slot, _value, {', '.join(arrays)})"),
            measure_name(measures),
            expr(
                f"IF({other_index} < 0, CAST(_value AS {packing.amount_type}), get(_others, {other_index})) AS amount"
            ),
        )
    )


def measure_name(measures: Sequence[str]) -> Column:
    """Look up the ``measure`` name at index ``measure_id``. IDs are cheaper to group by and shuffle than names."""
    return get(string_array_literal(measures), "measure_id").alias("measure")


def sum_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the exact sum of each non-null measure per key, in long format.

    Set ``num_partitions`` for a large table with nearly as many keys as rows. The long-format rows are then shuffled
    in bundles to that many partitions; the result is the same.
    """
    long_df = to_long(df, keys, measures)
    if num_partitions is not None:
        long_df = apply_bundled(
            long_df.drop("measure"),
            keys,
            lambda bundled_df: bundled_df.repartition(num_partitions, *keys),
        )
    sums_df = long_df.groupBy(*keys, "measure_id").agg(F.sum("amount").alias("amount"))
    return sums_df.select(*keys, measure_name(measures), "amount")


def apply_with_packed_columns(
    df: DataFrame, columns: Sequence[str], transform: Step
) -> DataFrame:
    """Apply ``transform`` with ``columns`` packed into one struct, which joins and shuffles copy as a single block."""
    packed_cols = set(columns)
    other_cols = [name for name in df.columns if name not in packed_cols]
    packed_df = df.selectExpr(
        *map(quoted, other_cols),
        f"struct({', '.join(map(quoted, columns))}) AS _folded",
    )
    return transform(packed_df).selectExpr("* EXCEPT (_folded)", "_folded.*")


def control_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    as_type: str = AMOUNT_TYPE,
) -> DataFrame:
    """Return the exact sum of each measure per key, in wide format. An all-null measure sums to null."""
    require_measures(df.schema, measures)
    sum_exprs = [
        f"sum(CAST({exact_sql(df.schema[name])} AS {as_type})) AS {quoted(name)}"
        for name in measures
    ]
    return df.groupBy(*keys).agg(*map(expr, sum_exprs))


def collect_amount_map(
    key: Column | str, amount: Column | str, condition: Column | None = None
) -> Column:
    """Aggregate into a map from key to amount. Keys must be unique and from a bounded set, such as lines or months."""
    entry = struct(key, amount)
    return map_from_entries(
        collect_list(entry if condition is None else when(condition, entry))
    )


def map_lookup_sql(map_col: str, key: str) -> str:
    """Return SQL that looks up ``key`` in a map column built by :func:`collect_amount_map`, defaulting to 0."""
    return f"coalesce({quoted(map_col)}[{sql_text(key)}], CAST(0 AS {AMOUNT_TYPE}))"


def fill_missing_months(
    monthly_df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    first_period: int,
    last_period: int,
) -> DataFrame:
    """Zero-fill each key's monthly series from ``first_period`` to ``last_period``, and add the ``month`` index."""
    series_df = monthly_df.groupBy(*keys).agg(
        collect_amount_map("period", amount_col).alias("series")
    )
    months = explode(
        sequence(lit(period_to_index(first_period)), lit(period_to_index(last_period)))
    )
    period = month_index_to_period(col("month"))
    return series_df.withColumn("month", months).select(
        *keys,
        "month",
        period.alias("period"),
        money(col("series")[period]).alias(amount_col),
    )
