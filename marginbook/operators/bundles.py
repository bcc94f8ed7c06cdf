"""Pack long-format rows into bundles to reduce shuffle size.

A merchant has about twenty long-format rows per month, and very few of them can be combined map-side. Shuffled
individually, each row repeats its keys, and Spark's partial aggregation hash table grows with the task until it spills.
A bundle stores the keys once and the other columns as arrays, and is built from a bounded chunk of rows.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.types import ArrayType, StructField, StructType

from marginbook import settings

_ENTRIES_PER_RUN = 500_000


def apply_bundled(
    entries: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Bundle long-format rows by key, apply a transform that shuffles on those keys, then unpack the result.

    The rows must have a decimal ``amount``. Within a chunk, rows that differ only in amount are merged into one with
    the exact sum. A skewed key therefore sends one bundle per chunk, regardless of its row count.
    """
    dimension_cols = [name for name in entries.columns if name not in (*keys, "amount")]
    array_cols = [*dimension_cols, "amount"]
    array_fields = [
        StructField(name, ArrayType(entries.schema[name].dataType))
        for name in array_cols
    ]

    def bundle_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        # Arrow does not check sums for overflow, but it does check the cast back from a wider type.
        amount_type = chunk["amount"].type
        wide_amount = chunk["amount"].cast(pa.decimal256(76, amount_type.scale))
        by_entry = chunk.append_column("_wide", wide_amount).group_by(
            [*keys, *dimension_cols], use_threads=False
        )
        # Sorting makes the same arrays repeat across bundles, which improves compression.
        sums = by_entry.aggregate([("_wide", "sum")]).sort_by(
            [(name, "ascending") for name in dimension_cols]
        )
        by_key = sums.append_column(
            "amount", sums["_wide_sum"].cast(amount_type)
        ).group_by(keys, use_threads=False)
        bundles = by_key.aggregate([(name, "list") for name in array_cols])
        return (
            bundles.rename_columns({f"{name}_list": name for name in array_cols})
            .select([*keys, *array_cols])
            .to_batches()
        )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= _ENTRIES_PER_RUN:
                yield from bundle_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from bundle_chunk(pa.Table.from_batches(buffer))

    bundles = entries.mapInArrow(
        bundle_partition,
        StructType([*(entries.schema[key] for key in keys), *array_fields]),
    )
    return (
        transform(bundles)
        .select(*keys, inline(arrays_zip(*array_cols)))
        .select(*entries.columns)
    )


def estimate_task_count(wide_df: DataFrame) -> int:
    """Estimate the number of tasks needed to process a wide DataFrame in long format.

    Triggers a Spark job, which reads no measure columns. Spark would otherwise size tasks by shuffle bytes, which are
    a small fraction of the size of the unpacked bundles.
    """
    spark = wide_df.sparkSession
    required_tasks = ceil(
        wide_df.count() / settings.number(spark, settings.ROWS_PER_TASK)
    )
    return max(required_tasks, spark.sparkContext.defaultParallelism)
