"""Hash partitioning of document pieces into balanced, bounded pools, each packed by a single task.

Pool assignment depends only on piece content, so a corpus yields the same pools regardless of input partitioning.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from marginbook.llm.corpus import settled
from marginbook.operators.joins import lookup_join

# Identical pieces stay together up to this fraction of a pool. Larger groups are salted into buckets of that size.
_SALT_BUCKET_FRACTION = 1 / 64


def pack_in_pools(
    pieces: DataFrame,
    weight: Column,
    pool_weight: int,
    pack: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Partition pieces into pools with a total weight of about ``pool_weight`` and apply ``pack`` to each pool.

    ``pack`` receives the pieces sorted by ``n_tokens`` descending, with ties broken by the remaining columns, which
    must not be nested. It must number ``sequence_id`` from 0; the ids are then remapped to be unique across pools.
    """
    if pool_weight < 1:
        raise ValueError("the size of a pool must be positive")
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.columns if name != "n_tokens"),
    ]
    hashed = settled(
        pieces.select(
            struct("*").alias("piece"),
            xxhash64("*").alias("lot"),
            weight.alias("weight"),
        )
    )
    n_pools = (hashed.agg(F.sum("weight")).first()[0] or 0) // pool_weight + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        expanded = pool["piece"].take(
            np.repeat(np.arange(len(pool)), pool["copies"].to_numpy())
        )
        packed = pack(pa.Table.from_struct_array(expanded).sort_by(sort_keys))
        global_ids = (
            packed["sequence_id"].to_numpy() * n_pools + pool["pool"][0].as_py()
        )
        return packed.set_column(
            packed.column_names.index("sequence_id"),
            "sequence_id",
            pa.array(global_ids),
        )

    pooled = salt_repeated_pieces(hashed, pool_weight).select(
        "piece", "copies", pmod("lot", lit(n_pools)).alias("pool")
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def salt_repeated_pieces(hashed_pieces: DataFrame, pool_weight: int) -> DataFrame:
    """Convert materialized ``(piece, lot, weight)`` rows to ``(piece, lot, copies)``, salting skewed ``lot`` hashes.

    Copies of a heavily duplicated piece are counted and split into buckets, each with its own salted ``lot``.
    """
    count = col("count")
    bucket_start = col("first")
    bucket_size = greatest(
        floor(pool_weight * _SALT_BUCKET_FRACTION / col("weight")), lit(1)
    )
    unsalted_columns = ["piece", "lot", lit(1).cast("bigint").alias("copies")]
    skewed_keys = settled(
        hashed_pieces.groupBy("lot", "weight")
        .count()
        .where(count > bucket_size)
        .drop("weight")
    )
    if skewed_keys.isEmpty():
        return hashed_pieces.select(unsalted_columns)
    with_counts = lookup_join(hashed_pieces, skewed_keys, ["lot"])
    salted = (
        with_counts.where(count.isNotNull())
        .groupBy(hashed_pieces.columns)
        .count()
        .withColumn("first", explode(sequence(lit(0), count - 1, bucket_size)))
        .select(
            "piece",
            xxhash64("lot", bucket_start),
            least(count - bucket_start, bucket_size),
        )
    )
    return with_counts.where(count.isNull()).select(unsalted_columns).union(salted)
