"""A keyed merge-on-read table whose upsert cost scales with the size of the update.

Rewriting a bucket for each batch would make updating a few merchants as expensive as rewriting their month. Instead, a
batch appends a *layer* to each affected bucket, and reads merge a key's rows across all layers. A new layer is
compacted with the most recent layers as long as they are not much larger than it. Layer sizes therefore decrease
geometrically from oldest to newest, which keeps both the layer count and write amplification logarithmic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, max_by

from marginbook.operators.joins import fits_broadcast, null_safe_join
from marginbook.streaming.buckets import (
    BUCKET_KEYS,
    get_bucket_count,
    open_bucketed_table,
    rebalance_by_bucket,
    with_bucket_columns,
)
from marginbook.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    is_batch_published,
)

# A layer is not compacted while its row count exceeds this multiple of the new layer's row count.
_GROWTH_FACTOR = 4

# Aggregates a column's values for one key across layers.
AggregateFn = Callable[[str], Column]

_BucketKey = tuple[int, int]


def latest(column: str) -> Column:
    """Return the column's value from the most recent batch (last write wins)."""
    return max_by(column, "batch")


class LayeredTable:
    """A table keyed by ``keys`` and partitioned by month, bucket and batch.

    ``period`` and ``merchant`` determine the bucket. A key is treated as deleted if its merged row matches
    ``is_tombstone``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        aggregate_fn: AggregateFn,
        is_tombstone: Column,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ):
        self._table = open_bucketed_table(spark, path, options, "batch")
        self._buckets = get_bucket_count(self._table, options)
        self._keys = list(keys)
        self._combine = aggregate_fn
        self._is_void = is_tombstone

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge ``updates_df`` into the table. It must have unique keys and is evaluated twice.

        The batch ID is committed together with the rows, so replaying a batch is a no-op.
        """
        if is_batch_published(self._table, batch_id):
            return
        layer_df = with_bucket_columns(
            updates_df, "merchant", self._buckets
        ).withColumn("batch", lit(batch_id))
        layers_by_bucket = self._layers()
        compacted_partitions = []
        fully_compacted_buckets = []
        for bucket, row_count in _count_rows_per_bucket(layer_df).items():
            layers = layers_by_bucket.setdefault(bucket, [])
            while layers and layers[-1][1] <= _GROWTH_FACTOR * row_count:
                layer_batch_id, layer_row_count = layers.pop()
                compacted_partitions.append((*bucket, layer_batch_id))
                row_count += layer_row_count
            if not layers:
                fully_compacted_buckets.append("/".join(map(str, bucket)))
            layers.append([batch_id, row_count])

        if compacted_partitions:
            merged_df = self._combined(
                layer_df.unionByName(self._table.read(compacted_partitions))
            )
            layer_df = merged_df.withColumn("batch", lit(batch_id)).select(
                layer_df.columns
            )
        # A tombstone must be retained as long as an older layer may contain its key.
        retained_df = layer_df.where(
            ~(
                self._is_void
                & concat_ws("/", *BUCKET_KEYS).isin(fully_compacted_buckets)
            )
        )
        layer_metadata = [
            [*bucket, layers] for bucket, layers in layers_by_bucket.items()
        ]
        progress = {
            "batch": batch_id,
            "buckets": self._buckets,
            "layers": layer_metadata,
        }
        self._table.replace_partitions(
            rebalance_by_bucket(retained_df), compacted_partitions, progress
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``keys_df``.

        ``keys_df`` must contain ``period`` and ``merchant``, and may contain other key columns.
        """
        if keys_df is None:
            stored_df = self._table.read()
        else:
            pruned_df = self._table.read(
                _count_rows_per_bucket(
                    with_bucket_columns(keys_df, "merchant", self._buckets)
                )
            )
            hinted_keys_df = keys_df.hint(
                "broadcast" if fits_broadcast(keys_df) else "merge"
            )
            stored_df = null_safe_join(
                pruned_df, hinted_keys_df, keys_df.columns, "left_semi"
            )
        return self._combined(stored_df).where(~self._is_void).drop(*BUCKET_KEYS)

    def _layers(self) -> dict[_BucketKey, list[list[int]]]:
        """Return each bucket's layers, oldest first, as ``[batch ID, upper bound on row count]`` pairs."""
        layer_metadata = (
            self._table.progress()["layers"] if self._table.exists() else []
        )
        return {(month, bucket): layers for month, bucket, layers in layer_metadata}

    def _combined(self, df: DataFrame) -> DataFrame:
        value_schema = df.drop(*BUCKET_KEYS, *self._keys, "batch").schema
        agg_exprs = [
            self._combine(field.name).cast(field.dataType).alias(field.name)
            for field in value_schema
        ]
        return df.groupBy(*self._keys, *BUCKET_KEYS).agg(*agg_exprs)


def _count_rows_per_bucket(df: DataFrame) -> dict[_BucketKey, int]:
    return {
        (month, bucket): count
        for month, bucket, count in df.groupBy(*BUCKET_KEYS).count().collect()
    }
