"""Shared operator utilities: row keys, fold assignment, labelled sampling and text UDFs.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Both are nullable, and duplicate rows are allowed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from marginbook.llm.kernels.texts import CHUNK_BYTES, iter_chunk_slices
from marginbook.operators.joins import broadcast_limit
from marginbook.sources.workspace import staged

NUM_FOLDS = 5
KEY_TYPE = "struct<id: bigint, tag: bigint>"

_SAMPLING_HASH_RANGE = 2**62
_BITS_PER_KEY, _BYTES_PER_WORD = 32, 48
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()
_SAVED_CONF_VALUES: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def settled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage and free its shuffle files immediately instead of waiting for GC."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return staged(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. With concurrent threads, the last to exit restores the original value."""
    with _CONF_LOCK:
        _SAVED_CONF_VALUES.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CONF_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _SAVED_CONF_VALUES[spark].pop())


def split_by_keys(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling it, into possible matches and definite non-matches for ``key`` in ``keys``.

    The keys are hashed into a bitset (a single-hash Bloom filter) capped at the broadcast limit. False positives
    increase as it fills, so possible matches still have to be joined. Non-matches can bypass the join.
    """
    num_words = max(
        min(
            keys.count() * _BITS_PER_KEY // 64, broadcast_limit(rows) // _BYTES_PER_WORD
        ),
        1,
    )
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    word_index = pmod(xxhash64(key), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(key), lit(64))
    )
    bitset = settled(
        keys.groupBy(word_index.alias(word_col)).agg(bit_or(bit_mask).alias(bits_col))
    )
    joined = rows.withColumn(word_col, word_index).join(
        broadcast(bitset), word_col, "left"
    )
    might_match = coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(might_match).drop(word_col, bits_col), joined.where(
        ~might_match
    ).drop(word_col, bits_col)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def sanitized_text() -> Column:
    """Return ``text`` with replacement characters in place of invalid UTF-8, treating null as empty."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> Column:
    """Return a non-null key that distinguishes documents unless both their id and text are equal.

    The tag is a 64-bit hash because one id can have many texts: at 32 bits, about 80,000 texts would likely collide.
    """
    text = text_bytes()
    non_null_id = coalesce(col("doc_id").cast("bigint"), xxhash64(lit("no id"), text))
    # Cast to the type the key has when read back, so joining against stored keys needs no extra shuffle.
    return F.struct(non_null_id, xxhash64(text)).cast(KEY_TYPE)


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``NUM_FOLDS``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and expand its fields into columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a function returning one value per text to a non-null binary column, in chunks of ``chunk_bytes``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it a second time for a filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text)


def bounded_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most ``size`` rows, taking those with the lowest key hashes.

    Rows are counted and prefiltered first, so tasks emit about ``2 * size`` rows in total rather than ``size`` each.
    """
    key_hash = pmod(xxhash64(*keys), lit(_SAMPLING_HASH_RANGE))
    return (
        rows.where(key_hash < _SAMPLING_HASH_RANGE * (2 * size / max(rows.count(), 1)))
        .orderBy(key_hash)
        .limit(size)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for a hash-based sample of at most ``max_examples`` documents labelled 0 or 1.

    Duplicate ids are resolved by taking the maximum label and the maximum text.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    matched_labels = deduplicated_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(matched_labels, max_examples, "doc_id")
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "text", "label")
    )
