"""Exactly-once ingestion of the detail feed.

Duplicates can arrive arbitrarily late, so a state store would grow without bound, and deduplicating in it would shuffle
every 400-column row. Instead, each batch is reduced to row hashes and row positions. Only those are shuffled and
checked against the ingest log for the same months and buckets. The full rows are then written from the scan to the
table, excluding the positions of duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from marginbook.functions.amounts import total
from marginbook.functions.literals import quoted
from marginbook.operators.joins import fits_broadcast, null_safe_join
from marginbook.sources.layout import DETAIL
from marginbook.sources.publishing import PublishedTable
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint, output_folder
from marginbook.streaming.buckets import (
    BUCKET_KEYS,
    get_bucket_count,
    open_bucketed_table,
    rebalance_by_bucket,
    get_affected_buckets,
    with_bucket_columns,
)
from marginbook.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    FileStreamSource,
    StreamOptions,
    is_batch_published,
    run_streaming_query,
)

_KEYS = ["period", "source"]


def stream_drop_replays(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Deduplicate incoming detail rows, append them to the ``landed`` table, and return landed and dropped row counts.

    Rows are duplicates if they match on every column except ``loaded_at``.
    """
    output_dir = output_folder(spark, options.output_dir, "landing")
    landed_table = PublishedTable(spark, f"{output_dir}/landed", "batch")
    ingest_log = open_bucketed_table(spark, f"{output_dir}/receipts", options, "batch")
    num_buckets = get_bucket_count(ingest_log, options)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_published(landed_table, batch_id):
            return

        # A batch is a fixed list of file splits, so the generated IDs are the same each time it is read.
        indexed_df = batch_df.withColumn("position", monotonically_increasing_id())
        hashed_df = checkpoint(
            indexed_df.select(
                *_KEYS, _row_hash(batch_df.schema).alias("fingerprint"), "position"
            )
        )

        hashed_df = with_bucket_columns(hashed_df, "fingerprint", num_buckets)
        affected_buckets = get_affected_buckets(hashed_df)
        previous_log_df = (
            ingest_log.read(affected_buckets).where(col("batch") < batch_id)
            if ingest_log.exists()
            else None
        )
        batch_log_df = _build_ingest_log(hashed_df, previous_log_df).withColumn(
            "batch", lit(batch_id)
        )
        ingest_log.replace_partitions(
            rebalance_by_bucket(batch_log_df), progress={"buckets": num_buckets}
        )

        stored_log_df = ingest_log.read(
            [(*bucket, batch_id) for bucket in affected_buckets]
        )
        first_positions_df = stored_log_df.select(col("landed_from").alias("position"))
        duplicates_df = checkpoint(
            hashed_df.select("position").join(
                first_positions_df.dropna(), "position", "left_anti"
            )
        )
        join_strategy = "broadcast" if fits_broadcast(duplicates_df) else "merge"
        deduplicated_df = indexed_df.join(
            duplicates_df.hint(join_strategy), "position", "left_anti"
        ).drop("position")
        landed_table.replace_partition(
            batch_id, deduplicated_df, progress={"batch": batch_id}
        )

    source = FileStreamSource(Tables(spark, data_dir), DETAIL, options)
    run_streaming_query(
        [source], source.rows, "append", publish_batch, output_dir, options
    )

    received_counts_df = (
        ingest_log.read().groupBy(*_KEYS).agg(F.sum("copies").alias("received_rows"))
    )
    measure_sums = [
        total(measure).alias(measure) for measure in ("volume", "net_commission")
    ]
    landed_totals_df = (
        landed_table.read()
        .groupBy(*_KEYS)
        .agg(count("*").alias("landed_rows"), *measure_sums)
    )
    dropped_count = col("received_rows") - col("landed_rows")
    return null_safe_join(received_counts_df, landed_totals_df, _KEYS, "inner").select(
        *_KEYS,
        "received_rows",
        "landed_rows",
        dropped_count.alias("dropped_rows"),
        "volume",
        "net_commission",
    )


def _row_hash(schema: StructType) -> Column:
    """Return the SHA-256 hash of all columns except ``loaded_at``."""
    # Adding 0 normalizes -0.0 to 0.0, so that both hash to the same value.
    field_exprs = [
        f"{quoted(field.name)}{' + 0' if isinstance(field.dataType, DoubleType) else ''} AS {quoted(field.name)}"
        for field in schema
        if field.name != "loaded_at"
    ]
    return unhex(
        sha2(
            to_json(
                expr(f"struct({', '.join(field_exprs)})"), {"ignoreNullFields": "true"}
            ),
            256,
        )
    )


def _build_ingest_log(
    hashed_df: DataFrame, previous_log_df: DataFrame | None
) -> DataFrame:
    """Build one log entry per row hash in the batch.

    ``copies`` is the number of occurrences. ``landed_from`` is the position of the first one, or null if an earlier
    batch already ingested the row.
    """
    hash_counts_df = hashed_df.groupBy(*BUCKET_KEYS, *_KEYS, "fingerprint").agg(
        count("*").alias("copies"), F.min("position").alias("landed_from")
    )
    if previous_log_df is None:
        return hash_counts_df
    seen_hashes_df = previous_log_df.where(col("landed_from").isNotNull()).select(
        "fingerprint", lit(True).alias("known")
    )
    if fits_broadcast(batch_hashes_df := hashed_df.select("fingerprint")):
        # For a small batch, prefilter the log with a broadcast semi join to avoid shuffling unrelated entries.
        seen_hashes_df = seen_hashes_df.join(
            broadcast(batch_hashes_df), "fingerprint", "left_semi"
        )
    return (
        hash_counts_df.join(seen_hashes_df, "fingerprint", "left")
        .withColumn("landed_from", when(col("known").isNull(), col("landed_from")))
        .select(*hash_counts_df.columns)
    )
