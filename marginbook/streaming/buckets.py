"""Persisted state partitioned by month and hash bucket, so a micro-batch reads and writes only affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from marginbook.functions.periods import plausible_period_or_zero
from marginbook.sources.publishing import PublishedTable
from marginbook.streaming.feeds import StreamOptions

BUCKET_KEYS = ("month", "bucket")


def open_bucketed_table(
    spark: SparkSession, path: str, options: StreamOptions, *extra_columns: str
) -> PublishedTable:
    """Open a table partitioned by month, bucket and any extra columns, in that order."""
    return PublishedTable(
        spark, path, [*BUCKET_KEYS, *extra_columns], keep_replaced=options.keep_replaced
    )


def get_bucket_count(table: PublishedTable, options: StreamOptions) -> int:
    """Return the number of buckets per month, which is fixed by the table's first batch."""
    return table.progress().get("buckets", options.buckets)


def with_bucket_columns(df: DataFrame, key_column: str, num_buckets: int) -> DataFrame:
    """Add a ``month`` column derived from the period and a ``bucket`` column derived from a hash of the key."""
    bucket = pmod(xxhash64(key_column), lit(num_buckets)).cast("int")
    return df.withColumns(
        {"month": plausible_period_or_zero(col("period")), "bucket": bucket}
    )


def get_affected_buckets(df: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct (month, bucket) pairs. The result is bounded because invalid periods map to month 0."""
    return sorted(map(tuple, df.select(*BUCKET_KEYS).distinct().collect()))


def rebalance_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance by bucket before writing, so a small bucket produces one file and a large one is split across tasks."""
    return df.hint("rebalance", *BUCKET_KEYS)
