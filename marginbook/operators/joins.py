"""Left joins to a lookup table that has one row per key but grows with the data.

The lookup is broadcast only after its size has been measured. Above the broadcast limit, a shuffle join is used and
skewed keys are salted. Both strategies return the same rows, and both are null-safe.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from marginbook import settings

# Minimum fraction of all rows per salt bucket. Its inverse is an upper bound on the number of skewed keys.
_MIN_SHARE_PER_SALT = 1 / 500_000
_BYTES_PER_FIELD = 16

# Common signature of the lookup joins: (rows, lookup, keys) -> joined DataFrame.
Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def broadcast_limit(rows: DataFrame) -> int:
    """Return the lookup broadcast threshold, in bytes, for the DataFrame's session."""
    return settings.number(rows.sparkSession, settings.BROADCAST_BYTES)


def fits_broadcast(rows: DataFrame, copies: int = 1) -> bool:
    """Return whether ``copies`` copies of a flat DataFrame fit within the broadcast limit.

    The size estimate includes string and binary lengths. Triggers a Spark job.
    """
    if broadcast_limit(rows) <= 0:
        return False
    row_bytes = lit(_BYTES_PER_FIELD * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return copies * (rows.agg(F.sum(row_bytes)).first()[0] or 0) < broadcast_limit(rows)


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the lookup, broadcasting it if it fits. Both inputs are read more than once, so should be cheap."""
    return (
        broadcast_join(rows, lookup, keys)
        if fits_broadcast(lookup)
        else salted_join(rows, lookup, keys)
    )


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup that is known to fit within the broadcast limit."""
    return null_safe_join(rows, broadcast(lookup), keys, "left")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    census: DataFrame | None = None,
    total: int | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join a lookup of any size, salting skewed keys.

    ``census`` optionally supplies the keys with a ``count`` column, which avoids counting them in ``rows``. Triggers a
    Spark job unless ``total``, the sum of those counts, is given.

    A skewed key's lookup row is replicated once per salt. A row's salt is derived from its input partition ID, which
    splits even identical rows and is stable across task retries. Skewed keys are broadcast as hashes.

    If the lookup rows are much larger than the rows they join to, a single input partition can overload a task. In that
    case, give those rows a higher count in ``census`` and pass ``spread_by`` columns, whose hash is used as the salt.
    """
    if census is None:
        census = rows.select(*keys, lit(1).alias("count"))
    if total is None:
        total = census.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(
        settings.number(rows.sparkSession, settings.ROWS_PER_SALT),
        total * _MIN_SHARE_PER_SALT,
    )
    if total <= rows_per_salt:
        return null_safe_join(rows, lookup.hint("merge"), keys, "left")

    # Cast to the lookup's key types, since equal values of different types hash differently.
    key_hash = xxhash64(*[col(key).cast(lookup.schema[key].dataType) for key in keys])
    key_salts = census.groupBy(key_hash.alias("_hash")).agg(
        ceil(F.sum("count") / rows_per_salt).cast("int").alias("_salts")
    )
    skewed_keys = broadcast(key_salts.where(col("_salts") > 1))
    salt_count = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.withColumn("_hash", key_hash).join(
            skewed_keys, "_hash", "left"
        )
        return with_salt_count.withColumn("_salt", salt).drop("_hash", "_salts")

    salted_rows = add_salt(
        rows,
        pmod(xxhash64(*spread_by) if spread_by else spark_partition_id(), salt_count),
    )
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return null_safe_join(
        salted_rows, salted_lookup.hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe key comparison, returning each join key column once."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
