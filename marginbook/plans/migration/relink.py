"""Record linkage by amounts for terminal records whose keys were corrupted by the migration.

This is a set similarity join with prefix filtering, where each *token* is a measure and its sum. Two sets that share
80% of their tokens must share one token among the rarest 20% of each, or two if that prefix is extended by one token
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). The join uses pairs of rare tokens because they are
more selective: many terminals share one tariff, but few share two. Records with identical tokens are deduplicated into
a *profile* and compared once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from marginbook.functions.amounts import CENTS_TYPE
from marginbook.operators import compare
from marginbook.operators.conform import TERMINAL_KEYS, Systems, conform_systems
from marginbook.operators.joins import lookup_join, salted_join
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import staged

_PARTNER_KEYS = ("period", "merchant", "terminal")


def relink_terminals(
    spark: SparkSession, data_dir: str, percent: int = 80, min_agreeing: int = 3
) -> DataFrame:
    """Link each terminal key found in only one system to the key with matching amounts in the other system.

    Two such *orphans* are candidates if their sources match, their periods match or one is null, and their sums match
    to the cent on at least ``min_agreeing`` measures and at least ``percent`` percent of the measures that either has.
    Orphans that are each other's unique best candidate are ``LINKED``. Any other orphan is ``AMBIGUOUS`` if it has
    candidates and ``UNMATCHED`` otherwise.
    """
    tables = Tables(spark, data_dir)
    orphans = staged(
        _find_unmatched_keys(conform_systems(tables.legacy, tables.migrated))
    )
    profiles = staged(
        orphans.where(size("tokens") >= min_agreeing)
        .groupBy("profile", "side", "period", "source", "tokens")
        .agg(count("*").alias("orphans"), F.min(struct(*_PARTNER_KEYS)).alias("key"))
    )
    intersection_size = size(array_intersect("one.tokens", "other.tokens"))
    union_size = size(array_union("one.tokens.measure", "other.tokens.measure"))
    candidates = (
        _generate_candidate_pairs(profiles, percent, min_agreeing)
        .withColumn("agreeing", intersection_size)
        .where(
            (col("agreeing") >= min_agreeing)
            & (100 * col("agreeing") >= percent * union_size)
        )
        .withColumn("similarity", col("agreeing") / union_size)
    )
    partner = col("partner")
    status = (
        when(partner.isNotNull(), "LINKED")
        .when(col("has_candidates"), "AMBIGUOUS")
        .otherwise("UNMATCHED")
    )
    return lookup_join(
        orphans, staged(_find_mutual_best_matches(candidates)), ["profile"]
    ).select(
        *["side", *TERMINAL_KEYS, status.alias("status")],
        *[partner["key"][name].alias(f"partner_{name}") for name in _PARTNER_KEYS],
        partner["agreeing"].alias("agreeing_measures"),
    )


def _find_unmatched_keys(systems: Systems) -> DataFrame:
    """Return the keys found on only one side, with their ``tokens`` and a ``profile`` hash of the matching fields."""
    aligned = compare.align_sides(
        systems.left, systems.right, TERMINAL_KEYS, systems.paired, null_safe=True
    )
    cents = coalesce("left_value", "right_value").cast(CENTS_TYPE)
    token = when(
        (col("measure") != EACH_ROW) & (cents != 0),
        struct("measure", cents.alias("cents")),
    )
    return (
        aligned.where(col("in_left") != col("in_right"))
        .groupBy(
            when(col("in_left"), "LEFT").otherwise("RIGHT").alias("side"),
            *TERMINAL_KEYS,
        )
        .agg(sort_array(collect_list(token)).alias("tokens"))
        .withColumn(
            "profile",
            unhex(sha2(to_json(struct("side", "period", "source", "tokens")), 256)),
        )
    )


def _generate_candidate_pairs(
    profiles: DataFrame, percent: int, min_agreeing: int
) -> DataFrame:
    """Pair profiles from opposite sides (``one``, ``other``) that pass the blocking, prefix and length filters."""
    profile_tokens = profiles.select(
        "profile", "side", "period", "source", explode("tokens").alias("token")
    )
    on_both_sides = (F.min("side") != F.max("side")).alias("is_shared")
    frequencies = staged(
        profile_tokens.groupBy("source", "token").agg(
            count("*").alias("count"), on_both_sides
        )
    )
    sorted_tokens = sort_array(collect_list(struct("is_shared", "count", "token")))
    max_mismatches = floor(count("*") * (100 - percent) / 100).cast("int")
    use_pairs = min_agreeing > 1
    prefix = F.filter(
        F.slice(sorted_tokens, 1, max_mismatches + 1 + int(use_pairs)),
        lambda entry: entry["is_shared"],
    )["token"]
    signatures = staged(
        salted_join(
            profile_tokens, frequencies, ["source", "token"], census=frequencies
        )
        .groupBy("profile", "side", "period", "source")
        .agg(prefix.alias("prefix"), count("*").alias("size"))
        .withColumn("venue", explode(_period_blocking_keys()))
        .select(
            "side",
            "source",
            "venue",
            explode(_signatures(use_pairs)).alias("signature"),
            "profile",
            "size",
        )
    )
    left, right = (
        signatures.where(col("side") == side).drop("side") for side in ("LEFT", "RIGHT")
    )
    join_keys = ["source", "venue", "signature"]
    size_columns = ["size", "other_size"]
    pairs = staged(
        salted_join(
            left, right.toDF(*join_keys, "other_profile", "other_size"), join_keys
        )
        .where(
            col("other_profile").isNotNull()
            & (100 * least(*size_columns) >= percent * greatest(*size_columns))
        )
        .select("profile", "other_profile")
        .distinct()
    )
    profile_details = profiles.select(
        "profile", struct("profile", "orphans", "key", "tokens").alias("one")
    )
    with_left_details = salted_join(pairs, profile_details, ["profile"])
    return salted_join(
        with_left_details,
        profile_details.toDF("other_profile", "other"),
        ["other_profile"],
    )


def _signatures(use_pairs: bool) -> Column:
    """Hash every pair of tokens in ``prefix``, or each token on its own if one matching measure can be enough."""
    if not use_pairs:
        return transform("prefix", lambda token: xxhash64(token))

    def hash_with_preceding(token: Column, index: Column) -> Column:
        return transform(
            F.slice("prefix", 1, index), lambda preceding: xxhash64(preceding, token)
        )

    return flatten(transform("prefix", hash_with_preceding))


def _period_blocking_keys() -> Column:
    """Build blocking keys so that opposite-side orphans share exactly one if their periods can match, else none.

    An orphan is keyed by its period, or by its side name if the period is null. It is also keyed by the opposite side's
    name to match that side's null periods, except for left orphans with a null period, which would then match twice.
    """
    period = col("period").cast("string")
    side = col("side")
    opposite_side_key = when(side == "RIGHT", "LEFT").when(period.isNotNull(), "RIGHT")
    return array_compact(array(coalesce(period, side), opposite_side_key))


def _find_mutual_best_matches(candidates: DataFrame) -> DataFrame:
    """Return the profiles that have candidates, with ``partner`` set where the best match is unique and mutual."""

    def build_directed_match(from_col: str, to_col: str) -> Column:
        candidate = struct(f"{to_col}.*", "agreeing").dropFields("tokens")
        return struct(f"{from_col}.profile", candidate.alias("favourite"))

    best_matches = staged(
        candidates.select(
            "similarity",
            inline(
                array(
                    build_directed_match("one", "other"),
                    build_directed_match("other", "one"),
                )
            ),
        )
        .groupBy("profile", "similarity")
        .agg(
            when(F.sum("favourite.orphans") == 1, F.min("favourite")).alias("favourite")
        )
        .groupBy("profile")
        .agg(max_by("favourite", "similarity").alias("favourite"))
    )
    forward_matches = best_matches.withColumn("choice", col("favourite.profile"))
    reverse_matches = forward_matches.select("choice", "profile", lit(True)).toDF(
        "profile", "choice", "is_mutual"
    )
    return forward_matches.join(
        reverse_matches.dropna(), ["profile", "choice"], "left"
    ).select(
        "profile",
        lit(True).alias("has_candidates"),
        when(col("is_mutual"), col("favourite")).alias("partner"),
    )
