"""K-nearest-neighbour search on a single value column, for groups of any size.

Query rows and candidates are ranked together, which gives each query row its insertion point among the sorted
candidates. Its neighbours lie in a fixed rank range around that point, so there is no need to collect a whole group or
to cross join query rows with candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from marginbook.operators.joins import null_safe_join, salted_join
from marginbook.operators.ranking import with_running_totals
from marginbook.sources.workspace import staged


def with_nearest_neighbours(
    query_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    k: int,
) -> DataFrame:
    """Add ``nearest``: an array of the ``k`` candidate rows with the same keys closest in ``value_col``, nearest first.

    Keys are compared null-safely. ``id_col`` must be unique within a group, and ties in distance go to the lower ID.
    A group with fewer than ``k`` candidates returns all of them. Values and IDs must not be null.
    """
    # Only the first k candidates with the same value can be selected. Spark drops the rest before the shuffle.
    tie_rank = row_number().over(Window.partitionBy(*keys, value_col).orderBy(id_col))
    numbered_df = candidates_df.select(
        *keys,
        value_col,
        id_col,
        struct("*").alias("_candidate"),
        tie_rank.alias("_place")
    )
    combined_df = query_df.unionByName(
        numbered_df.where(col("_place") <= k).drop("_place"), allowMissingColumns=True
    )
    is_candidate = col("_candidate").isNotNull()
    ranked_df = with_running_totals(
        combined_df, keys, [value_col, id_col], {"candidates": is_candidate.cast("int")}
    )
    ranked_df = staged(
        ranked_df.drop("total_candidates").withColumnRenamed(
            "running_candidates", "_rank"
        )
    )

    # Search further below the insertion point: among ties at the farthest value needed, the lowest IDs rank farthest away.
    positioned_df = ranked_df.where(~is_candidate).select(
        *query_df.columns, col("_rank").alias("_gap")
    )
    rank_range = sequence(col("_gap") - 2 * k + 2, col("_gap") + k)
    search_ranks_df = (
        positioned_df.select(*keys, "_gap")
        .distinct()
        .withColumn("_rank", explode(rank_range))
    )
    candidate_ranks_df = ranked_df.where(is_candidate).select(
        *keys, "_rank", "_candidate"
    )
    by_position = null_safe_join(
        search_ranks_df, candidate_ranks_df, [*keys, "_rank"], "inner"
    ).groupBy(*keys, "_gap")

    def distance_sort_key(candidate: Column) -> Column:
        return struct(
            F.abs(candidate[value_col] - col(value_col)),
            candidate[id_col],
            candidate.alias("row"),
        )

    sorted_candidates = sort_array(
        transform(coalesce("_around", array()), distance_sort_key)
    )["row"]
    joined_df = salted_join(
        positioned_df,
        by_position.agg(collect_list("_candidate").alias("_around")),
        [*keys, "_gap"],
    )
    return joined_df.select(
        *query_df.columns, F.slice(sorted_candidates, 1, k).alias("nearest")
    )
