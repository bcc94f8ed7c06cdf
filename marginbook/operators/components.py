"""Connected components of merchants that share an attribute, such as a tax number or a terminal.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
In each iteration every node merges into a nearby node with the lowest hash, so the graph shrinks by a constant factor
regardless of its shape, and even a long chain needs only a logarithmic number of iterations. Each task first contracts
its own edges locally, similar to a map-side combine, which avoids most of the small final iterations.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from marginbook import settings
from marginbook.operators.joins import (
    Join,
    broadcast_join,
    broadcast_limit,
    lookup_join,
    salted_join,
)
from marginbook.sources.workspace import checkpoint, staged

# Each edge adds at most two nodes to the lookup, which stores two numbers per node.
_LOOKUP_BYTES_PER_EDGE = 96

# Number of Arrow batches a task contracts at a time, to bound its memory use.
_MAX_BUFFERED_BATCHES = 100


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], having: Column | None = None
) -> DataFrame:
    """Build edges ``(a, b)`` from each ``merchant`` to the lowest merchant ID with the same ``group_cols`` values.

    This connects a group with one edge per member rather than one per pair. ``having`` is an optional aggregate
    condition that a group must meet to be connected.
    """
    hub = F.min("merchant") if having is None else when(having, F.min("merchant"))
    hubs = members.groupBy(*group_cols).agg(
        hub.alias("b"), F.max("merchant").alias("_highest")
    )
    multi_member_hubs = hubs.where(col("b") < col("_highest")).drop("_highest")
    return (
        lookup_join(members, multi_member_hubs, group_cols)
        .select(col("merchant").alias("a"), "b")
        .dropna()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(merchant, component)`` for every merchant with an edge to another merchant.

    ``component`` is the ID of an arbitrary member of the component, and is the same for all its members.
    """
    iterations: list[tuple[DataFrame, bool]] = []
    for seed in count():
        edges = staged(_normalize_edges(edges))
        edge_count = edges.count()
        if not edge_count:
            break
        # Local contraction is more effective with more edges per task, so coalesce as the graph shrinks.
        edges = edges.coalesce(
            edge_count // settings.number(edges.sparkSession, settings.ROWS_PER_SALT)
            + 1
        )
        can_broadcast = edge_count * _LOOKUP_BYTES_PER_EDGE < broadcast_limit(edges)
        join_fn = (
            broadcast_join
            if can_broadcast
            else partial(salted_join, census=edges.withColumn("count", lit(1)))
        )
        mapping = checkpoint(_find_local_representatives(edges, seed))
        iterations.append((mapping, can_broadcast))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, join_fn), "b", mapping, join_fn
        )

    # Later iterations are smaller, so compose the mappings in reverse order.
    labels = edges.toDF("node", "into")
    for mapping, can_broadcast in reversed(iterations):
        labels = _relabel_nodes(
            mapping, "into", labels, broadcast_join if can_broadcast else salted_join
        )
        labels = labels if can_broadcast else staged(labels)
    return staged(labels.toDF("merchant", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node reachable through any single task's edges, returned as ``into``."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            ranks, first_idx, endpoints = np.unique(
                np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_idx]
            root = np.arange(len(ranks))
            left, right = endpoints.reshape(2, -1)
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]
                left, right = root[left], root[right]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "rank": ranks[root]}
            )

    # xxhash64 is a bijection on 64-bit integers, so a rank uniquely identifies its node.
    ranked = edges.select(
        "a",
        "b",
        *[xxhash64(lit(seed), endpoint).alias(f"rank_{endpoint}") for endpoint in "ab"],
    )
    candidates = ranked.mapInArrow(
        find_local_roots, "node bigint, root bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("root", "rank").alias("into"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, join_fn: Join
) -> DataFrame:
    joined = join_fn(df, mapping.toDF(column, "_target"), [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
