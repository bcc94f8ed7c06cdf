"""Merkle manifests: a single root hash that commits to a dataset, with a compact inclusion proof for every row.

Rows are hashed into *leaves*, which are sorted by key within each *shard*. Each level is built by hashing groups of
``arity`` consecutive nodes from the level below (the last group may be smaller) until one node remains, the shard's
*subroot*. The subroots, in shard order, are hashed into the *root* the same way. Digests are lowercase hex SHA-256.

Only every ``stride``-th level is stored. The intermediate levels form aligned subtrees of bounded size. Each subtree is
rebuilt from its stored descendants within a single row and discarded once its sibling hashes are extracted. Proofs are
built top-down, so the steps shared by a subtree's leaves are shuffled only once, and a shard of any size is distributed
across all tasks. The implementation uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    greatest,
    inline_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from marginbook.llm.arrays import bind_once
from marginbook.llm.corpus import settled
from marginbook.operators.joins import lookup_join, null_safe_join, salted_join
from marginbook.operators.ranking import with_running_totals
from marginbook.sources.files import Folder

_SUMMARY_FILE = "_manifest.json"
_SHARDS, _TOP = "shards", "top"
_POSITION_COLUMNS = ["shard", "position"]
_LEAF_COLUMNS = ["shard", "key", "digest"]
_PROOF_COLUMNS = ("key", "shard", "leaf", "subroot", "root", "proof")


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Branching factor and storage settings for a manifest's Merkle trees.

    Attributes:
        arity: The number of children per node.
        stride: The interval between stored levels. Does not affect hashes or proofs.
    """

    arity: int = 2
    stride: int = 8

    def __post_init__(self):
        if self.arity < 2 or self.stride < 1 or self.span > 2**16:
            raise ValueError(
                "arity must be at least 2 and stride at least 1, for subtrees of at most 65,536 nodes"
            )

    @property
    def span(self) -> int:
        """The number of stored nodes covered by one node of the next stored level."""
        return self.arity**self.stride


def leaf_hash(*fields: Column | str) -> Column:
    """Hash a row's fields, encoding nulls as ``-`` and other values as ``<byte length>:<string value>``."""
    values = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    ]
    return _hash(concat(*encoded))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return aggregate(
        proof, leaf, lambda node, step: _hash(concat(step["left"], node, step["right"]))
    )


def write_manifest(
    rows: DataFrame,
    path: str,
    fields: Sequence[str],
    key: str = "doc_id",
    shard: str = "lang",
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> "Manifest":
    """Hash the ``fields`` of every row and write the manifest to a new directory at ``path``.

    Null keys and the null shard sort first, and shards are ordered by their UTF-8 bytes. Rows with equal keys are
    ordered by leaf hash, and each duplicate row gets its own leaf. Text of any length is hashed in full, in a single
    pass. Other columns are ignored. Empty input produces a manifest with no root.
    """
    folder = Folder(rows.sparkSession, path)
    columns = {"fields": list(fields), "key": key, "shard": shard}
    shard_levels = _write_levels(
        settled(_leaves(rows, **columns)), f"{folder.path}/{_SHARDS}", shape
    )
    subroots = (
        shard_levels[-1]
        .select(lit(""), "shard", "digest")
        .toDF("shard", "key", "digest")
    )
    top_levels = _write_levels(subroots, f"{folder.path}/{_TOP}", shape)
    root = next((node.digest for node in top_levels[-1].collect()), None)
    # Write the summary last so that a partially written manifest cannot be opened.
    level_counts = {_SHARDS: len(shard_levels), _TOP: len(top_levels)}
    folder.write_json(
        _SUMMARY_FILE,
        {"root": root, **columns, "shape": asdict(shape), "levels": level_counts},
    )
    return Manifest(rows.sparkSession, path)


class Manifest:
    """Reader for a manifest written by :func:`write_manifest`. Exposes its ``root``, ``fields`` and ``shape``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        summary = self._folder.read_json(_SUMMARY_FILE)
        self.root = summary["root"]
        self.fields = summary["fields"]
        self.shape = MerkleTreeConfig(**summary["shape"])
        self._key = summary["key"]
        self._shard = summary["shard"]
        self._level_counts = summary["levels"]

    def proofs(self, requested: DataFrame | None = None) -> DataFrame:
        """Return ``key``, ``shard``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each stored leaf.

        A proof has one step per level, from the leaf up, holding the ``left`` and ``right`` sibling digests.
        If ``requested`` is given, its ``leaf`` column filters the result and only the subtrees above those leaves are
        rebuilt. Its other columns are passed through unless their names collide with the output columns. If it has
        several rows for a leaf, the one that sorts first is used.
        """
        shard_levels = self._stored(_SHARDS)
        leaves, extra_columns = shard_levels[0], []
        if requested is not None:
            extra_columns = [
                name for name in requested.columns if name.lower() not in _PROOF_COLUMNS
            ]
            metadata = requested.groupBy(col("leaf").alias("digest")).agg(
                F.min(struct("leaf", *extra_columns)).alias("note")
            )
            leaves = settled(
                salted_join(leaves, metadata, ["digest"]).where(col("note").isNotNull())
            )
        return self._proven(shard_levels, leaves).select(
            *_PROOF_COLUMNS, *[col("note")[name].alias(name) for name in extra_columns]
        )

    def verify(self, rows: DataFrame) -> DataFrame:
        """Return all :meth:`proofs` with ``folded_root``, recomputed from the current row, and a ``verified`` flag.

        Each leaf is matched to the row that hashes to it, falling back to a row with the same key that has no leaf
        (the lowest hash, if there are several). Without a match, no root is computed and the leaf fails verification.
        Duplicate rows are indistinguishable, so all copies fail if one is missing. Null keys are treated as one key,
        and other columns are ignored. Added rows have no proof; use :meth:`changes` to list them.
        """
        shard_levels = self._stored(_SHARDS)
        unmatched = settled(self._unmatched(rows))
        count_diff = col("copies")
        replacements = (
            unmatched.where(count_diff > 0)
            .groupBy("key")
            .agg(F.min("digest").alias("successor"))
        )
        missing = lookup_join(unmatched.where(count_diff < 0), replacements, ["key"])
        with_proofs = self._proven(
            shard_levels, settled(lookup_join(shard_levels[0], missing, _LEAF_COLUMNS))
        )
        computed_root = compute_root_from_proof(
            when(count_diff.isNull(), col("leaf")).otherwise(col("successor")), "proof"
        )
        verified = col("folded_root").eqNullSafe(col("root"))
        return with_proofs.select(
            *_PROOF_COLUMNS, computed_root.alias("folded_root")
        ).withColumn("verified", verified)

    def is_intact(self) -> bool:
        """Check that exactly the stored leaves hash to ``root`` by recomputing every level above them."""
        shard_levels = self._stored(_SHARDS)
        top_levels = self._stored(_TOP)
        subroots = _compute_ancestor_nodes(
            shard_levels[0], self.shape, len(shard_levels) - 1
        ).select(col("shard").alias("key"), "digest")
        roots = _compute_ancestor_nodes(
            null_safe_join(top_levels[0].drop("digest"), subroots, ["key"], "full"),
            self.shape,
            len(top_levels) - 1,
        )
        return [node.digest for node in roots.take(2)] == (
            [self.root] if self.root else []
        )

    def changes(self, rows: DataFrame) -> DataFrame:
        """Diff ``rows`` against the stored leaves, labeling each changed key ``ADDED``, ``REMOVED`` or ``ALTERED``.

        For each ``key``, ``surplus`` counts rows without a leaf and ``missing`` counts leaves without a row. Duplicate
        rows are counted individually, null keys are treated as one key, and other columns are ignored. An empty result
        means nothing has changed.
        """
        count_diff = col("copies")
        surplus = col("surplus")
        missing = col("missing")
        counts = {
            "surplus": greatest(count_diff, lit(0)),
            "missing": greatest(-count_diff, lit(0)),
        }
        by_key = (
            self._unmatched(rows)
            .groupBy("key")
            .agg(*[F.sum(n).alias(name) for name, n in counts.items()])
        )
        change_type = (
            when(missing == 0, "ADDED")
            .when(surplus == 0, "REMOVED")
            .otherwise("ALTERED")
        )
        return by_key.select("key", change_type.alias("change"), surplus, missing)

    def _unmatched(self, rows: DataFrame) -> DataFrame:
        """Return leaves whose count in ``rows`` differs from the stored count, with the difference in ``copies``."""
        stored = self._stored(_SHARDS)[0].select(
            *_LEAF_COLUMNS, lit(-1).alias("copies")
        )
        current = _leaves(rows, self.fields, self._key, self._shard).withColumn(
            "copies", lit(1)
        )
        return (
            stored.union(current)
            .groupBy(*_LEAF_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
            .where(col("copies") != 0)
        )

    def _proven(self, shard_levels: list[DataFrame], leaves: DataFrame) -> DataFrame:
        """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to a subset of stored leaves, preserving extra columns."""
        top_levels = self._stored(_TOP)
        root = top_levels[-1].select(
            *_POSITION_COLUMNS,
            array().cast("array<struct<left: string, right: string>>").alias("proof"),
        )
        subroots = self._descend(
            top_levels, root.withColumn("subroot", lit("")), top_levels[0]
        )
        subroot_proofs = subroots.select("key", lit(0), "proof", "digest").toDF(
            *_POSITION_COLUMNS, "proof", "subroot"
        )
        with_proofs = self._descend(
            shard_levels, subroot_proofs, leaves
        ).withColumnRenamed("digest", "leaf")
        return with_proofs.withColumn("root", lit(self.root).cast("string"))

    def _stored(self, tree: str) -> list[DataFrame]:
        levels = range(
            0, self._level_counts[tree] * self.shape.stride, self.shape.stride
        )
        return [
            self._spark.read.parquet(f"{self._folder.path}/{tree}/level-{level}")
            for level in levels
        ]

    def _descend(
        self, stored_levels: list[DataFrame], proofs: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Extend ``proofs`` from the highest stored level down to the ``targets`` nodes in the lowest level."""
        for tier in reversed(range(len(stored_levels) - 1)):
            path_nodes = (
                targets.select(
                    "shard", _ancestor_position(self.shape.span**tier)
                ).distinct()
                if tier
                else targets
            )
            by_parent = path_nodes.groupBy("shard", _ancestor_position(self.shape.span))
            children = by_parent.agg(
                collect_list(struct(*path_nodes.columns)).alias("children")
            )
            subtrees = null_safe_join(
                _group_subtrees(stored_levels[tier], self.shape),
                children,
                _POSITION_COLUMNS,
                "inner",
            )
            child_proofs = bind_once(
                self._child_proofs, _rebuild_subtree_levels(self.shape)
            )
            proofs = null_safe_join(
                subtrees, proofs, _POSITION_COLUMNS, "inner"
            ).select(inline_outer(child_proofs), "subroot")
        return proofs

    def _child_proofs(self, levels: Column) -> Column:
        """Build proofs for a subtree's ``children`` by prepending their steps through ``levels`` to its ``proof``."""
        arity, span = self.shape.arity, self.shape.span
        subtree_sizes = lit([arity**height for height in range(self.shape.stride)])

        def build_step(level: Column, index: Column) -> Column:
            num_left = index % arity
            left = F.slice(level, index - num_left + 1, num_left)
            right = F.slice(level, index + 2, arity - num_left - 1)
            return struct(
                concat_ws("", left).alias("left"), concat_ws("", right).alias("right")
            )

        def attach_proof(steps: Column, child: Column) -> Column:
            offset = child["position"] % span
            child_steps = transform(
                steps,
                lambda level, height: level[
                    (offset / subtree_sizes[height]).cast("int")
                ],
            )
            return child.withField("proof", concat(child_steps, "proof"))

        non_root_levels = F.slice(levels, 1, F.size(levels) - 1)
        steps = transform(
            non_root_levels,
            lambda level: transform(level, lambda _, index: build_step(level, index)),
        )
        return bind_once(
            lambda steps: transform(
                "children", lambda child: attach_proof(steps, child)
            ),
            steps,
        )


def _leaves(rows: DataFrame, fields: Sequence[str], key: str, shard: str) -> DataFrame:
    return rows.select(rows[shard].cast("string"), rows[key], leaf_hash(*fields)).toDF(
        *_LEAF_COLUMNS
    )


def _write_levels(
    leaves: DataFrame, path: str, shape: MerkleTreeConfig
) -> list[DataFrame]:
    """Write the ``(shard, key, digest)`` leaves and every ``stride``-th level above, until each shard has one node.

    Each node records its ``position`` within its shard's level and that level's ``width``.
    """

    def write_level(nodes: DataFrame, level: int) -> DataFrame:
        nodes.write.parquet(f"{path}/level-{level}")
        return nodes.sparkSession.read.schema(nodes.schema).parquet(
            f"{path}/level-{level}"
        )

    # Tied leaves are identical, so a nondeterministic tiebreaker does not affect the result.
    with_tiebreaker = leaves.withColumn("ticket", monotonically_increasing_id())
    ranked = with_running_totals(
        with_tiebreaker, ["shard"], ["key", "digest", "ticket"], {"leaves": lit(1)}
    )
    indexed = ranked.select(
        "shard", col("running_leaves") - 1, "total_leaves", "digest", "key"
    )
    stored_levels = [
        write_level(indexed.toDF(*_POSITION_COLUMNS, "width", "digest", "key"), 0)
    ]
    max_width = stored_levels[0].agg(F.max("width")).first()[0] or 0
    while len(stored_levels) == 1 or shape.span ** (len(stored_levels) - 1) < max_width:
        stored_levels.append(
            write_level(
                _compute_ancestor_nodes(stored_levels[-1], shape),
                len(stored_levels) * shape.stride,
            )
        )
    return stored_levels


def _compute_ancestor_nodes(
    nodes: DataFrame, shape: MerkleTreeConfig, num_tiers: int = 1
) -> DataFrame:
    """Compute the nodes ``num_tiers`` stored levels above ``nodes``."""
    width = expr(f"(width - 1) div {shape.span} + 1")
    subtree_root = element_at(_rebuild_subtree_levels(shape), -1)[0]
    for _ in range(num_tiers):
        nodes = (
            _group_subtrees(nodes, shape)
            .select(*_POSITION_COLUMNS, width, subtree_root)
            .toDF(*_POSITION_COLUMNS, "width", "digest")
        )
    return nodes


def _group_subtrees(nodes: DataFrame, shape: MerkleTreeConfig) -> DataFrame:
    """Group nodes by their ancestor in the next stored level, collecting ordered ``digests`` and their level's ``width``."""
    sorted_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    return nodes.groupBy("shard", _ancestor_position(shape.span)).agg(
        sorted_digests.alias("digests"), F.max("width").alias("width")
    )


def _rebuild_subtree_levels(shape: MerkleTreeConfig) -> Column:
    """Rebuild a subtree's levels bottom-up from its ``digests``, stopping early if the shard is reduced to one node."""

    def hash_level(level: Column) -> Column:
        starts = sequence(lit(1), F.size(level), lit(shape.arity))
        return transform(
            starts,
            lambda start: _hash(concat_ws("", F.slice(level, start, shape.arity))),
        )

    def add_level(levels: Column, _: Column) -> Column:
        return concat(levels, array(hash_level(element_at(levels, -1))))

    subtree_sizes = lit([shape.arity**height for height in range(shape.stride)])
    initial_levels = array("digests").cast("array<array<string>>")
    return aggregate(
        F.filter(subtree_sizes, lambda size: size < col("width")),
        initial_levels,
        add_level,
    )


def _ancestor_position(subtree_size: int) -> Column:
    return expr(f"position div {subtree_size}").alias("position")


def _hash(text: Column) -> Column:
    return sha2(text, 256)
