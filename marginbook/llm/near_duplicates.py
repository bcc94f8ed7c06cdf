"""Near-duplicate detection using b-bit MinHash and locality-sensitive hashing (LSH).

Exact duplicates are collapsed into one *node*. Nodes that share a band key fall into the same *bucket* and become
candidates. Candidate pairs are first filtered by a similarity estimate based on bit counts of their packed signatures,
and only those that pass are verified against their full shingle sets.

A bucket can hold a large fraction of the corpus, so its pairs are never enumerated. Each member is first compared with
a single member, the *hub*, which connects nearly all groups. That leaves only pairs from different connected components
within a bucket. These are covered by bounded-size *tiles*, within which a task skips pairs it has already connected.
No edge that would merge two components is missed, and the cost of a large group is roughly linear in its size.

Templated documents skew a bucket without being near duplicates, and would require a quadratic number of tiles. Members
of skewed buckets are rebucketed by their rarest shingles (prefix filtering), since any two matching sets share one.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from marginbook.llm.corpus import (
    apply_text_udf,
    row_key,
    settled,
    split_by_keys,
    text_bytes,
    unique_column_name,
)
from marginbook.llm.kernels.minhash import MinHashConfig
from marginbook.llm.kernels.texts import flatten
from marginbook.operators.components import connected_components
from marginbook.operators.joins import lookup_join, salted_join

TILE_SHINGLES = 100_000

# Each permutation scans all shingles in a chunk; at this size they fit in the CPU cache.
_SKETCH_CHUNK_BYTES = 2**19

# Fixed overhead added to each tile member's shingle count. Also bounds the number of very short members per tile.
_MEMBER_WEIGHT = 100

# Above this many blocks per bucket, counting shingle frequencies is cheaper than comparing blocks pairwise.
_SKEWED_BUCKET_BLOCKS = 8

# The number of shingles that count as one ordinary row when estimating skew for a salted join.
_SHINGLES_PER_ROW = 64


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the row's connected component, and ``kept`` flags the rows with that id. Text
    is tokenized on ASCII whitespace, ignoring ASCII case. Each side of a tile holds about ``tile_shingles`` shingles;
    this setting does not affect the result.

    Text that is null or has no words matches nothing. Duplicate rows all get the same result. A row with a null id is
    matched normally, but is kept only if every id in its component is null. Other columns are ignored, and empty input
    gives an empty result. Very long texts take linear time and a few tens of times their size in memory.
    """
    component_id = when(~col("leader.nameless"), col("leader.key.id"))
    return _with_representatives(documents, minhash, tile_shingles).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, from each :func:`group_near_duplicates` group.

    All columns are preserved, and duplicate rows are reduced to one. Empty input gives an empty result. Only rows that
    might be dropped are shuffled.
    """
    key_col = unique_column_name(documents, "_key")
    should_drop = col("key") != col("leader.key")
    by_key = _with_representatives(documents, minhash, tile_shingles).groupBy(
        col("key").alias(key_col), should_drop.alias("goes")
    )
    duplicate_keys = settled(by_key.count().where(col("goes") | (col("count") > 1)))
    candidates, unaffected = split_by_keys(
        documents.withColumn(key_col, row_key()), key_col, duplicate_keys
    )
    deduplicated = candidates.dropDuplicates([key_col]).join(
        duplicate_keys.where("goes").select(key_col), key_col, "left_anti"
    )
    return unaffected.unionByName(deduplicated).drop(key_col)


def _with_representatives(
    documents: DataFrame, minhash: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and ``leader``, the first row of its group in sort order."""
    sketch = apply_text_udf(
        minhash.sketch,
        "n_shingles bigint, signature binary, bands array<bigint>",
        text_bytes(),
        _SKETCH_CHUNK_BYTES,
    )
    digest = unhex(sha2(text_bytes(), 256))
    sketched = documents.select(
        "doc_id", row_key().alias("key"), digest.alias("digest"), sketch.alias("sketch")
    )
    rows = settled(sketched.select("doc_id", "key", "digest", "sketch.*"))

    sort_key = struct(col("doc_id").isNull().alias("nameless"), "key")
    nodes = settled(
        rows.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature", "bands")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    texts = documents.select(row_key().alias("key"), text_bytes().alias("text"))
    grouped = (
        nodes.join(
            _find_duplicate_components(nodes, texts, minhash, tile_shingles),
            "node",
            "left",
        )
        .where(col("component").isNotNull() | (col("copies") > 1))
        .select("digest", "first", coalesce("component", "node").alias("component"))
        .transform(settled)
    )
    representatives = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    by_digest = salted_join(grouped, representatives, ["component"]).select(
        "digest", "leader"
    )
    joined = salted_join(rows.drop("signature", "bands"), by_digest, ["digest"])
    return joined.withColumn("leader", coalesce("leader", sort_key))


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Return ``(node, component)`` for every node with at least one near duplicate."""
    banded = nodes.select(
        "node", "n_shingles", "copies", posexplode("bands").alias("band", "bucket")
    )
    # Use the text with the most exact copies as the hub, since the others usually derive from it.
    hubs = banded.groupBy("bucket").agg(
        max_by("node", "copies").alias("hub"), F.count("*").alias("count")
    )
    hubs = settled(hubs.where(col("count") > 1))
    members = settled(
        salted_join(banded.drop("copies"), hubs, ["bucket"], census=hubs).where(
            col("count") > 1
        )
    )

    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    sketches = settled(
        candidate_nodes.select("node", "first.key", "n_shingles", "signature", "bands")
    )
    matched_texts = lookup_join(texts, sketches.select("key", "node"), ["key"]).where(
        col("node").isNotNull()
    )
    node_texts = settled(matched_texts.select("node", "text").distinct())

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_sketches = salted_join(settled(tiles), sketches.drop("key"), ["node"])
        candidates = settled(
            _group_by_tile(with_sketches).mapInArrow(
                partial(_filter_candidate_members, minhash), with_sketches.schema
            )
        )
        with_texts = _join_texts(candidates, node_texts)
        return settled(
            _group_by_tile(with_texts).mapInArrow(
                partial(_verify_candidate_pairs, minhash), "a bigint, b bigint"
            )
        )

    spokes = members.where(col("node") != col("hub"))
    components = connected_components(find_edges(_build_hub_tiles(spokes))).toDF(
        "node", "component"
    )
    placed = _with_components(spokes.where(col("count") > 2), components, tile_shingles)
    layouts = _compute_bucket_layouts(placed)
    skewed_buckets = layouts.where(col("outer_blocks") > _SKEWED_BUCKET_BLOCKS)
    if not skewed_buckets.isEmpty():
        placed = _rebucket_by_rare_shingles(placed, skewed_buckets, node_texts, minhash)
        layouts = _compute_bucket_layouts(placed)
    cross_component_edges = find_edges(_remaining_tiles(placed, layouts))
    if cross_component_edges.isEmpty():
        return components
    return connected_components(cross_component_edges.union(components)).toDF(
        "node", "component"
    )


def _join_texts(members: DataFrame, node_texts: DataFrame) -> DataFrame:
    """Join texts to members, salting by text size rather than row count since a hub's text is copied to all its tiles."""
    row_weights = members.select(
        "node", ceil(col("n_shingles") / _SHINGLES_PER_ROW).alias("count")
    )
    return salted_join(members, node_texts, ["node"], row_weights, spread_by=["tile"])


def _build_hub_tiles(spokes: DataFrame) -> DataFrame:
    """Return ``(tile, band, side, node, component)`` with one tile per node-hub pair, deduplicated across buckets."""
    pairs = spokes.select(array_sort(array("node", "hub")).alias("pair")).distinct()
    endpoints = pairs.select(
        col("pair").alias("tile"),
        lit(0).alias("band"),
        posexplode("pair").alias("side", "node"),
    )
    return endpoints.withColumn("component", col("node"))


def _with_components(
    spokes: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Add each member's ``component`` and ``weight``, the fraction of a block that it occupies."""
    weight = least((col("n_shingles") + _MEMBER_WEIGHT) / tile_shingles, lit(1.0))
    placed = spokes.drop("hub", "count").join(components, "node", "left")
    return settled(
        placed.withColumns(
            {"component": coalesce("component", "node"), "weight": weight}
        )
    )


def _compute_bucket_layouts(placed: DataFrame) -> DataFrame:
    """Return each multi-component bucket's ``heaviest`` component and the block counts inside and outside it."""
    return settled(
        placed.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("component", "weight").alias("heaviest"),
            ceil(F.max("weight")).alias("inner_blocks"),
            ceil(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
        )
        .where(col("outer_blocks") > 0)
    )


def _rebucket_by_rare_shingles(
    placed: DataFrame,
    skewed_buckets: DataFrame,
    node_texts: DataFrame,
    minhash: MinHashConfig,
) -> DataFrame:
    """Replace skewed buckets with one bucket per shingle, using prefix filtering.

    A member is assigned to a shingle's bucket only if that could be the rarest shingle it shares with a match. The
    ``rarer`` shingles of both sets then add to their union but not their intersection, so the similarity threshold
    bounds how many there can be (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    flagged = settled(
        salted_join(
            placed,
            skewed_buckets.select("bucket", lit(True).alias("is_crowded")),
            ["bucket"],
        )
    )
    skewed_members = settled(
        flagged.where("is_crowded").drop("bucket", "band", "is_crowded").distinct()
    )
    hashes = apply_text_udf(minhash.shingle_hashes, "array<bigint>", col("text"))
    shingle_sets = settled(
        node_texts.join(skewed_members, "node", "left_semi").select(
            "node", array_distinct(hashes).alias("own")
        )
    )
    shingles = shingle_sets.select("node", explode("own").alias("bucket"))
    counts = settled(shingles.groupBy("bucket").count().where(col("count") > 1))

    size = col("n_shingles")
    num_rarer = col("rarer")
    by_node = salted_join(shingles, counts, ["bucket"], census=counts).groupBy("node")
    prefixes = settled(
        by_node.agg(
            sort_array(collect_list(struct("count", "bucket"))).alias("by_rarity")
        )
        .join(skewed_members, "node")
        .select(
            *skewed_members.columns, posexplode("by_rarity").alias("rarer", "shingle")
        )
        .where(
            (col("shingle.count") > 1)
            & (100 * (size - num_rarer) >= minhash.percent * size)
        )
        .select(
            *skewed_members.columns, "rarer", "shingle.bucket", lit(0).alias("band")
        )
    )
    min_rarer = prefixes.groupBy("bucket").agg(F.min(num_rarer).alias("fewest"))
    can_match = 100 * (size - num_rarer) >= minhash.percent * (size + col("fewest"))
    rebucketed = (
        salted_join(prefixes, min_rarer, ["bucket"])
        .where(can_match)
        .select(placed.columns)
    )
    return settled(
        rebucketed.union(
            flagged.where(col("is_crowded").isNull()).select(placed.columns)
        )
    )


def _remaining_tiles(placed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that cover all cross-component pairs in each bucket.

    A bucket's members are hash-partitioned into blocks, with the heaviest component's blocks last. Those blocks are not
    paired with each other, so the tile count grows only linearly for a large group with a few non-members.
    """
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    node_hash = xxhash64("node")
    in_heaviest = col("component") == col("heaviest")
    block = when(in_heaviest, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    other_block = col("partner")
    return (
        lookup_join(placed, layouts, ["bucket"])
        .where(outer_blocks.isNotNull())
        .withColumn(
            "partner",
            explode(
                _index_range(
                    when(in_heaviest, outer_blocks).otherwise(
                        outer_blocks + inner_blocks
                    )
                )
            ),
        )
        .select(
            array(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            *[
                "band",
                (block > other_block).cast("int").alias("side"),
                "node",
                "component",
            ],
        )
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _group_by_tile(members: DataFrame) -> DataFrame:
    # Repartition first, since map-side aggregation with collect_list would not reduce the shuffle size.
    tiles = members.repartition("tile").groupBy("tile")
    return tiles.agg(collect_list(struct(*members.columns)).alias("members")).select(
        "members"
    )


class _TileBatch:
    """A batch of tiles with their members flattened into one record batch.

    Within a tile, side 0 is compared with side 1, or with itself if side 1 is empty.
    """

    def __init__(self, batch: pa.RecordBatch, minhash: MinHashConfig):
        self.members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        self.components = self.members["component"].to_numpy().copy()
        self._sizes = batch["members"].value_lengths().to_numpy()
        self._sides, self._band = (
            self.members["side"].to_numpy(),
            self.members["band"].to_numpy(),
        )
        self._bands = (
            self.members["bands"].flatten().to_numpy().reshape(len(self.members), -1)
        )
        self._signatures = minhash.unpack(flatten(self.members["signature"])[0])
        self._estimate = minhash.estimate
        self._least_estimate = minhash.least_estimate

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(np.arange(len(self.members)), np.cumsum(self._sizes)[:-1]))

    def candidates(self, tile: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield members with their candidate matches, skipping pairs already covered by an earlier band's bucket."""
        right_side = tile[self._sides[tile] == 1]
        for member in tile[self._sides[tile] == 0]:
            others = right_side if len(right_side) else tile[tile > member]
            others = others[self.components[others] != self.components[member]]
            others = others[
                self._estimate(self._signatures[member], self._signatures[others])
                >= self._least_estimate
            ]
            earlier_bands = self._bands[:, : self._band[member]]
            if len(
                others := others[
                    (earlier_bands[others] != earlier_bands[member]).all(axis=1)
                ]
            ):
                yield member, others


def _filter_candidate_members(
    minhash: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in (_TileBatch(batch, minhash) for batch in batches):
        is_candidate = np.zeros(len(tiles.members), bool)
        for tile in tiles:
            for member, others in tiles.candidates(tile):
                is_candidate[member] = is_candidate[others] = True
        yield tiles.members.filter(is_candidate)


def _verify_candidate_pairs(
    minhash: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in (_TileBatch(batch, minhash) for batch in batches):
        src, dst = (
            np.array(
                [
                    edge
                    for tile in tiles
                    for edge in _link_components(tiles, tile, minhash)
                ],
                np.int64,
            )
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {"a": tiles.members["node"].take(src), "b": tiles.members["node"].take(dst)}
        )


def _link_components(
    tiles: _TileBatch, tile: np.ndarray, minhash: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield verified pairs that each connect two of the tile's components, merging those components in place."""
    texts = tiles.members["text"]
    components = tiles.components
    get_shingles = cache(lambda index: minhash.shingle_set(texts[index].as_py()))
    for member, others in tiles.candidates(tile):
        for other in others:
            if components[other] != components[member] and minhash.confirms(
                get_shingles(member), get_shingles(other)
            ):
                components[tile[components[tile] == components[other]]] = components[
                    member
                ]
                yield member, other
