"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

1. Each window of a text is assigned an anchor (see :mod:`~marginbook.llm.kernels.windows`), and the anchor hashes are
   counted. A window with a unique anchor cannot be a duplicate, so most of the corpus is never sorted.
2. The pieces around the remaining anchors are shuffled into blocks. Each task sorts their suffixes with a mergesort
   that compares hashes, verifies the order against the bytes, and finds duplicate windows in the sorted output.
3. A skewed anchor, one with too many pieces for a single block, is salted across several. Each block emits one copy of
   each such piece, which is split into narrower pieces with longer anchors and sorted in another pass. Anchors grow to
   the window length and each pass divides the number of copies, so a few passes resolve any skew exactly.

Only texts that may contain a shared anchor, and later those that may contain a span, are shuffled for the joins.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from marginbook.llm.arrays import bind_once, merge_overlapping_spans, remove_spans
from marginbook.llm.corpus import (
    KEY_TYPE,
    apply_text_udf,
    row_key,
    settled,
    split_by_keys,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from marginbook.llm.kernels.texts import (
    iter_chunk_slices,
    lookup_sorted,
    flatten,
    build_list_array,
    build_struct_array,
)
from marginbook.llm.kernels.windows import find_pieces, find_repeated_ranges
from marginbook.operators.joins import salted_join

_KEY_SCHEMA = f"key {KEY_TYPE}"
_ANCHOR_SUMMARY_SCHEMA = "anchors array<struct<anchor: bigint, count: bigint>>, echoed array<struct<start: bigint, end: bigint>>"

# Finding anchors uses arrays of 8 bytes per byte of text, which fit in the CPU cache at this chunk size.
_SCAN_CHUNK_BYTES = 2**16
_PIECES_PER_BATCH = 10_000


def remove_repeats(
    documents: DataFrame, length: int = 200, block_pieces: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Duplicates are detected
    on the original input and never cross document boundaries. Each task sorts about ``block_pieces`` pieces at a time;
    this setting does not affect the result.

    Adds ``removed``, the maximal removed spans as end-exclusive byte offsets, and ``kept``, the remaining bytes, which
    may be cut mid-character. Existing columns with these names are replaced, and all others are preserved. A null text
    is treated as empty. Each row is a separate document regardless of its id, so identical rows count as duplicates of
    each other. Empty input yields empty output. A very long text takes near-linear time, even if it is periodic, and
    up to a hundred times its size in memory.
    """
    if length < 1 or block_pieces < 4:
        raise ValueError("length must be at least 1 and block_pieces at least 4")
    texts = documents.select(row_key().alias("key"), text_bytes().alias("text")).where(
        F.length("text") >= length
    )
    key_col = unique_column_name(documents, "_key")
    spans_col = unique_column_name(documents, "_spans")
    spans_by_key = settled(
        _find_repeated_spans(texts, length, block_pieces)
        .groupBy(col("key").alias(key_col))
        .agg(
            merge_overlapping_spans(collect_list(struct("start", "end"))).alias(
                spans_col
            )
        )
    )
    candidates, unmatched = split_by_keys(
        documents.withColumn(key_col, row_key()), key_col, spans_by_key
    )
    with_spans = candidates.join(spans_by_key, key_col, "left").unionByName(
        unmatched.withColumn(spans_col, lit(None))
    )
    return with_struct_fields(
        with_spans, bind_once(_build_removal_result, coalesce(spans_col, array()))
    ).drop(key_col, spans_col)


def _find_repeated_spans(texts: DataFrame, length: int, block_pieces: int) -> DataFrame:
    """Return possibly overlapping ``(key, start, end)`` spans that together cover all repeated windows."""
    summary = apply_text_udf(
        partial(_summarize_anchors, length),
        _ANCHOR_SUMMARY_SCHEMA,
        col("text"),
        _SCAN_CHUNK_BYTES,
    )
    summaries = settled(
        texts.select("key", summary.alias("outline")).select("key", "outline.*")
    )
    anchors = summaries.select("key", inline("anchors"))
    shared_anchors = _find_shared_anchors(anchors)
    grouped_by_key = _join_anchor_counts(anchors, shared_anchors).groupBy("key")
    anchors_by_key = settled(
        grouped_by_key.agg(collect_set(struct("anchor", "count")).alias("wanted"))
    )
    # Pieces of duplicate rows would all get the same salt, and two copies are enough to detect the duplication.
    copy_number = row_number().over(Window.partitionBy("key").orderBy("key"))
    capped_texts = (
        split_by_keys(texts, "key", anchors_by_key)[0]
        .withColumn("copy", copy_number)
        .where(col("copy") <= 2)
    )
    pieces = capped_texts.join(anchors_by_key, "key").mapInArrow(
        partial(_extract_pieces, length),
        f"{_KEY_SCHEMA}, start bigint, lead bigint, piece binary, anchor bigint, count bigint",
    )

    span_dfs = [summaries.select("key", inline("echoed"))]
    band_width = length // 12
    while True:
        pass_result = settled(
            _sort_in_blocks(pieces, shared_anchors, length, block_pieces)
        )
        span_dfs.append(
            pass_result.where(col("piece").isNull()).select("key", "start", "end")
        )
        if shared_anchors.where(col("count") > block_pieces).isEmpty():
            return reduce(DataFrame.union, span_dfs)
        banded_pieces = _split_into_bands(
            pass_result.where(col("piece").isNotNull()), length, max(band_width, 1)
        )
        shared_anchors = _find_shared_anchors(banded_pieces)
        pieces = _join_anchor_counts(banded_pieces, shared_anchors)
        band_width = band_width // 4


def _find_shared_anchors(anchor_counts: DataFrame) -> DataFrame:
    return settled(
        anchor_counts.groupBy("anchor")
        .agg(F.sum("count").alias("count"))
        .where(col("count") > 1)
    )


def _join_anchor_counts(df: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    """Keep the rows with a shared anchor, replacing ``count`` with the anchor's corpus-wide count."""
    return salted_join(
        df.drop("count"), shared_anchors, ["anchor"], census=shared_anchors
    ).where(col("count").isNotNull())


def _sort_in_blocks(
    pieces: DataFrame, shared_anchors: DataFrame, length: int, block_pieces: int
) -> DataFrame:
    """Partition pieces into blocks by salted anchor and suffix-sort each block.

    Output rows with a null ``piece`` are repeated spans. The rest are pieces of skewed anchors, which have not yet been
    compared with all other pieces of the same anchor.
    """
    n_blocks = (shared_anchors.agg(F.sum("count")).first()[0] or 0) // block_pieces + 1
    salt = pmod(xxhash64("key", "start"), ceil(col("count") / block_pieces))
    with_block = pieces.select(
        *["key", "start", "lead", "piece", "anchor"],
        (col("count") > block_pieces).alias("crowded"),
        pmod(xxhash64("anchor", salt), lit(n_blocks)).alias("block"),
    )

    def sort_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("anchor")
        return pa.concat_tables(
            [_find_spans(block, length), _deduplicate_skewed_pieces(block)],
            promote_options="default",
        )

    output_schema = (
        f"{_KEY_SCHEMA}, start bigint, end bigint, lead bigint, piece binary"
    )
    return with_block.groupBy("block").applyInArrow(sort_block, output_schema)


def _split_into_bands(pieces: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split pieces into bands of windows by distance from the anchor, keyed by the bytes common to a band's windows."""
    lead = col("lead")
    trail = F.length("piece") - col("lead")
    min_distance = col("band") * band_width
    before = least(lead, min_distance + band_width - 1)
    after = least(trail, length - min_distance)
    bands = sequence(floor((length - trail) / band_width), floor(lead / band_width))
    return pieces.withColumn("band", explode(bands)).select(
        "key",
        (col("start") + lead - before).alias("start"),
        before.alias("lead"),
        substring("piece", lead - before + 1, before + after).alias("piece"),
        xxhash64(
            "band", substring("piece", lead - min_distance + 1, length - band_width + 1)
        ).alias("anchor"),
        lit(1).alias("count"),
    )


def _summarize_anchors(length: int, texts: pa.Array) -> pa.Array:
    """Return each text's anchor counts and the spans already found to repeat within that text."""
    data, offsets = flatten(texts)
    pieces = find_pieces(data, offsets, length)
    order = np.lexsort((pieces.anchors, pieces.owners))
    text_ids = pieces.owners[order]
    anchors = pieces.anchors[order]
    group_starts = np.flatnonzero(
        np.append(True, (text_ids[1:] != text_ids[:-1]) | (anchors[1:] != anchors[:-1]))
    )
    anchor_counts = build_struct_array(
        anchor=anchors[group_starts], count=np.diff(group_starts, append=len(order))
    )
    span_text_ids, starts, ends = pieces.echoed
    spans = build_struct_array(
        start=starts - offsets[span_text_ids], end=ends - offsets[span_text_ids]
    )
    return build_struct_array(
        anchors=build_list_array(text_ids[group_starts], anchor_counts, len(texts)),
        echoed=build_list_array(span_text_ids, spans, len(texts)),
    )


def _extract_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _SCAN_CHUNK_BYTES)
    ):
        data, offsets = flatten(rows["text"])
        pieces = find_pieces(data, offsets, length)
        anchors, counts = (
            field.to_numpy()
            for field in rows["wanted"].flatten().sort(by="anchor").flatten()
        )
        anchor_indices = lookup_sorted(pieces.anchors, anchors)
        for selected in map(
            np.array,
            batched(np.flatnonzero(anchor_indices < len(anchors)), _PIECES_PER_BATCH),
        ):
            text_ids, starts = pieces.owners[selected], pieces.starts[selected]
            yield pa.record_batch(
                {
                    "key": rows["key"].take(text_ids),
                    "start": starts - offsets[text_ids],
                    "lead": pieces.pivots[selected] - starts,
                    "piece": [
                        data[start:end]
                        for start, end in zip(
                            starts.tolist(), pieces.ends[selected].tolist()
                        )
                    ],
                    "anchor": pieces.anchors[selected],
                    "count": counts[anchor_indices[selected]],
                }
            )


def _find_spans(block: pa.Table, length: int) -> pa.Table:
    leads, anchors, offsets = (
        block[name].to_numpy() for name in ("lead", "anchor", "start")
    )
    starts, ends = find_repeated_ranges(
        *flatten(block["piece"].combine_chunks()), leads, anchors, length
    )
    return pa.table(
        {"key": block["key"], "start": offsets + starts, "end": offsets + ends}
    ).filter(starts < ends)


def _deduplicate_skewed_pieces(block: pa.Table) -> pa.Table:
    skewed = block.filter(block["crowded"]).select(["key", "start", "lead", "piece"])
    dedup_keys = zip(skewed["lead"].to_pylist(), skewed["piece"].to_pylist())
    return skewed.take(
        np.fromiter({key: i for i, key in enumerate(dedup_keys)}.values(), np.int64)
    )


def _build_removal_result(removed: Column) -> Column:
    return struct(
        removed.alias("removed"), remove_spans(text_bytes(), removed).alias("kept")
    )
