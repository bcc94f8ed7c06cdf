"""Detect and remove benchmark passages using one FM-index per corpus shard.

Each task indexes the words of a few megabytes of documents, runs a backward search for every benchmark phrase, locates
the occurrences and merges them into spans. The corpus is never shuffled. The benchmark is broadcast as blocks of word
ids that are searched against the same index, and extra passes are needed only when it exceeds a size limit. A bigram
prefilter skips any phrase containing a word pair absent from the shard, which eliminates nearly all phrases.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    sort_array,
    struct,
    transform,
    when,
)

from marginbook.llm.arrays import (
    bind_once,
    total,
    merge_overlapping_spans,
    remove_spans,
)
from marginbook.llm.corpus import (
    apply_text_udf,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from marginbook.llm.kernels.fm_index import FmIndex
from marginbook.llm.kernels.spans import merge_spans
from marginbook.llm.kernels.texts import (
    CHUNK_BYTES,
    NON_ALPHANUMERIC,
    flatten,
    build_list_array,
    concat_ranges,
    split_words,
    build_struct_array,
)
from marginbook.sources.workspace import staged

_HITS_SCHEMA = """
    n_words bigint,
    spans array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>,
    items array<string>
"""

# In the index, symbol 0 terminates the shard, this symbol terminates each document, and higher symbols are words.
_BOUNDARY = 1
_BYTES_PER_ITEM = 64

# Minimum number of hash slots per word pair in a shard's bigram filter.
_SLOTS_PER_PAIR = 4


@dataclass(frozen=True)
class MatchingConfig:
    """Contamination thresholds and per-task memory limits.

    Attributes:
        window: Number of consecutive item words in a phrase (the n-gram size). A shorter item is a single phrase.
        percent: Minimum percentage of matched words for a document to be contaminated. At least one word must match.
        shard_bytes: Bytes of text per index. Larger shards use more memory but need fewer searches per byte.
        block_bytes: Bytes of benchmark text searched at once.
        blocks_per_pass: Number of blocks per broadcast, and therefore per pass over the corpus.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = CHUNK_BYTES
    block_bytes: int = 4 * 2**20
    blocks_per_pass: int = 16


@dataclass(frozen=True)
class _PhraseBlock:
    """A block of benchmark items. Item ``i`` has the words ``vocabulary[words[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    item_ids: pa.Array
    window: int

    def matches(
        self, vocabulary: pa.Array, index: FmIndex, bigram_filter: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the first index row, occurrence count and width of each phrase found in a shard, and its item id."""
        word_to_symbol = (
            pc.add(pc.index_in(self.vocabulary, vocabulary), _BOUNDARY + 1)
            .fill_null(0)
            .to_numpy()
        )
        symbols = word_to_symbol.astype(np.int32)[self.words]
        is_break = np.ones(len(symbols) + 1, bool)
        is_break[1:-1] = ~bigram_filter[_hash_symbol_pairs(symbols, len(bigram_filter))]
        is_break[self.offsets] = True

        # A phrase must lie within a segment between two breaks that is either at least a window long or a whole item.
        break_positions = np.flatnonzero(is_break)
        item_lengths = np.diff(self.offsets)
        segment_lengths = np.diff(break_positions)
        first_segments = np.searchsorted(
            break_positions, self.offsets[:-1][item_lengths > 0]
        )
        candidate_segments = np.union1d(
            np.flatnonzero(segment_lengths >= self.window), first_segments
        )
        item_indices = (
            np.searchsorted(self.offsets, break_positions[candidate_segments], "right")
            - 1
        )
        counts = np.maximum(
            segment_lengths[candidate_segments]
            - np.minimum(item_lengths[item_indices], self.window)
            + 1,
            0,
        )
        item_indices = np.repeat(item_indices, counts)
        starts = concat_ranges(break_positions[candidate_segments], counts)
        widths = np.minimum(item_lengths[item_indices], self.window)
        rows, counts = index.search(symbols, starts, starts + widths)
        return np.stack([rows, counts, widths])[:, counts > 0], self.item_ids.take(
            item_indices[counts > 0]
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a phrase from the benchmark ``(item_id, text)``.

    Words are runs of digits, letters and non-ASCII characters, and matching is ASCII case-insensitive. Adds
    ``n_words``, ``n_hit``, ``items`` (distinct ids of the matched items, as sorted strings), ``spans`` (end-exclusive
    UTF-8 byte ranges to remove), ``clean_text`` (the text with those spans removed) and ``contaminated``.

    Existing columns with these names are replaced, and all others are preserved. Rows are evaluated independently, so
    duplicates get the same result. Null text has no words and stays null. An item with no words matches nothing, and
    one with a null id matches but is not listed in ``items``. An empty benchmark flags nothing, and empty input
    produces empty output. A very long text gets its own shard, whose index takes near-linear time to build and tens of
    times the text's size in memory.
    """
    return with_struct_fields(*_search_documents(documents, benchmark, config)).drop(
        unique_column_name(documents, "_hits")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Drop contaminated documents and remove benchmark phrases from the rest, keeping the same columns."""
    with_hits, report = _search_documents(documents, benchmark, config)
    hits_col = unique_column_name(documents, "_hits")
    uncontaminated = with_hits.withColumn(hits_col, report).where(
        ~col(hits_col)["contaminated"]
    )
    return uncontaminated.withColumn("text", col(hits_col)["clean_text"]).drop(hits_col)


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, config: MatchingConfig
) -> tuple[DataFrame, Column]:
    """Return the documents with a temporary column of per-pass hits, and a struct expression that summarizes them."""
    hits_col = unique_column_name(documents, "_hits")
    for pass_index, blocks in enumerate(
        batched(_iter_phrase_blocks(benchmark, config), config.blocks_per_pass)
    ):
        hits = array(
            apply_text_udf(
                partial(_search_shard, blocks),
                _HITS_SCHEMA,
                text_bytes(),
                config.shard_bytes,
            )
        )
        if pass_index:
            # Materialize between passes; otherwise a single task would hold all the blocks in memory.
            documents, hits = staged(documents), concat(hits_col, hits)
        documents = documents.withColumn(hits_col, hits)

    hits = col(hits_col)
    n_words = hits[0]["n_words"]
    hit_spans = F.flatten(hits["spans"])
    word_spans = transform(
        hit_spans,
        lambda hit: struct(
            hit["first_word"].alias("start"), hit["end_word"].alias("end")
        ),
    )

    def build_report(spans: Column, n_hit: Column) -> Column:
        clean_text = remove_spans(text_bytes(), spans).cast("string")
        return struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            sort_array(array_distinct(F.flatten(hits["items"]))).alias("items"),
            spans.alias("spans"),
            when(n_hit > 0, clean_text).otherwise(col("text")).alias("clean_text"),
            ((n_hit > 0) & (100 * n_hit >= config.percent * n_words)).alias(
                "contaminated"
            ),
        )

    byte_spans = transform(
        hit_spans, lambda hit: hit.dropFields("first_word", "end_word")
    )
    n_hit = total(
        transform(
            merge_overlapping_spans(word_spans),
            lambda span: span["end"] - span["start"],
        )
    )
    return documents, bind_once(
        build_report, merge_overlapping_spans(byte_spans), n_hit
    )


def _iter_phrase_blocks(
    benchmark: DataFrame, config: MatchingConfig
) -> Iterator[_PhraseBlock]:
    """Yield at least one block. Items are streamed by partition, so the full benchmark is never collected at once."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), text_bytes()
    ).toLocalIterator():
        if texts and size + len(text) > config.block_bytes:
            yield _build_phrase_block(ids, texts, config.window)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text) + _BYTES_PER_ITEM
    yield _build_phrase_block(ids, texts, config.window)


def _build_phrase_block(
    ids: list[str | None], texts: list[bytes], window: int
) -> _PhraseBlock:
    words = split_words(pa.array(texts, pa.binary()), NON_ALPHANUMERIC)
    return _PhraseBlock(
        words.vocabulary, words.ids, words.offsets, pa.array(ids, pa.string()), window
    )


def _hash_symbol_pairs(symbols: np.ndarray, num_slots: int) -> np.ndarray:
    """Hash each pair of adjacent symbols into ``[0, num_slots)``. ``num_slots`` must be a power of two."""
    symbols = symbols.astype(np.uint32)
    return (symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:]) & (num_slots - 1)


def _search_shard(blocks: Sequence[_PhraseBlock], texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC)
    symbols = np.insert(words.ids + _BOUNDARY + 1, words.offsets[1:], _BOUNDARY)
    index = FmIndex(symbols)
    bigram_filter = np.zeros(_SLOTS_PER_PAIR << len(symbols).bit_length(), bool)
    bigram_filter[_hash_symbol_pairs(symbols, len(bigram_filter))] = True
    block_matches, item_ids = zip(
        *(block.matches(words.vocabulary, index, bigram_filter) for block in blocks)
    )

    # Deduplicate matches so that a phrase shared by many items is located only once.
    (rows, counts, widths), phrase_to_match = np.unique(
        np.hstack(block_matches), axis=1, return_inverse=True
    )
    match_indices = np.repeat(np.arange(len(rows)), counts)
    positions = index.locate(concat_ranges(rows, counts))
    doc_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )
    first_words = positions - doc_indices

    items = _group_items_by_document(
        doc_indices,
        match_indices,
        phrase_to_match,
        pa.concat_arrays(item_ids),
        len(texts),
    )
    # Merge on inclusive ends so that adjacent spans stay separate, consistent with merging across passes.
    doc_indices, first, last = merge_spans(
        doc_indices, first_words, first_words + widths[match_indices] - 1
    )
    doc_byte_offsets = flatten(texts)[1][doc_indices]
    spans = build_struct_array(
        start=words.starts[first] - doc_byte_offsets,
        end=words.ends[last] - doc_byte_offsets,
        first_word=first - words.offsets[doc_indices],
        end_word=last + 1 - words.offsets[doc_indices],
    )
    return build_struct_array(
        n_words=words.counts,
        spans=build_list_array(doc_indices, spans, len(texts)),
        items=items,
    )


def _group_items_by_document(
    doc_indices: np.ndarray,
    match_indices: np.ndarray,
    phrase_to_match: np.ndarray,
    phrase_to_item: pa.Array,
    num_docs: int,
) -> pa.Array:
    items_by_match: dict[int, set] = {}
    for match, item in zip(phrase_to_match.tolist(), phrase_to_item.to_pylist()):
        items_by_match.setdefault(match, set()).add(item)
    items_by_doc = [set() for _ in range(num_docs)]
    for doc_index, match in set(zip(doc_indices.tolist(), match_indices.tolist())):
        items_by_doc[doc_index] |= items_by_match[match]
    return pa.array(
        [list(item_ids - {None}) for item_ids in items_by_doc], pa.list_(pa.string())
    )
