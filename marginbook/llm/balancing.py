"""Pack documents into training windows of near-equal length using Karmarkar-Karp differencing.

Best-fit packing (:mod:`~marginbook.llm.packing`) fills most sequences completely and concentrates the padding in the
last few. This module spreads it evenly, so all windows in a batch have similar token counts and no worker straggles.
Document pieces are distributed across pools, and a task partitions each pool into the fewest windows that
:mod:`~marginbook.llm.kernels.differencing` can keep within capacity.
"""

from functools import partial
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    raise_error,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marginbook.llm.corpus import settled, split_by_keys
from marginbook.llm.encoding import concat_token_ids, tokenize_into_pieces
from marginbook.llm.kernels.differencing import assign_balanced_windows, split_to_fit
from marginbook.llm.kernels.texts import unflatten, sizes_to_offsets
from marginbook.llm.packing import Packing
from marginbook.llm.pools import pack_in_pools
from marginbook.llm.sequences import POOL_TOKENS, fill_in_pools
from marginbook.operators.joins import salted_join

DEFAULT_WINDOW_TOKENS = 2048

_ID_BYTES = 4
_PLACEMENT_SCHEMA = """
    part_offset bigint, part_tokens bigint,
    sequence_id bigint, sequence_offset bigint, sequence_tokens bigint, capacity bigint
"""


def balance_pieces(
    pieces: DataFrame,
    window: int = DEFAULT_WINDOW_TOKENS,
    pool_pieces: int = 4096,
    max_padding: float | None = None,
) -> DataFrame:
    """Assign each piece a position in a window. Fails unless ``n_tokens`` is between 1 and ``window``.

    Adds ``sequence_id``, ``sequence_offset``, the window's ``sequence_tokens`` and its padded ``capacity``, replacing
    existing columns with those names. All other columns are passed through and must not be nested. Each task packs
    about ``pool_pieces`` pieces at a time. Ties in size are broken by the other columns, nulls last, so the result
    does not depend on the partitioning. Duplicate rows are all placed, and empty input yields empty output.

    Each output row covers ``part_tokens`` tokens of its piece, starting at ``part_offset``. Pieces are kept whole
    unless that would push a pool's padding fraction above ``max_padding``. In that case the pieces that overflow are
    split, with one row per part.
    """
    _validate_max_padding(max_padding)
    placement = StructType.fromDDL(_PLACEMENT_SCHEMA)
    size = col("n_tokens")
    valid_size = when(size.between(1, window), size).otherwise(
        raise_error(f"a piece has not 1 to {window} tokens")
    )
    pieces = pieces.drop(*placement.names).withColumn("n_tokens", valid_size)

    def pack_pool(pool: pa.Table) -> pa.Table:
        indices, starts, sizes, packing = _split_and_balance(
            pool["n_tokens"].to_numpy(), window, max_padding
        )
        bin_cols = (
            packing.bins,
            packing.offsets,
            packing.loads[packing.bins],
            packing.capacities[packing.bins],
        )
        return pa.table(
            [*pool.take(indices).columns, starts, sizes, *bin_cols],
            [*pool.column_names, *placement.names],
        )

    return pack_in_pools(
        pieces,
        lit(1),
        pool_pieces,
        pack_pool,
        StructType([*pieces.schema.toNullable(), *placement]),
    )


def plan_windows(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = DEFAULT_WINDOW_TOKENS,
    max_piece_tokens: int | None = None,
    max_padding: float | None = None,
) -> DataFrame:
    """Plan the placement of document tokens in balanced windows with :func:`balance_pieces`, without moving the tokens.

    Each row covers ``n_tokens`` of the ``doc_tokens`` ids of ``doc_id``, starting at ``doc_offset``. Consumers can
    verify the tokens against ``ids_crc32``, a checksum of the ids as 4-byte little-endian integers. Only documents
    that were split to satisfy ``max_padding`` are tokenized twice. Edge cases are handled as in
    :func:`~marginbook.llm.encoding.tokenize_into_pieces`.
    """
    documents = documents.select(col("doc_id").cast("bigint"), "text")
    digests = {"ids_crc32": crc32("ids"), "ids_hash": xxhash64("ids")}
    start = col("part_offset")
    size = col("part_tokens")

    def tokenize_with_digests(df: DataFrame) -> DataFrame:
        max_tokens = min(max_piece_tokens or window, window)
        return tokenize_into_pieces(
            df, tokenizer, end_id, max_tokens, _ID_BYTES
        ).withColumns(digests)

    plan_df = settled(
        balance_pieces(
            tokenize_with_digests(documents).drop("ids"),
            window,
            max_padding=max_padding,
        )
    )
    parts_df = plan_df.where(size < col("n_tokens"))
    if not parts_df.isEmpty():
        split_docs_df, _ = split_by_keys(documents, "doc_id", parts_df)
        ids_df = tokenize_with_digests(split_docs_df).select(*digests, "ids").distinct()
        part_ids = substring(
            "ids", (start * _ID_BYTES + 1).cast("int"), (size * _ID_BYTES).cast("int")
        )
        parts_df = salted_join(parts_df, ids_df, list(digests)).withColumn(
            "ids_crc32", crc32(part_ids)
        )
        plan_df = plan_df.where(size == col("n_tokens")).unionByName(
            parts_df.drop("ids")
        )
    part_columns = {"doc_offset": col("doc_offset") + start, "n_tokens": size}
    return plan_df.withColumns(part_columns).drop(
        "part_offset", "part_tokens", "ids_hash"
    )


def fill_windows(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = DEFAULT_WINDOW_TOKENS,
    max_piece_tokens: int | None = None,
    pool_tokens: int = POOL_TOKENS,
    max_padding: float | None = None,
) -> DataFrame:
    """Pack documents into balanced token windows, with the schema of :func:`~marginbook.llm.sequences.fill_sequences`.

    Texts are split into pieces of at most ``max_piece_tokens`` (default: ``window``). Shorter pieces reduce padding but
    split more documents. If ``max_padding`` is set, each pool's window count is capped to keep its padding fraction
    within that limit, though never below what its tokens require, and only pieces that then do not fit are split
    further. Edge cases are handled as in :func:`~marginbook.llm.encoding.tokenize_into_pieces`.
    """
    _validate_max_padding(max_padding)
    pieces = tokenize_into_pieces(
        documents, tokenizer, end_id, min(max_piece_tokens or window, window)
    )
    return fill_in_pools(
        pieces, partial(_plan_pool, window, max_padding), end_id, pool_tokens
    )


def pack_balanced(sizes: np.ndarray, window: int) -> Packing:
    """Pack items into balanced windows, keeping input order within each. A power-of-two load needs no padding."""
    return _build_packing(assign_balanced_windows(sizes, window), sizes, window)


def _validate_max_padding(max_padding: float | None) -> None:
    if max_padding is not None and not 0 <= max_padding < 1:
        raise ValueError("max_padding must be a share below 1")


def _split_and_balance(
    sizes: np.ndarray, window: int, max_padding: float | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Packing]:
    """Return the item index, start offset and size of each part, in item order, and the packing of the parts."""
    sizes = sizes.astype(np.int64)
    packing = pack_balanced(sizes, window)
    ideal_bins = sizes.sum() / window
    max_bins = (
        len(sizes)
        if max_padding is None
        else max(ceil(ideal_bins), floor(ideal_bins / (1 - max_padding)))
    )
    if len(packing.loads) <= max_bins:
        return np.arange(len(sizes)), np.zeros_like(sizes), sizes, packing
    item_indices, starts, sizes, bins = split_to_fit(sizes, window, max_bins)
    return item_indices, starts, sizes, _build_packing(bins, sizes, window)


def _plan_pool(
    window: int, max_padding: float | None, pool: pa.Table
) -> tuple[pa.Table, Packing]:
    piece_indices, starts, sizes, packing = _split_and_balance(
        pool["n_tokens"].to_numpy(), window, max_padding
    )
    if len(piece_indices) == len(pool):
        return pool, packing

    # Parts are in piece order, so the token id buffer is unchanged and only its offsets need recomputing.
    ids = concat_token_ids(pool)
    parts = {
        "doc_id": pool["doc_id"].take(piece_indices),
        "doc_offset": pool["doc_offset"].to_numpy()[piece_indices] + starts,
        "n_tokens": sizes,
        "ids": unflatten(ids.tobytes(), sizes_to_offsets(sizes) * ids.itemsize),
    }
    return pa.table(parts), packing


def _build_packing(bins: np.ndarray, sizes: np.ndarray, window: int) -> Packing:
    loads = np.bincount(bins, sizes).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    offsets[order] = (
        sizes_to_offsets(sizes[order])[:-1] - sizes_to_offsets(loads)[bins[order]]
    )
    return Packing(
        bins, offsets, loads, np.where(np.bitwise_count(loads) == 1, loads, window)
    )
