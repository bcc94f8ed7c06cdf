"""Packed training sequences: padded token ids with document boundaries.

:mod:`~marginbook.llm.packing` plans from lengths alone. Here the pieces include their token ids when they are
partitioned into pools, so the task that packs a pool also builds its sequences and the tokens are shuffled only once.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from marginbook.llm.encoding import concat_token_ids, tokenize_into_pieces
from marginbook.llm.kernels.texts import (
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    build_struct_array,
)
from marginbook.llm.packing import Packing, pack_best_fit, transformer_costs
from marginbook.llm.pools import pack_in_pools

POOL_TOKENS = 2**22

_SEQUENCES_SCHEMA = """
    sequence_id bigint, n_tokens bigint, input_ids array<int>,
    segments array<struct<doc_id: bigint, doc_offset: bigint, start: bigint, end: bigint>>
"""

# Fixed overhead added to each piece's token count. It also bounds the number of very short pieces in a pool.
_PIECE_WEIGHT = 64


def fill_sequences(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_token: str = "<|endoftext|>",
    costs: Mapping[int, float] | None = None,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_token``, and best-fit pack into the sequence lengths in ``costs``.

    Returns one row per sequence. ``input_ids`` holds ``n_tokens`` tokens, padded to the sequence length with end
    tokens. Each entry in ``segments`` maps the range from ``start`` to ``end`` (exclusive) to the tokens of ``doc_id``
    starting at ``doc_offset``, as needed for attention masks. Each task holds about ``pool_tokens`` tokens at a time.

    A null or empty text produces only the end token. Every row is packed, even if its id is null or duplicated. Other
    columns are ignored, and empty input yields empty output.
    """
    costs, end_id = dict(costs or transformer_costs()), tokenizer.token_to_id(end_token)
    if end_id is None:
        raise ValueError(f"the tokenizer must know {end_token}")
    if min(costs) < 1:
        raise ValueError("sequence lengths must be positive")

    def plan(pool: pa.Table) -> tuple[pa.Table, Packing]:
        return pool, pack_best_fit(pool["n_tokens"].to_numpy().tolist(), costs)

    return fill_in_pools(
        tokenize_into_pieces(documents, tokenizer, end_id, max(costs)),
        plan,
        end_id,
        pool_tokens,
    )


def fill_in_pools(
    pieces: DataFrame,
    plan: Callable[[pa.Table], tuple[pa.Table, Packing]],
    pad_id: int,
    pool_tokens: int,
) -> DataFrame:
    """Build padded sequences from tokenized pieces.

    ``plan`` takes a pool and returns its pieces, possibly split further, along with their packing.
    """

    def build_sequences(pool: pa.Table) -> pa.Table:
        pool, packing = plan(pool)
        return pa.table(
            {
                "sequence_id": np.arange(len(packing.loads)),
                "n_tokens": packing.loads,
                "input_ids": _build_input_ids(pool, packing, pad_id),
                "segments": _build_segments(pool, packing),
            }
        )

    return pack_in_pools(
        pieces,
        col("n_tokens") + _PIECE_WEIGHT,
        pool_tokens,
        build_sequences,
        _SEQUENCES_SCHEMA,
    )


def _build_input_ids(pool: pa.Table, packing: Packing, pad_id: int) -> pa.Array:
    bin_offsets = sizes_to_offsets(packing.capacities)
    ids = np.full(bin_offsets[-1], pad_id, np.int32)
    ids[
        concat_ranges(
            bin_offsets[packing.bins] + packing.offsets, pool["n_tokens"].to_numpy()
        )
    ] = concat_token_ids(pool)
    return pa.ListArray.from_arrays(bin_offsets.astype(np.int32), ids)


def _build_segments(pool: pa.Table, packing: Packing) -> pa.Array:
    starts = np.array(packing.offsets)
    order = np.argsort(packing.bins, kind="stable")
    doc_fields = {
        name: pool[name].combine_chunks() for name in ("doc_id", "doc_offset")
    }
    segments = build_struct_array(
        **doc_fields, start=starts, end=starts + pool["n_tokens"].to_numpy()
    )
    return build_list_array(
        np.take(packing.bins, order), segments.take(order), len(packing.loads)
    )
