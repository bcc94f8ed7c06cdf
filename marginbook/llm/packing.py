"""Pack documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer truncations improve language
modeling", 2024). The resulting pieces are distributed evenly across pools, and a task packs each pool using best-fit
decreasing over bins of all lengths at once. When no open bin has room, a new one is opened at the length with the
lowest cost per token. Finally, each bin is resized to the cheapest length that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from marginbook.llm.pools import pack_in_pools
from marginbook.llm.tokens import TokenCounter, count_tokens

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = """
    doc_id bigint, doc_offset bigint, n_tokens bigint,
    sequence_id bigint, sequence_offset bigint, sequence_tokens bigint, capacity bigint
"""


@dataclass(frozen=True)
class Packing:
    """An assignment of items to bins.

    Attributes:
        bins: The bin index of each item.
        offsets: The start offset of each item within its bin.
        loads: The total size of the items in each bin.
        capacities: The capacity of each bin.
    """

    bins: Sequence[int]
    offsets: Sequence[int]
    loads: Sequence[int]
    capacities: Sequence[int]


def transformer_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    model_width: int = 4096,
    overhead: float = 64,
) -> dict[int, float]:
    """Estimate the cost of each sequence length: fixed overhead, one unit per token, and a quadratic attention term."""
    return {
        length: overhead + length + length**2 / (12 * model_width) for length in lengths
    }


def pack_documents(
    documents: DataFrame,
    counter: TokenCounter,
    costs: Mapping[int, float] | None = None,
) -> DataFrame:
    """Run :func:`pack_sequences` on each ``text``'s tokens plus an EOS token. Null or empty text counts as EOS only."""
    token_counts = count_tokens(documents, counter).select(
        "doc_id", (col("n_tokens") + 1).alias("n_tokens")
    )
    return pack_sequences(token_counts, costs or transformer_costs())


def pack_sequences(
    token_counts: DataFrame, costs: Mapping[int, float], pool_pieces: int = 10_000
) -> DataFrame:
    """Pack documents, given as ``(doc_id, n_tokens)`` rows, into sequences whose lengths are keys of ``costs``.

    Returns one row per piece: the ``n_tokens`` tokens of ``doc_id`` starting at ``doc_offset`` are placed at
    ``sequence_offset`` in ``sequence_id``, which uses ``sequence_tokens`` of its ``capacity``. Each task packs about
    ``pool_pieces`` pieces at a time. Ties between equal-sized pieces are broken by id and offset, and ties between
    equally full bins by creation order, so the result does not depend on partitioning.

    Documents with a null or non-positive token count produce no pieces. Rows with null or duplicate ids are still
    packed. Other columns are ignored, and empty input gives an empty result.
    """
    if not costs or min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    costs, max_length = dict(costs), max(costs)
    n_tokens = col("n_tokens").cast("bigint")
    pieces = (
        token_counts.select(col("doc_id").cast("bigint"), n_tokens)
        .where(n_tokens > 0)
        .withColumn(
            "doc_offset", explode(sequence(lit(0), n_tokens - 1, lit(max_length)))
        )
        .withColumn("n_tokens", least(n_tokens - col("doc_offset"), lit(max_length)))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        packing = pack_best_fit(pool["n_tokens"].to_pylist(), costs)
        return pa.table(
            {
                **{name: pool[name] for name in ("doc_id", "doc_offset", "n_tokens")},
                "sequence_id": packing.bins,
                "sequence_offset": packing.offsets,
                "sequence_tokens": np.take(packing.loads, packing.bins),
                "capacity": np.take(packing.capacities, packing.bins),
            }
        )

    return pack_in_pools(pieces, lit(1), pool_pieces, pack_pool, _PLACEMENT_SCHEMA)


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Assign each item, in order, to the tightest-fitting open bin of any length."""

    def select_capacity(size: int, max_tokens: int) -> int:
        """Return the length that fits ``size`` at the lowest cost per token, given at most ``max_tokens`` to pack."""
        valid_lengths = (length for length in sorted(costs) if length >= size)
        return min(
            valid_lengths, key=lambda length: costs[length] / min(length, max_tokens)
        )

    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = select_capacity(size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return Packing(
        bins, offsets, loads, [select_capacity(load, load) for load in loads]
    )
