import random
from collections import Counter
from itertools import groupby

import pytest

from marginbook.llm.jobs import packed_sequences, token_counts
from marginbook.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    pack_sequences,
    transformer_costs,
)
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import normalize_rows, with_conflicting_columns

COSTS = {4: 6, 10: 11, 20: 30}


@pytest.fixture
def sized(spark):
    return lambda rows: create_constant_table(
        spark, rows, "doc_id bigint, n_tokens bigint"
    )


def assert_valid_packing(pieces, doc_sizes, sequence_lengths):
    """Assert that each token is placed once, pieces are contiguous, and each sequence uses the smallest length that fits."""
    placed_tokens = Counter()
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece.sequence_id, piece.sequence_offset)
    )
    for _, sequence_pieces in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        used_tokens = 0
        for piece in sequence_pieces:
            assert (
                piece.sequence_offset == used_tokens
                and piece.doc_offset % max(sequence_lengths) == 0
            )
            used_tokens += piece.n_tokens
            placed_tokens[piece.doc_id] += piece.n_tokens
        assert piece.sequence_tokens == used_tokens
        assert piece.capacity == min(
            length for length in sequence_lengths if length >= used_tokens
        )
    assert placed_tokens == sum(
        (Counter({doc_id: size or 0}) for doc_id, size in doc_sizes), Counter()
    )


def test_assigns_item_to_best_fit_bin_regardless_of_bin_length():
    packing = pack_best_fit([15, 8, 7, 3, 2, 2], COSTS)
    assert packing.bins == [0, 1, 2, 2, 1, 0]
    assert packing.capacities == [20, 10, 10]


def test_new_bin_uses_length_with_lowest_cost_per_token():
    assert pack_best_fit([2] * 10, COSTS).capacities == [10, 10]
    assert pack_best_fit([2] * 10, COSTS | {20: 21}).capacities == [20]
    assert pack_best_fit([2] * 10, COSTS | {4: 4}).capacities == [4] * 5


def test_bins_are_downsized_to_their_contents():
    assert pack_best_fit([11, 11, 11], {12: 14, 20: 20}).capacities == [12, 12, 12]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force_and_breaks_ties_by_oldest_bin(seed):
    sizes = sorted(random.Random(seed).choices(range(1, 21), k=200), reverse=True)
    free_space = []
    expected_bins = []
    for index, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            cost_per_token = {
                length: cost / min(length, sum(sizes[index:]))
                for length, cost in COSTS.items()
            }
            free_space.append(
                min(
                    (length for length in COSTS if length >= size),
                    key=cost_per_token.get,
                )
            )
        expected_bins.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected_bins[-1]] -= size
    assert pack_best_fit(sizes, COSTS).bins == expected_bins


def test_plan_is_independent_of_partitioning(sized):
    df = sized([(doc_id, 1 + doc_id % 23) for doc_id in range(300)] + [(None, 7)] * 50)
    plan_a, plan_b = (
        pack_sequences(df.repartition(num_partitions), COSTS, pool_pieces=100).collect()
        for num_partitions in (2, 3)
    )
    assert normalize_rows(plan_a) == normalize_rows(plan_b)


def test_multiple_lengths_cost_less_than_max_length_only():
    rng, costs = random.Random(0), transformer_costs()
    sizes = sorted(
        (min(8192, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)),
        reverse=True,
    )
    multi_length = pack_best_fit(sizes, costs)
    single_length = pack_best_fit(sizes, {8192: costs[8192]})
    assert sum(map(costs.get, multi_length.capacities)) < sum(
        map(costs.get, single_length.capacities)
    )
    assert sum(sizes) / sum(multi_length.capacities) > 0.99


def test_packs_edge_case_rows_across_multiple_pools(sized, as_if_large):
    rng = random.Random(1)
    rows = [(doc_id, rng.randrange(1, 30)) for doc_id in range(300)]
    rows += [
        (None, 5),
        (400, None),
        (401, 0),
        (402, -3),
        (403, 2001),
        *[(404, 7)] * 200,
    ]
    pieces = pack_sequences(
        with_conflicting_columns(sized(rows), "pool", "capacity"),
        COSTS,
        pool_pieces=100,
    ).collect()
    assert_valid_packing(pieces, rows, COSTS)
    assert sorted(piece.doc_offset for piece in pieces if piece.doc_id == 403) == list(
        range(0, 2001, 20)
    )
    num_pools = len(pieces) // 100 + 1
    assert (
        len({piece.sequence_id % num_pools for piece in pieces if piece.doc_id == 404})
        == num_pools
    )
    assert pack_sequences(sized([]), COSTS).collect() == []


def test_sample_corpus_is_fully_packed_with_high_utilization(spark, corpus):
    pieces = packed_sequences(spark, corpus).collect()
    doc_sizes = [
        (row.doc_id, row.n_tokens + 1) for row in token_counts(spark, corpus).collect()
    ]
    assert_valid_packing(pieces, doc_sizes, SEQUENCE_LENGTHS)
    total_capacity = sum(
        {piece.sequence_id: piece.capacity for piece in pieces}.values()
    )
    assert sum(size for _, size in doc_sizes) / total_capacity > 0.99
