import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marginbook.llm.balancing import (
    pack_balanced,
    balance_pieces,
    fill_windows,
    plan_windows,
)
from marginbook.llm.encoding import build_encoder, tokenize_into_pieces
from marginbook.llm.jobs import balanced_sequences, training_windows
from marginbook.llm.kernels.differencing import (
    assign_balanced_windows,
    split_to_fit,
    difference,
)
from marginbook.llm.tokens import resolve_tokenizer_path
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import prose, normalize_rows, with_conflicting_columns

EDGE_CASE_ROWS = [(seed, prose(seed, seed % 17)) for seed in range(120)]
EDGE_CASE_ROWS += [
    (None, "no id é中<|endoftext|>"),
    (200, None),
    (201, prose(0, 3000)),
    *[(202, "the same row")] * 200,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


def get_window_loads(windows, sizes):
    return sorted(np.bincount(windows, sizes).astype(int).tolist())


def reference_loads(sizes, num_windows):
    partials = [[0] * (num_windows - 1) + [size] for size in sizes]
    while len(partials) > 1:
        *partials, left, right = sorted(
            partials, key=lambda loads: loads[-1] - loads[0]
        )
        partials.append(sorted(map(sum, zip(left, reversed(right)))))
    return [load for load in partials[0] if load]


def reference_chunks(rows, tokenizer, max_len):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield from (
            (doc_id, start, ids[start : start + max_len], len(ids))
            for start in range(0, len(ids), max_len)
        )


def test_differencing_balances_window_loads():
    assert get_window_loads(difference([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4]) == [14, 16]
    assert difference([3, 3, 3, 3], 2).tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize("items", [1, 2, 9, 60])
@pytest.mark.parametrize("count", [1, 2, 5, 23])
def test_sparse_differencing_matches_reference_loads(items, count):
    sizes = random.Random(items * count).sample(range(1, 10**9), items)
    assert get_window_loads(difference(sizes, count), sizes) == reference_loads(
        sizes, count
    )


def test_adds_windows_until_none_exceeds_capacity():
    sizes = np.array([8, 7, 6, 5, 4])
    assert get_window_loads(assign_balanced_windows(sizes, 16), sizes) == [14, 16]
    assert get_window_loads(assign_balanced_windows(sizes, 15), sizes) == [8, 11, 11]
    assert assign_balanced_windows(np.array([10, 6, 6, 6, 10]), 10).tolist() == [
        3,
        0,
        1,
        2,
        4,
    ]


def test_power_of_two_load_is_not_padded():
    packing = pack_balanced(np.array([8, 7, 6, 5, 4]), 15)
    assert sorted(zip(packing.loads, packing.capacities)) == [
        (8, 8),
        (11, 15),
        (11, 15),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_encoder_ids_match_tokenizer(name, special_as_text):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path().with_name(name)))
    rng = random.Random(0)
    tokenizer.encode_special_tokens = special_as_text
    # Synthetic texts covering every pre-tokenization special case, plus one 20,000-letter pre-token.
    fragments = [
        *" \n\t'sd1aé中😀.",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<|endoftext",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=size % 40)) for size in range(400)]
    texts += [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=20_000)),
        "-" * 5000,
        "",
    ]
    ids, offsets = build_encoder(tokenizer)(pa.array(texts, pa.binary()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_through_windows(documents, tokenizer, as_if_large):
    windows = fill_windows(
        with_conflicting_columns(documents(EDGE_CASE_ROWS), "ids", "pool"),
        tokenizer,
        1,
        48,
        20,
        4000,
    ).collect()
    actual = [
        (s.doc_id, s.doc_offset, row.input_ids[s.start : s.end])
        for row in windows
        for s in row.segments
    ]
    assert normalize_rows(actual) == normalize_rows(
        piece[:3] for piece in reference_chunks(EDGE_CASE_ROWS, tokenizer, 20)
    )
    for _, n_tokens, ids, segments in windows:
        assert [segment.start for segment in segments] + [n_tokens] == [0] + [
            segment.end for segment in segments
        ]
        assert n_tokens <= 48 and len(ids) == (
            n_tokens if n_tokens.bit_count() == 1 else 48
        )
    assert len({row.sequence_id for row in windows}) == len(windows)
    assert fill_windows(documents([]), tokenizer, 1).collect() == []


def test_plan_preserves_extra_columns_and_is_independent_of_partitioning(
    documents, tokenizer
):
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(documents(EDGE_CASE_ROWS), tokenizer, 1, 64),
        "pool",
        "lot",
        "piece",
        "capacity",
    )
    plan_a, plan_b = (
        balance_pieces(
            pieces_df.repartition(num_partitions), 64, pool_pieces=100
        ).collect()
        for num_partitions in (2, 5)
    )
    assert (
        normalize_rows(plan_a) == normalize_rows(plan_b)
        and len(plan_a) == pieces_df.count()
    )
    assert {(row.pool, row.lot, row.piece) for row in plan_a} == {("mine",) * 3}


@pytest.mark.parametrize("size", [None, 0, 9])
def test_invalid_piece_size_raises(spark, size):
    with pytest.raises(Exception, match="not 1 to 8 tokens"):
        balance_pieces(create_constant_table(spark, [(size,)], "n_tokens bigint"), 8)


def test_sample_corpus_is_fully_packed_into_balanced_windows(
    spark, corpus, corpus_texts, tokenizer
):
    placements = balanced_sequences(spark, corpus).collect()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), total)
        for doc_id, start, ids, total in reference_chunks(
            corpus_texts.items(), tokenizer, 2048
        )
    ]
    assert normalize_rows(row[:5] for row in placements) == normalize_rows(expected)
    loads = []
    sorted_placements = sorted(
        placements, key=lambda row: (row.sequence_id, row.offset)
    )
    for _, pieces in groupby(sorted_placements, lambda row: row.sequence_id):
        loads.append(0)
        for piece in pieces:
            assert piece.offset == loads[-1]
            loads[-1] += piece.length
    assert 1800 < min(loads) and max(loads) <= 2048 and np.mean(loads) > 0.96 * 2048


def get_window_tokens(windows):
    """Count each (doc_id, position in document, token ID) tuple in the filled windows."""
    segment_tokens = [
        (segment, row.input_ids[segment.start : segment.end])
        for row in windows
        for segment in row.segments
    ]
    return Counter(
        (segment.doc_id, *token)
        for segment, ids in segment_tokens
        for token in enumerate(ids, segment.doc_offset)
    )


def reference_tokens(rows, tokenizer):
    unsplit_docs = reference_chunks(rows, tokenizer, 10**9)
    return Counter(
        (doc_id, *token)
        for doc_id, _, ids, _ in unsplit_docs
        for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    "lengths", [[51], [34], [100], [1, 99, 100], range(1, 101), range(55, 70)]
)
@pytest.mark.parametrize("spare", [0, 3])
def test_split_to_fit_is_lossless_with_at_most_one_split_per_window(lengths, spare):
    input_sizes = np.array(random.Random(spare).choices(lengths, k=300))
    num_windows = -(-input_sizes.sum() // 100) + spare
    items, starts, sizes, windows = split_to_fit(input_sizes, 100, num_windows)
    positions = [
        (item, start + offset)
        for item, start, size in zip(items, starts, sizes)
        for offset in range(size)
    ]
    assert positions == [
        (item, offset)
        for item, size in enumerate(input_sizes)
        for offset in range(size)
    ]
    loads = get_window_loads(windows, sizes)
    assert (
        len(loads) <= num_windows
        and 0 < loads[0]
        and loads[-1] <= 100
        and len(items) < len(input_sizes) + num_windows
    )


def test_max_padding_is_respected_for_documents_just_over_half_a_window(
    documents, tokenizer
):
    rows = [(doc_id, " the" * 32) for doc_id in range(400)] + [
        (None, None),
        (400, ""),
        (400, ""),
    ]
    unbounded, bounded = (
        fill_windows(
            documents(rows), tokenizer, 1, 64, max_padding=max_padding
        ).collect()
        for max_padding in (None, 0.02)
    )
    assert (
        len(unbounded) == 400
        and np.mean([row.n_tokens for row in bounded]) >= 0.98 * 64
    )
    assert (
        get_window_tokens(unbounded)
        == get_window_tokens(bounded)
        == reference_tokens(rows, tokenizer)
    )


def test_plan_with_splits_places_each_token_once_with_valid_checksums(
    documents, tokenizer, as_if_large
):
    rows = [
        (doc_id, " the" * (doc_id % 30) + " of" * (32 - doc_id % 30))
        for doc_id in range(300)
    ]
    rows += [
        *[(None, " a" * 32)] * 40,
        *[(7, " to" * 33)] * 40,
        (300, None),
        (301, ""),
        (302, prose(0, 200)),
    ]
    plan_df = plan_windows(
        with_conflicting_columns(documents(rows), "ids", "part_offset"),
        tokenizer,
        1,
        64,
        max_padding=0.02,
    )
    parts = plan_df.orderBy("sequence_id", "sequence_offset").collect()

    ids_by_document = {
        (doc_id, total): ids
        for doc_id, _, ids, total in reference_chunks(rows, tokenizer, 10**9)
    }
    placed_tokens, loads = Counter(), Counter()
    for part in parts:
        ids = ids_by_document[part.doc_id, part.doc_tokens][
            part.doc_offset : part.doc_offset + part.n_tokens
        ]
        assert part.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert part.sequence_offset == loads[part.sequence_id]
        placed_tokens.update(
            (part.doc_id, *token) for token in enumerate(ids, part.doc_offset)
        )
        loads[part.sequence_id] += part.n_tokens
    assert placed_tokens == reference_tokens(rows, tokenizer)
    assert max(loads.values()) <= 64 and loads.total() >= 0.98 * 64 * len(loads)
    assert plan_windows(documents([]), tokenizer, 1, max_padding=0.02).collect() == []


def test_sample_corpus_windows_contain_all_tokens_with_minimal_padding(
    spark, corpus, corpus_texts, tokenizer
):
    windows = training_windows(spark, corpus).collect()
    assert get_window_tokens(windows) == reference_tokens(
        corpus_texts.items(), tokenizer
    )
    assert (
        max(row.n_tokens for row in windows) <= 2048
        and np.mean([row.n_tokens for row in windows]) >= 0.99 * 2048
    )
