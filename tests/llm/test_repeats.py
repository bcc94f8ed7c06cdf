import random
import re
from collections import Counter

import numpy as np
import pytest

from marginbook.llm.jobs import repeated_passages
from marginbook.llm.kernels import suffix_sort
from marginbook.llm.kernels.windows import find_pieces
from marginbook.llm.repeats import remove_repeats
from tests.llm.helpers import (
    HASH_COLLISION_PAIR,
    prose,
    sha256,
    normalize_rows,
    with_conflicting_columns,
)


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removed_mask[start : start + length] = b"x" * length
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        yield [run.span() for run in re.finditer(b"x+", removed_mask)], kept_bytes


def assert_matches_brute_force(documents, rows, length, **options):
    result = remove_repeats(documents(rows), length, **options).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], length)
    assert normalize_rows(
        (row.doc_id, list(map(tuple, row.removed)), row.kept) for row in result
    ) == normalize_rows(
        (doc_id, *outcome) for (doc_id, _), outcome in zip(rows, expected)
    )


def sort_suffixes_by_hash(data, prime):
    starts = np.arange(len(data))
    ends = np.full(len(data), len(data))
    groups = np.zeros(len(data), int)
    return suffix_sort.sort_suffixes(
        np.frombuffer(data, np.uint8), starts, ends, groups, prime
    )


def test_suffix_sort_returns_suffix_and_lcp_arrays():
    result = sort_suffixes_by_hash(b"banana", suffix_sort.HASH_PRIME)
    assert result.order.tolist() == [5, 3, 1, 0, 4, 2]
    assert result.common.tolist() == [-1, 1, 3, 0, 0, 2]


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    results = []
    verify = suffix_sort._HashedSuffixes.verify
    monkeypatch.setattr(
        suffix_sort._HashedSuffixes,
        "verify",
        lambda *args: results.append(verify(*args)) or results[-1],
    )
    for seed in range(10):
        data = bytes(random.Random(seed).choices(b"abc", k=40))
        assert sort_suffixes_by_hash(data, 251).order.tolist() == sorted(
            range(40), key=lambda start: data[start:]
        )
    assert False in results


@pytest.mark.parametrize("length", [1, 12])
def test_matches_brute_force_on_repetitive_random_texts(documents, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("abé", [9, 9, 1], k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(documents, [*rows, (99, "z")], length)


def test_repeat_requires_min_length_and_does_not_span_documents(documents):
    passage = prose(1, 60)[:200]
    other_passage = prose(2, 60)[:200]
    rows = [(1, f"1{passage}1"), (2, f"2{passage}2"), (3, f"3{other_passage[:199]}")]
    rows += [(4, f"{other_passage[199:]}{prose(3, 50)}"), (5, other_passage)]
    removed = {
        row.doc_id: row.removed for row in remove_repeats(documents(rows)).collect()
    }
    assert removed == {1: [(1, 201)], 2: [(1, 201)], 3: [], 4: [], 5: []}


def test_skewed_anchors_are_split_without_missing_repeats(documents, as_if_large):
    rng, passage = random.Random(0), prose(0, 9)

    def random_padding():
        return "".join(rng.choices("xy", k=12))

    rows = [
        (doc_id, random_padding() + passage[: rng.choice([38, 60])] + random_padding())
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        documents, [*rows, *[(None, prose(1, 20))] * 100], 50, block_pieces=64
    )


@pytest.mark.parametrize("period", ["-", "ab", "-" * 70 + "\n", prose(0, 30)])
def test_periodic_text_produces_few_pieces_to_sort(period):
    data = (period * (10**6 // len(period))).encode()
    pieces = find_pieces(data, np.array([0, len(data)]), 200)
    assert len(pieces.starts) < 100 and len(pieces.echoed[0]) == 1


@pytest.mark.parametrize("length", [7, 200])
def test_handles_interrupted_periods_and_runs_at_length_threshold(documents, length):
    rng = random.Random(length)
    rows = [(100, "=" * length), (101, "+" * (length + 1)), (102, "~" * length + "!")]
    for doc_id in range(40):
        periods = [
            "".join(rng.choices("-.é\n", [9, 2, 1, 1], k=rng.randint(1, length)))
            for _ in range(3)
        ]
        runs = [
            (period * 4 * length)[: rng.randrange(4 * length)] for period in periods
        ]
        rows.append((doc_id, prose(doc_id, rng.randrange(3)).join(runs)))
    assert_matches_brute_force(
        documents, [*rows, (103, "?" + "~" * 9 * length)], length
    )


def test_handles_null_empty_duplicate_and_long_rows(documents):
    text = prose(5, 80)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, prose(6, 80)),
        (None, prose(7, 40) * 2),
        (4, "ab" * 3000),
    ]
    assert_matches_brute_force(
        documents, [*rows, (3, prose(8, 80)), (5, prose(9, 60_000) + text)], 200
    )


def test_texts_with_same_doc_id_do_not_share_spans(documents):
    repeated, unique = HASH_COLLISION_PAIR
    assert_matches_brute_force(
        documents, [(7, repeated), (7, unique), (8, repeated)], 24
    )


def test_preserves_other_columns_and_handles_empty_input(documents):
    input_df = with_conflicting_columns(documents([(1, "a" * 201)]), "kept", "start")
    [row] = remove_repeats(input_df).collect()
    assert (row.kept, row.start, row["_key"], row.text) == (
        b"",
        "mine",
        "mine",
        "a" * 201,
    )
    assert remove_repeats(documents([])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, samples):
    folder = samples / "sf0.001"
    doc_ids, texts = zip(
        *spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force_remove_repeats(texts, 200)
        )
    ]
    assert normalize_rows(
        repeated_passages(spark, str(folder)).collect()
    ) == normalize_rows(expected)
