import random
import re

import numpy as np
import pytest

from marginbook.llm.decontamination import (
    MatchingConfig,
    decontaminate,
    find_contamination,
)
from marginbook.llm.jobs import benchmark_contamination
from marginbook.llm.kernels.fm_index import FmIndex, build_suffix_array
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import (
    get_physical_plan,
    prose,
    sha256,
    normalize_rows,
    with_conflicting_columns,
)


@pytest.fixture
def benchmark(spark):
    return lambda rows: create_constant_table(
        spark, rows, "item_id bigint, text string"
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, ngram_size=13):
    items_by_ngram = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            items_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    widths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_items = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_items |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_items)
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def findings(df):
    return normalize_rows(
        df.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    )


@pytest.mark.parametrize("alphabet", [1, 3, 40])
def test_fm_index_locates_all_ngram_occurrences(alphabet):
    text = np.random.default_rng(alphabet).integers(1, alphabet + 1, 300)
    symbols = [*text.tolist(), 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(301), key=lambda start: symbols[start:]
    )
    index = FmIndex(text, sampling=5)
    starts = np.arange(0, 290, 7)
    for start, first, count in zip(starts, *index.search(text, starts, starts + 3)):
        expected = [
            pos
            for pos in range(298)
            if symbols[pos : pos + 3] == symbols[start : start + 3]
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "matching",
    [
        MatchingConfig(5),
        MatchingConfig(5, shard_bytes=300, block_bytes=300, blocks_per_pass=2),
    ],
)
def test_matches_brute_force_regardless_of_shard_and_block_size(
    documents, benchmark, matching
):
    rng = random.Random(0)
    items = [(i % 11, prose(-i, rng.randrange(3, 12), 5)) for i in range(1, 14)]
    items += [
        (None, "wa wa wb wb"),
        (20, None),
        (21, "?!"),
        (22, items[0][1].upper()),
        (23, "unseen words"),
    ]
    rows = [(i, prose(i, rng.randrange(80), 5)) for i in range(50)]
    rows += [
        (None, rows[1][1]),
        rows[2],
        (60, None),
        (61, ""),
        (62, prose(62, 30_000, 5)),
    ]
    result_df = find_contamination(documents(rows), benchmark(items), matching)
    assert findings(result_df) == normalize_rows(
        brute_force_contamination(rows, items, 5)
    )


def test_multiple_blocks_share_one_corpus_pass(documents, benchmark):
    items = [(i, prose(i, 20)) for i in range(30)]
    rows = [
        (1, items[0][1]),
        (2, f"{items[29][1]} and {items[14][1][:-20]}"),
        (3, prose(99, 50)),
    ]
    result_df = find_contamination(
        documents(rows), benchmark(items), MatchingConfig(block_bytes=600)
    )
    assert findings(result_df) == normalize_rows(brute_force_contamination(rows, items))
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "FileScan" not in get_physical_plan(result_df)


def test_spans_cover_matches_and_hit_ratio_determines_contamination(
    documents, benchmark
):
    benchmark_df = benchmark([(1, "Où est 42?")])
    rows = [
        (1, "É: oÙ est 42"),
        (2, "Ça, OÙ? où-EST...42!"),
        (3, "x " * 57 + "où est 42"),
    ]
    rows += [(4, "x " * 58 + "où est 42"), (5, "où est"), (6, "42"), (7, None)]
    results_by_id = {
        row.doc_id: row
        for row in find_contamination(documents(rows), benchmark_df).collect()
    }
    assert (results_by_id[2].spans, results_by_id[2].clean_text) == (
        [(10, 22)],
        "Ça, OÙ? !",
    )
    assert [
        doc_id for doc_id, row in sorted(results_by_id.items()) if row.contaminated
    ] == [2, 3]
    input_df = with_conflicting_columns(documents(rows), "spans", "contaminated")
    clean_df = decontaminate(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns
    texts = dict(clean_df.select("doc_id", "text").collect())
    assert texts == {1: rows[0][1], 4: "x " * 58, 5: "où est", 6: "42", 7: None}
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_tables_and_conflicting_columns(documents, benchmark):
    [row] = find_contamination(
        with_conflicting_columns(documents([(1, "a b")]), "n_hit"), benchmark([])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated, row["_hits"]) == (
        2,
        0,
        False,
        "mine",
    )
    assert find_contamination(documents([]), benchmark([(1, "a")])).collect() == []


def test_sample_corpus_report_matches_brute_force(spark, corpus, corpus_texts):
    items = spark.read.parquet(f"{corpus}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_items),
            sha256(",".join(matched_items)),
            contaminated,
        )
        for doc_id, n_words, n_hit, matched_items, contaminated in brute_force_contamination(
            corpus_texts.items(), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert normalize_rows(
        benchmark_contamination(spark, corpus).collect()
    ) == normalize_rows(expected)
