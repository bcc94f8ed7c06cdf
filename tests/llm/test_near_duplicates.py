import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, spark_partition_id

from marginbook.llm import near_duplicates
from marginbook.llm.jobs import near_duplicate_groups
from marginbook.llm.kernels.minhash import MinHashConfig
from marginbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from marginbook.settings import ROWS_PER_SALT
from tests.llm.helpers import (
    HASH_COLLISION_PAIR,
    prose,
    normalize_rows,
    with_conflicting_columns,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(5)))) or (
        {tuple(words)} if words else set()
    )


def brute_force_near_duplicates(rows, threshold_percent):
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * len(shingles | shingle_sets[j]):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("edits", [3, 15, 400])
def test_corrected_jaccard_estimate_is_unbiased(bits, edits):
    minhash, errors = MinHashConfig(bits=bits), []
    pairs = [
        (prose(seed, 200), apply_random_edits(prose(seed, 200), seed, edits))
        for seed in range(60)
    ]
    sketches = minhash.sketch(
        pa.array([text for pair in pairs for text in pair], pa.binary())
    )
    signatures = sketches.field("signature").to_pylist()
    assert len(signatures[0]) == 32 * bits
    for (a, b), signature_a, signature_b in zip(
        pairs, signatures[::2], signatures[1::2]
    ):
        jaccard = len(get_shingles(a) & get_shingles(b)) / len(
            get_shingles(a) | get_shingles(b)
        )
        errors.append(
            minhash.estimate(minhash.unpack(signature_a), minhash.unpack(signature_b))[
                0
            ]
            - jaccard
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_large_cluster_with_transitive_matches_and_outliers_matches_brute_force(
    documents, as_if_large
):
    rng, texts = random.Random(0), [prose(0, 150)]
    for seed in range(250):
        texts.append(
            apply_random_edits(
                rng.choice(texts[:1] * 40 + texts), seed, rng.choice([0, 1, 2, 3, 3])
            )
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = list(brute_force_near_duplicates(rows, 85))
    assert 10 < sum(is_kept for *_, is_kept in expected) < 200
    result_df = group_near_duplicates(
        documents(rows), MinHashConfig(percent=85), tile_shingles=4000
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(expected)


def test_texts_sharing_only_a_template_are_not_paired(documents, monkeypatch):
    texts = [f"{prose(0, 100)} {prose(seed, 22, 10**9)}" for seed in range(1, 400)]
    rows = list(
        enumerate(
            texts
            + [
                apply_random_edits(text, seed, 1)
                for seed, text in enumerate(texts[:20])
            ]
        )
    )
    captured_dfs = []
    original_fn = near_duplicates._remaining_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_tiles",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    result_df = group_near_duplicates(
        documents(rows), MinHashConfig(percent=85), tile_shingles=300
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        brute_force_near_duplicates(rows, 85)
    )
    assert captured_dfs[0].count() < 20 * len(rows)


def test_templated_texts_with_common_slot_values_are_paired_by_those_values(
    documents, monkeypatch
):
    rng, texts = random.Random(0), []
    for _ in range(600):
        texts.append(
            " ".join(
                f"{prose(slot, 40)} choice{rng.randrange(200)}" for slot in range(5)
            )
            + " yours truly"
        )
    rows = list(enumerate(texts + [f"{text} again" for text in texts[:20]]))
    captured_dfs = []
    original_fn = near_duplicates._remaining_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_tiles",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    result_df = group_near_duplicates(
        documents(rows), MinHashConfig(percent=85), tile_shingles=3000
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        brute_force_near_duplicates(rows, 85)
    )
    assert captured_dfs[0].count() < 60 * len(rows)


def test_join_salts_hot_key_with_long_text_across_partitions(
    spark, documents, as_if_large, settings
):
    settings({ROWS_PER_SALT: "1000"})
    node = col("id") % 2
    members_df = spark.range(0, 200, numPartitions=1).select(
        array("id"), node, 10 + 20_000 * node
    )
    texts_df = documents([(0, "short"), (1, "long")]).toDF("node", "text")
    joined_df = near_duplicates._join_texts(
        members_df.toDF("tile", "node", "n_shingles"), texts_df
    )
    row_counts = Counter(
        map(tuple, joined_df.select("text", spark_partition_id()).collect())
    )
    partition_counts = Counter(text for text, _ in row_counts)
    assert (
        row_counts.total() == 200
        and partition_counts["short"] == 1
        and partition_counts["long"] > 4
    )


@pytest.fixture(scope="module")
def odd_rows():
    text = prose(1, 104, 10**9)
    long_text = prose(2, 150_000)
    # Doc 2 has 80 of doc 1's 100 shingles, exactly the threshold; doc 3 is below it against both.
    rows = [
        (1, text),
        (2, " ".join(text.split()[:84])),
        (3, " ".join(text.split()[21:])),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Two  Words"),
        (9, "two\twords"),
        (10, "É"),
        (11, "é"),
    ]
    return [
        *rows,
        (None, text),
        (None, "no id"),
        (12, "twice"),
        (12, "twice"),
        (13, long_text),
        (14, long_text + " more"),
    ]


def test_edge_case_rows_match_brute_force(documents, odd_rows):
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(odd_rows), "kept", "digest")
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        brute_force_near_duplicates(odd_rows, 80)
    )


def test_deduplication_keeps_one_row_per_group(documents, odd_rows):
    input_df = with_conflicting_columns(documents(odd_rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 6, 7, 8, 10, 11, None, 12, 13]
    )


def test_empty_input_returns_no_rows(documents):
    assert group_near_duplicates(documents([])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, corpus, corpus_texts):
    expected = brute_force_near_duplicates(list(corpus_texts.items()), 85)
    assert normalize_rows(
        near_duplicate_groups(spark, corpus).collect()
    ) == normalize_rows(expected)


def test_keeps_distinct_texts_with_same_id_despite_hash_collision(documents):
    rows = [(7, text) for text in HASH_COLLISION_PAIR]
    assert normalize_rows(
        drop_near_duplicates(documents(rows)).collect()
    ) == normalize_rows(rows)
