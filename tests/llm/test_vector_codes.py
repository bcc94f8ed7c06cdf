from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marginbook.llm.jobs import compressed_vectors, vector_codes
from marginbook.llm.kernels.equal_average import EqualAverageSearch
from marginbook.llm.vector_codes import (
    QuantizationConfig,
    decode_vector,
    encode_vectors,
    fit_codebooks,
    read_codebooks,
    write_codebooks,
)
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import sha256, normalize_rows, with_conflicting_columns


@pytest.fixture
def embeddings(spark):
    return lambda rows: create_constant_table(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )


def brute_force_nearest(points, entries):
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_report(rows, config=QuantizationConfig()):
    """Compute the expected job output by brute force. Rows must be valid, of equal dimension and sorted by ID."""
    vectors = np.floor(
        config.scale * np.array([row[1] for row in rows], np.float32).astype(float)
    ).astype(int)
    codes, errors, components = [], 0, []
    for points in np.split(vectors, config.parts, axis=1):
        entries = points[: config.entries].copy()
        for _ in range(config.rounds):
            nearest = brute_force_nearest(points, entries)[0]
            for index in set(nearest):
                entries[index] = (
                    points[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        nearest, distances = brute_force_nearest(points, entries)
        codes = [*codes, nearest]
        errors = errors + distances
        components = components + entries.ravel().tolist()
    error_by_label = Counter()
    digest = sha256(",".join(map(str, components)))
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[2]] += error
    encoded_rows = zip(rows, np.transpose(codes).tolist(), errors.tolist())
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    ]


@pytest.mark.parametrize("stride", [1, 5, 16])
@pytest.mark.parametrize(
    ("width", "spread"), [(1, 9), (2, 3), (3, 2), (16, 200), (16, 9 * 10**7)]
)
def test_search_matches_brute_force_including_ties(stride, width, spread):
    entries, points = np.split(
        np.random.default_rng(width).integers(-spread, spread, (600, width)), [70]
    )
    assert np.array_equal(
        EqualAverageSearch(entries, stride).nearest(points),
        brute_force_nearest(points, entries),
    )


def test_search_continues_when_lower_bound_equals_best_distance():
    for entries in ([[0, 0], [2, 2]], [[2, 2], [0, 0]]):
        assert np.array_equal(
            EqualAverageSearch(np.array(entries), 1).nearest(np.array([[1, 1]])),
            [[0], [2]],
        )


def test_search_prunes_entries_with_distant_sums():
    rng = np.random.default_rng(0)
    entries, points = np.split(
        rng.integers(0, 1000, (1256, 1)) + rng.integers(0, 10, (1256, 8)), [256]
    )
    search = EqualAverageSearch(entries, 1)
    assert np.array_equal(search.nearest(points), brute_force_nearest(points, entries))
    assert search.comparisons < 5 * len(points)


@pytest.mark.parametrize("entries", [5, 256])
def test_drops_invalid_vectors_and_encodes_edge_cases(
    spark, embeddings, tmp_path, as_if_large, entries
):
    random_vectors = np.random.default_rng(1).normal(0, 0.002, (40, 4)).tolist()
    valid_rows = [
        (-1, [-0.5] * 4, 0),
        (-1, [0.5] * 4, 0),
        *[(0, [0.25] * 4, None)] * 30,
    ]
    valid_rows += [
        (1 + i, vector, i % 3 or None) for i, vector in enumerate(random_vectors)
    ] + [(None, [1.0] * 4, 1)]
    short_rows = [(50, [], 1), (51, [0.5], 1)]
    padded_rows = [(50, [0.0] * 4, 1), (51, [0.5, 0, 0, 0], 1)]
    invalid_rows = [
        (-9, None, 0),
        *((-9, [1.0] * 7 + [value], 0) for value in (None, nan, inf, -inf)),
    ]
    conflicting_columns = dict.fromkeys(
        ["code", "error", "vector", "label_error", "_fields"], lit("mine")
    )
    input_df = embeddings(invalid_rows + short_rows + valid_rows[::-1]).withColumns(
        conflicting_columns
    )
    input_df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    config = QuantizationConfig(parts=2, entries=entries)
    expected = reference_report(
        [*valid_rows[:-1], *padded_rows, valid_rows[-1]], config
    )
    assert normalize_rows(
        vector_codes(spark, str(tmp_path), config).collect()
    ) == normalize_rows(expected)


def test_codes_decode_to_codebook_entries_and_large_components_are_clipped(embeddings):
    input_df = embeddings([(1, [0.5, -0.25, 2.0], 0), (2, [3e38, -3e38, 0.0], 0)])
    codebooks = fit_codebooks(input_df, QuantizationConfig(parts=2))
    encoded_df = encode_vectors(with_conflicting_columns(input_df, "error"), codebooks)
    normal_row, large_row = encoded_df.withColumn(
        "restored", decode_vector("code", codebooks)
    ).collect()
    assert (normal_row.restored, normal_row.error, normal_row.key) == (
        [0.5, -0.25, 2.0, 0.0],
        0,
        "mine",
    )
    assert (
        large_row.restored[0] > 10**5 > -(10**5) > large_row.restored[1]
        and large_row.error == 0
    )
    assert (
        encoded_df.selectExpr("CAST(NULL AS binary) AS code")
        .select(decode_vector("code", codebooks))
        .first()[0]
        is None
    )


def test_null_or_empty_input_produces_no_codes(spark, embeddings, tmp_path):
    embeddings([(1, None, 0)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes(spark, str(tmp_path)).collect() == []
    assert fit_codebooks(embeddings([])).entries.size == 0


def test_report_matches_brute_force_on_sample_corpus(spark, corpus):
    embeddings_df = (
        spark.read.parquet(f"{corpus}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .sort("vec_id")
    )
    assert normalize_rows(vector_codes(spark, corpus).collect()) == normalize_rows(
        reference_report(embeddings_df.collect())
    )


def test_later_batches_reuse_stored_codebooks(spark, embeddings, tmp_path):
    codebook_dir = str(tmp_path / "codebooks")
    config = QuantizationConfig(parts=2, entries=2)

    def encode_and_decode(batch_name, rows):
        embeddings(rows).write.parquet(
            str(tmp_path / batch_name / "embeddings.parquet")
        )
        codes_df = compressed_vectors(
            spark, str(tmp_path / batch_name), codebook_dir, config
        )
        return dict(
            codes_df.select(
                "vec_id", decode_vector("code", read_codebooks(spark, codebook_dir))
            ).collect()
        )

    assert (
        encode_and_decode("unusable", [(0, None, 0)]) == {}
        and read_codebooks(spark, codebook_dir) is None
    )
    assert encode_and_decode("first", [(1, [0.0, -1.0], 0), (2, [8.0, 0.5], None)]) == {
        1: [0.0, -1.0],
        2: [8.0, 0.5],
    }
    assert encode_and_decode("second", [(3, [7.0, -0.75], 0), (4, [nan, 0.0], 0)]) == {
        3: [8.0, -1.0]
    }
    with pytest.raises(OSError):
        write_codebooks(spark, read_codebooks(spark, codebook_dir), codebook_dir)
