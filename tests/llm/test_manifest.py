import shutil
from functools import reduce
from itertools import groupby

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from marginbook.llm.jobs import DOCUMENT_FIELDS, dataset_changes, dataset_manifest
from marginbook.llm.manifest import (
    Manifest,
    MerkleTreeConfig,
    compute_root_from_proof,
    leaf_hash,
    write_manifest,
)
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import (
    assert_no_python_udfs,
    sha256,
    normalize_rows,
    with_conflicting_columns,
)

# Shards of 1, 2, 4, 5, 16, 17 and 37 rows end on, just past and far from subtree boundaries.
SHARD_SIZES = {None: 5, "": 1, "de": 16, "en": 37, "é": 2, "～": 4, "😀": 17}


@pytest.fixture
def table(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    return lambda rows: create_constant_table(spark, rows, schema)


def leaf_of(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Build a Merkle tree in memory and return its root and the inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_proofs(rows, arity=2):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, shard_rows)), arity)
        for shard_rows in shards
    ]
    root, shard_proofs = build_merkle_tree(
        [shard_root for shard_root, _ in trees], arity
    )
    return [
        (row[0], row[2], leaf_of(row), shard_root, root, leaf_proof + shard_proof)
        for shard_rows, (shard_root, leaf_proofs), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for row, leaf_proof in zip(shard_rows, leaf_proofs)
    ]


def normalize_proofs(proofs_df):
    return normalize_rows(
        (*row[:5], list(map(tuple, row.proof))) for row in proofs_df.collect()
    )


@pytest.mark.parametrize("shape", [MerkleTreeConfig(2, 2), MerkleTreeConfig(3, 2)])
def test_edge_case_proofs_match_reference_tree(table, tmp_path, as_if_large, shape):
    rows = [
        (9 - n, "web", lang, n, "é" * n)
        for lang, size in SHARD_SIZES.items()
        for n in range(size)
    ]
    rows += [
        (None,) * 5,
        (3, None, "fr", None, ""),
        (3, "-", "fr", 1, "x" * 10**6),
        *[(4, "a", "fr", 1, "again")] * 12,
    ]
    input_df = with_conflicting_columns(
        table(rows), "shard", "digest", "position", "width"
    )
    proofs_df = write_manifest(
        input_df, str(tmp_path), DOCUMENT_FIELDS, shape=shape
    ).proofs()
    assert normalize_proofs(proofs_df) == normalize_rows(
        reference_proofs(rows, shape.arity)
    )
    assert_no_python_udfs(proofs_df)


def test_stores_only_strided_levels_and_proves_selected_rows(spark, table, tmp_path):
    rows = [(doc_id, "web", "en", 1, "a") for doc_id in range(70)]
    write_manifest(
        table(rows), str(tmp_path), DOCUMENT_FIELDS, shape=MerkleTreeConfig(stride=3)
    )
    level_counts = {
        level.name: spark.read.parquet(str(level)).count()
        for level in (tmp_path / "shards").iterdir()
    }
    assert level_counts == {"level-0": 70, "level-3": 9, "level-6": 2, "level-9": 1}

    manifest = Manifest(spark, str(tmp_path))
    requested_df = table([rows[5], rows[5], rows[69], (70, "web", "en", 1, "a")])
    requested_df = requested_df.withColumn("leaf", leaf_hash(*manifest.fields))
    proofs_df = manifest.proofs(
        with_conflicting_columns(requested_df, "root", "note", "position")
    )
    altered_leaf = leaf_hash(*DOCUMENT_FIELDS[:-1], upper("text"))
    root_checks = [
        compute_root_from_proof(leaf, "proof") == manifest.root
        for leaf in (leaf_hash(*DOCUMENT_FIELDS), altered_leaf)
    ]
    actual = proofs_df.select("key", "note", F.size("proof"), *root_checks).collect()
    assert normalize_rows(actual) == normalize_rows(
        [(5, "mine", 7, True, False), (69, "mine", 7, True, False)]
    )


def test_single_row_root_is_leaf_hash_and_empty_table_has_no_root(table, tmp_path):
    row = (1, "web", "en", 2, "hi")
    single = write_manifest(table([row]), str(tmp_path / "lone"), DOCUMENT_FIELDS)
    assert single.root == sha256("1:13:web2:en1:22:hi") and normalize_proofs(
        single.proofs()
    ) == normalize_rows(reference_proofs([row]))
    empty = write_manifest(table([]), str(tmp_path / "empty"), DOCUMENT_FIELDS)
    assert empty.root is None and empty.proofs().collect() == []
    assert single.is_intact() and empty.is_intact()
    assert [leaf.verified for leaf in single.verify(table([])).collect()] == [False]
    assert empty.verify(table([row])).collect() == []


def test_sample_corpus_proofs_match_reference_tree(spark, corpus):
    rows = (
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select(*DOCUMENT_FIELDS)
        .collect()
    )
    assert normalize_proofs(dataset_manifest(spark, corpus)) == normalize_rows(
        reference_proofs(rows)
    )


def test_detects_added_removed_and_altered_rows(table, tmp_path):
    rows = [(doc_id, "web", "en", 1, "a") for doc_id in range(20)] + [
        (None,) * 5,
        *[(30, "web", None, 0, "")] * 3,
    ]
    manifest = write_manifest(
        table(rows), str(tmp_path), DOCUMENT_FIELDS, shape=MerkleTreeConfig(stride=2)
    )
    assert (
        manifest.is_intact()
        and manifest.changes(
            with_conflicting_columns(table(rows[::-1]), "digest", "copies")
        ).isEmpty()
    )

    current_rows = [
        (0, "web", "en", 1, "b"),
        (1, "web", "de", 1, "a"),
        *rows[3:-2],
        rows[5],
        (None, None, None, None, ""),
    ]
    altered = [(0, "ALTERED", 1, 1), (1, "ALTERED", 1, 1)]
    added = [(5, "ADDED", 1, 0), (None, "ADDED", 1, 0)]
    expected = [*altered, *added, (2, "REMOVED", 0, 1), (30, "REMOVED", 0, 2)]
    assert normalize_rows(
        manifest.changes(table(current_rows)).collect()
    ) == normalize_rows(expected)
    assert manifest.changes(table([])).agg(F.sum("missing")).first()[0] == len(rows)


def test_verifies_each_leaf_against_its_current_row(table, tmp_path, as_if_large):
    rows = [(doc_id, "web", "en", 1, "a") for doc_id in range(12)]
    rows += [
        (None,) * 5,
        (20, "web", "de", 1, "one"),
        (20, "web", "de", 1, "other"),
        *[(30, "web", None, 0, "")] * 3,
    ]
    manifest = write_manifest(
        table(rows), str(tmp_path), DOCUMENT_FIELDS, shape=MerkleTreeConfig(stride=2)
    )

    # Lengthen a text, move a row to another shard, delete a row, and alter one of two rows sharing a key and one of three duplicates.
    updates = {
        rows[0]: (0, "web", "en", 1, "a" * 10**6),
        rows[1]: (1, "web", "de", 1, "a"),
        rows[2]: None,
    }
    updates |= {
        rows[13]: (20, "web", "de", 2, "one"),
        rows[-1]: (30, "web", None, 0, None),
    }
    current_rows = [
        *filter(None, (updates.get(row, row) for row in rows[:-2])),
        *rows[-2:],
        (99, "web", "en", 1, "added"),
    ]
    current_by_leaf = {leaf_of(row): updates.get(row, row) for row in rows}
    expected = []
    for key, _, leaf, _, root, proof in reference_proofs(rows):
        computed_root = current_by_leaf[leaf] and reduce(
            lambda node, siblings: sha256(node.join(siblings)),
            proof,
            leaf_of(current_by_leaf[leaf]),
        )
        expected.append((key, leaf, computed_root, computed_root == root))
    result_df = manifest.verify(
        with_conflicting_columns(
            table(current_rows), "digest", "copies", "successor", "verified"
        )
    )
    assert normalize_rows(
        result_df.select("key", "leaf", "folded_root", "verified").collect()
    ) == normalize_rows(expected)
    assert sorted(key for key, *_, verified in expected if not verified) == [
        0,
        1,
        2,
        20,
        30,
        30,
        30,
    ]


def test_rejects_manifest_with_deleted_leaves_or_wrong_root(spark, table, tmp_path):
    rows = [
        (doc_id, "web", "en" if doc_id < 16 else "de", 1, "a") for doc_id in range(20)
    ]
    table(rows[4:]).write.parquet(str(tmp_path / "documents.parquet"))
    original_dir = tmp_path / "genuine"
    tampered_dir = tmp_path / "forged"
    root = write_manifest(
        table(rows),
        str(original_dir),
        DOCUMENT_FIELDS,
        shape=MerkleTreeConfig(stride=2),
    ).root
    assert sorted(
        row.doc_id
        for row in dataset_changes(spark, tmp_path, str(original_dir), root).collect()
    ) == [0, 1, 2, 3]

    # Simulate tampering by deleting a whole subtree, so all remaining proofs still verify against the root.
    shutil.copytree(
        original_dir,
        tampered_dir,
        ignore=lambda directory, _: (
            ["level-0"] if str(directory).endswith("shards") else []
        ),
    )
    leaves = pq.read_table(original_dir / "shards/level-0").filter(pc.field("key") >= 4)
    pq.write_to_dataset(leaves, tampered_dir / "shards/level-0")
    for manifest_dir, trusted_root in [
        (tampered_dir, root),
        (original_dir, sha256("another root")),
    ]:
        with pytest.raises(ValueError, match="do not give the root"):
            dataset_changes(spark, tmp_path, str(manifest_dir), trusted_root)
