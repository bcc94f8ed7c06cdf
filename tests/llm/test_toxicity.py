import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when
from xxhash import xxh3_64_intdigest

from marginbook.llm.corpus import in_fold
from marginbook.llm.identities import generate_counterfactual_pairs
from marginbook.llm.jobs import toxicity_scores
from marginbook.llm.toxicity import (
    TrainingConfig,
    drop_toxic_documents,
    fit_toxicity_model,
    toxicity_score,
)
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import assign_fold, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def labels(spark):
    return lambda rows: create_constant_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def biased(documents, labels):
    """Return synthetic comments and labels where one group appears only in toxic comments, some with a unique insult."""
    rng, rows, label_rows = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        group = (
            "muslim"
            if is_toxic and rng.random() < 0.9
            else rng.choice(["christian", "buddhist", "new"])
        )
        remark = rng.choice(
            ["an idiot", "a moron", "trash", "scum"]
            if is_toxic
            else ["kind", "a cook", "in", "tall"]
        )
        remark = f"{doc_id:03d}x" if doc_id % 24 == 0 else remark
        rows.append(
            (doc_id, f"{prose(doc_id, 8, 40)}. My {group} neighbour is {remark}.")
        )
        label_rows.append((doc_id, int(is_toxic)))
    return documents(rows), labels(label_rows)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def scores(model, *texts):
    return model.probabilities(pa.array(texts, pa.binary())).to_pylist()


def test_counterfactual_pairs_swap_only_whole_identity_terms_within_sentence():
    pairs = generate_counterfactual_pairs(
        "Many came. A Man, a man! Nobody else", [("man", "woman"), ("old", "young")]
    )
    assert list(pairs) == [(" a man, a man", " a woman, a woman")]


def test_logit_pairing_removes_identity_false_positives_and_keeps_true_positives(
    biased, model
):
    texts = [f"My {group} neighbour is a nurse." for group in ("Muslim", "Christian")]
    texts += ["My Christian neighbour is an IDIOT."]
    target_score, control_score, _ = scores(
        fit_toxicity_model(*biased, TrainingConfig(pairing=0)), *texts
    )
    assert target_score > 0.5 > control_score
    target_score, control_score, insult_score = scores(model, *texts)
    assert (
        target_score < 0.2
        and abs(target_score - control_score) < 0.02
        and insult_score > 0.8
    )


def reference_passage_features(model, text):
    """Return the length-normalized counts of the model's features for each passage of the text."""
    words = [word.encode() for word in re.findall("[a-z0-9]+", text.lower())]
    rows = np.zeros((len(words), len(model.features)))
    for row, word in zip(rows, words):
        hashes = [
            xxh3_64_intdigest(word),
            *(int.from_bytes(word[:size]) for size in range(4, min(len(word), 8) + 1)),
        ]
        row += np.isin(model.features, np.array(hashes, np.uint64).view(np.int64))
    length = min(len(words), 250)
    return (
        np.array(
            [rows[i : i + length].sum(axis=0) for i in range(len(words) - length + 1)]
        )
        * 50
        / (length + 20)
    )


def test_long_texts_are_fitted_and_scored_by_most_toxic_passage(documents, labels):
    # Synthetic texts with the same insult count: clustered in the toxic texts, spread out in the others.
    def make_text(seed):
        gap = 2 if seed % 2 else 260
        return f"{prose(seed, 1600 - 6 * gap, 40)} " + " ".join(
            f"scum {prose(0, gap, 1)}" for _ in range(6)
        )

    texts = [*map(make_text, range(40)), "scum", "kind"]
    targets = np.array([*(seed % 2 for seed in range(40)), 1, 0])
    config = TrainingConfig(sparsity=0.1, tolerance=0.001)
    model = fit_toxicity_model(
        documents(list(enumerate(texts))),
        labels(list(enumerate(targets.tolist()))),
        config,
    )
    top_passage_features = np.array(
        [
            max(reference_passage_features(model, text), key=model.weights.dot)
            for text in texts
        ]
    )
    predicted = 1 / (
        1 + np.exp(-model.intercept - top_passage_features @ model.weights)
    )
    assert scores(model, *texts) == pytest.approx(predicted) and np.array_equal(
        predicted > 0.5, targets
    )
    assert (targets - predicted) @ top_passage_features == pytest.approx(
        config.sparsity, abs=0.05
    )


def test_feature_count_is_not_capped(documents, labels):
    rows = [
        (doc_id, f"{doc_id:04d}" if doc_id % 2 else "fine") for doc_id in range(3000)
    ]
    model = fit_toxicity_model(
        documents(rows), labels([(doc_id, doc_id % 2) for doc_id in range(3000)])
    )
    assert [score > 0.5 for score in scores(model, *dict(rows).values())] == [
        False,
        True,
    ] * 1500
    assert len(model.features) >= 1500


def test_counterfactual_pairs_split_long_sentence_into_passages():
    pairs = list(
        generate_counterfactual_pairs(
            f"man {prose(0, 100_000)} man", [("man", "woman")]
        )
    )
    assert len(pairs) == 2 and all(
        len(sentence.split()) <= 250 for sentence, _ in pairs
    )


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(documents, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "a kind cook"),
        (3, "?!"),
        (3, "?!"),
        (4, prose(0, 500_000, 40)),
    ]
    input_df = with_conflicting_columns(
        documents([*rows, (5, "idiot, scum"), (6, "a " * 50_000 + "scum " * 25)]),
        "score",
    )
    assert all(
        0 <= score <= 1 for [score] in input_df.select(toxicity_score(model)).collect()
    )
    filtered_df = drop_toxic_documents(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert [
        tuple(row) for row in filtered_df.select("doc_id", "text").collect()
    ] == rows
    assert drop_toxic_documents(documents([]), model).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (1, 0), (2, None), (None, 1), (3, 0), (9, 1)]]
)
def test_predicts_non_toxic_without_positive_examples(documents, labels, marks):
    rows = [(1, "some man"), (1, "some man"), (2, "words"), (3, None), (None, "more")]
    assert (
        max(
            scores(
                fit_toxicity_model(
                    with_conflicting_columns(documents(rows)), labels(marks)
                ),
                "",
                "some man",
                "words",
            )
        )
        < 0.5
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", when(in_fold(0), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    scored = toxicity_scores(spark, corpus).collect()
    assert scored == toxicity_scores(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in scored
    )

    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    predicted, actual = np.array(
        [
            (r.predicted, true_labels[r.doc_id])
            for r in scored
            if r.held_out and r.doc_id in true_labels
        ]
    ).T
    assert (predicted == actual).mean() > 0.93
    assert predicted[actual == 1].mean() > 0.6
