import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from marginbook.llm.jobs import language_model_scores
from marginbook.llm.kernels import gru
from marginbook.llm.kernels.gru import END_TOKEN_ID, GruNetwork, NetworkConfig, Trainer
from marginbook.llm.language_model import (
    score_documents,
    train_and_score,
    train_language_model,
)
from tests.llm.helpers import assign_fold, prose, with_conflicting_columns

SMALL = NetworkConfig(
    hidden=6, embedding=4, words=6, spellings=2, hashed=3, classes=3, window=4
)


def make_random_network(config=SMALL):
    rng = np.random.default_rng(0)
    priors = rng.dirichlet(np.full(config.symbols, 5))
    return GruNetwork(
        config, priors, rng.normal(0, 0.5, len(GruNetwork(config, priors).weights))
    )


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def fit_unigram_model(train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(base_score, rel=1e-10, abs=1e-10),
        )

    return score


def reference_distributions(network, ids):
    """Yield the symbol distribution predicted before each ID, applying the GRU equations one token at a time."""
    config, (input_weights, bias, recurrent_weights, output_weights) = (
        network.shape,
        network.parts(network.weights.astype(float)),
    )
    order = np.argsort(-network.shares, kind="stable")
    priors = network.shares[order]
    starts = (np.cumsum(priors**0.5) - priors**0.5) / sum(priors**0.5)
    classes = np.unique(np.floor(starts * config.classes), return_inverse=True)[1]
    for prev_id in [END_TOKEN_ID, *ids[:-1]]:
        if prev_id == END_TOKEN_ID:
            state = np.zeros(config.hidden)
        input_proj, hidden_proj = np.split(
            input_weights @ network.embeddings[prev_id] + bias[:, 0], 3
        ), np.split(recurrent_weights @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_scores, symbol_scores = np.split(
            np.exp(output_weights @ [*state, 1]), [classes.max() + 1]
        )
        class_scores = class_scores * np.bincount(classes, priors)
        symbol_scores = symbol_scores * priors
        within_class_probs = (
            symbol_scores / np.bincount(classes, symbol_scores)[classes]
        )
        yield (class_scores[classes] / class_scores.sum() * within_class_probs)[
            np.argsort(order)
        ]


def reference_log_likelihood(network, ids):
    num_words = network.shape.words
    num_buckets = network.shape.hashed
    symbols = [
        (
            token_id
            if token_id < num_words
            else num_words + (token_id - num_words) // num_buckets
        )
        for token_id in ids
    ]
    return sum(
        math.log(probs[symbol])
        for probs, symbol in zip(reference_distributions(network, ids), symbols)
    )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    batch = np.random.default_rng(1).integers(0, SMALL.ids, (4, 5))
    gradient, _ = network.gradient(
        np.insert(batch.T, 0, END_TOKEN_ID, axis=0), network.zero_state(4)
    )
    embedding_gradient = np.zeros_like(network.embeddings)
    embedding_gradient[gradient.ids] = gradient.embeddings

    def loss(delta):
        perturbed = GruNetwork(SMALL, network.shares, network.weights + delta)
        return (
            -sum(reference_log_likelihood(perturbed, sequence) for sequence in batch)
            / batch.size
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(network.weights))
    ]
    assert np.append(gradient.dense, embedding_gradient) / batch.size == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_next_symbol_probabilities_sum_to_one():
    ids = np.array([*range(SMALL.words), *range(SMALL.words, SMALL.ids, SMALL.hashed)])
    states = np.tile(
        np.linspace(-1, 1, SMALL.hidden + 1, dtype=np.float32), (len(ids), 1)
    )
    assert np.exp(
        make_random_network()._predict(states, ids)[0]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 12)
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, SMALL.ids, size), END_TOKEN_ID)
        for size in (0, 30, 3, 11, 4, 0, 17)
    ]
    expected = [
        reference_log_likelihood(make_random_network(), sequence)
        for sequence in sequences
    ]
    assert make_random_network().log_likelihoods(
        np.concatenate(sequences)
    ) == pytest.approx(expected, abs=1e-3)


def test_scores_match_per_token_reference(documents):
    train_texts = [prose(seed, 40, 3 + 2 * seed) for seed in range(30)]
    texts = [prose(1, 60, 90), "Unseen wa", None]
    model = train_language_model(
        documents(list(enumerate(train_texts))), SMALL, [(1, 0.05)]
    )
    lexicon = model.lexicon
    counts = Counter(token for text in train_texts for token in tokenize(text))
    symbol_by_hash = {
        word_hash: symbol
        for word_hash, symbol in zip(lexicon.words.tolist(), lexicon.symbols)
        if symbol >= 0
    }
    scores = dict(
        score_documents(documents(list(enumerate(texts))), model)
        .select("doc_id", "score")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        ids, within_symbol_log_prob = [], 0
        for token in tokenize(text):
            word_hash = (
                0
                if token == "end"
                else np.uint64(xxh3_64_intdigest(token)).view(np.int64).item()
            )
            symbol = (
                symbol_by_hash[word_hash]
                if word_hash in symbol_by_hash
                else lexicon.tail_symbols[int.from_bytes(token[:2])]
            )
            ids.append(
                symbol_by_hash.get(
                    word_hash,
                    SMALL.words
                    + (symbol - SMALL.words) * SMALL.hashed
                    + word_hash % SMALL.hashed,
                )
            )
            within_symbol_log_prob += math.log10(
                (counts[token] + 0.5) / lexicon.masses[symbol]
            )
        expected = (
            reference_log_likelihood(model.network, ids) / math.log(10)
            + within_symbol_log_prob
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-3)


def test_model_is_independent_of_partitioning(documents):
    df = documents(
        [(seed, prose(seed, 30, 12)) for seed in range(60)]
        + [(None, "the same row")] * 40
    )
    network_a, network_b = (
        train_language_model(
            df.repartition(num_partitions),
            SMALL,
            [(0.3, 0.05), (1, 0.01)],
            shard_tokens=500,
        ).network
        for num_partitions in (1, 7)
    )
    assert (
        np.array_equal(network_a.weights, network_b.weights)
        and network_a.parts(network_a.weights)[-1].any()
    )


def test_training_learns_multi_step_dependency():
    config = replace(SMALL, window=8)
    patterns = np.array([[1, 3, 3, 3, 4, END_TOKEN_ID], [2, 3, 3, 3, 5, END_TOKEN_ID]])
    trainer = Trainer(
        GruNetwork(config, np.full(config.symbols, 1 / config.symbols)), 0.05
    )
    for seed in range(3):
        trainer.learn(
            patterns[np.random.default_rng(seed).integers(0, 2, 3000)].ravel()
        )
    seen_log_prob, unseen_log_prob = trainer.network.log_likelihoods(
        np.array([1, 3, 3, 3, 4, END_TOKEN_ID, 1, 3, 3, 3, 5, END_TOKEN_ID])
    )
    assert seen_log_prob > math.log(0.3) and unseen_log_prob < math.log(0.05)


@pytest.mark.parametrize("lexicon_words", [0, 20])
def test_counts_are_exact_for_out_of_lexicon_words_and_edge_case_rows(
    documents, as_if_large, lexicon_words
):
    train_texts = [prose(seed, 40, 3 + 2 * seed) for seed in range(30)] + [
        None,
        "",
        "Twice É",
        "Twice É",
    ]
    model = train_language_model(
        documents(list(enumerate(train_texts))), SMALL, [(1, 0.01)], lexicon_words
    )
    assert len(model.lexicon.words) <= lexicon_words + 1
    rows = [
        *enumerate(train_texts),
        (None, "unseen unseen é wa"),
        *[(50, "TWICE")] * 2,
        (51, prose(0, 20_000, 90)),
    ]
    scored = score_documents(
        with_conflicting_columns(documents(rows), "score", "word"), model
    ).collect()
    score_unigram = fit_unigram_model(train_texts)
    assert len(scored) == len(rows)
    for row in scored:
        assert (row.n_tokens, row.n_known, row.base_score) == score_unigram(
            dict(rows)[row.doc_id]
        )
        assert -math.inf < row.score < 0


def test_train_and_score_does_not_train_on_held_out_rows(documents):
    train_rows = [(seed, prose(seed, 50, 12)) for seed in range(20)]
    df = documents(
        [*train_rows, (20, prose(0, 900, 3)), (None, "wa wb unseen")]
    ).coalesce(1)
    reference_model = train_language_model(
        documents(train_rows).coalesce(1), SMALL, [(1, 0.01)]
    )
    model, scores_df = train_and_score(df, col("doc_id") < 20, SMALL, [(1, 0.01)])
    assert np.array_equal(model.network.weights, reference_model.network.weights)
    expected = {
        row.doc_id: row.score for row in score_documents(df, reference_model).collect()
    }
    assert {row.doc_id: row.score for row in scores_df.collect()} == pytest.approx(
        expected
    )


def test_handles_empty_tables(documents):
    model = train_language_model(documents([]))
    [row] = score_documents(documents([(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == fit_unigram_model([])(
        "two words"
    ) and math.isfinite(row.score)
    assert score_documents(documents([]), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus, corpus_texts
):
    train_texts = [
        text for doc_id, text in corpus_texts.items() if assign_fold(doc_id) != 1
    ]
    scored = language_model_scores(spark, corpus).collect()
    score_unigram = fit_unigram_model(train_texts)
    assert {row.train_tokens for row in scored} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert sorted(row.doc_id for row in scored) == sorted(corpus_texts)
    for row in scored:
        assert (row.n_tokens, row.n_known, row.base_score) == score_unigram(
            corpus_texts[row.doc_id]
        )
        assert row.held_out == (assign_fold(row.doc_id) == 1)
    held_out = [row for row in scored if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.2
    )
