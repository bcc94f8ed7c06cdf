"""Toxicity classifier with counterfactual logit pairing to reduce identity-term bias.

Abuse often targets a group, so a plain classifier learns that the group's name is toxic and rejects neutral texts
about it. To counter this, each labelled sentence that contains an identity term is paired with variants that use other
terms, and the logit difference within each pair is penalised.

The model is a logistic regression on the hashed words of a *passage* and their prefixes, which act as
language-independent stems. A text is scored by its highest-scoring passage. Training follows the same rule: a toxic
text contributes its current top passage, and a non-toxic text contributes its top passage from every pass so far
(Andrews, Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning", 2002). There is no fixed
vocabulary; the L1 penalty selects the features. In each pass Spark computes the loss gradient for all features, and
the best candidates are added to the active set.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, xxhash64

from marginbook.llm.corpus import (
    bounded_sample,
    sample_labelled_documents,
    apply_text_udf,
    settled,
    sanitized_text,
)
from marginbook.llm.identities import (
    IDENTITY_TERMS,
    PASSAGE_WORDS,
    generate_counterfactual_pairs,
)
from marginbook.llm.kernels.logit_pairing import (
    SparseColumn,
    fit_paired_logistic,
    sigmoid,
)
from marginbook.llm.kernels.texts import (
    CHUNK_BYTES,
    NON_ALPHANUMERIC,
    TokenizedWords,
    iter_chunk_slices,
    lookup_sorted,
    compute_fingerprints,
    pack_prefix_bytes,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    build_struct_array,
    sums,
)

log = logging.getLogger(__name__)

# Weights are rounded to multiples of this so that cumulative sums are exact and no score depends on preceding texts.
_WEIGHT_UNIT = 2.0**-16

# Byte lengths of the word prefixes used as additional features.
_PREFIX_BYTE_LENGTHS = (4, 5, 6, 7, 8)
_NO_FEATURE = 0

_SPARSE_VECTOR_TYPE = "array<struct<feature: int, value: float>>"

# Maximum number of candidate features added in the first pass. The limit doubles with each pass.
_INITIAL_FEATURE_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        max_pairs: Maximum number of distinct counterfactual pairs to train on.
        pairing: Weight of the pairs' mean squared logit difference relative to the mean log loss; 0 disables pairing.
        sparsity: L1 regularisation strength, relative to the summed log loss.
        tolerance: Training stops once a pass reduces the objective by less than this fraction.
        max_passes: Maximum number of passes over the examples. A warning is logged if it is reached.
        max_sweeps: Maximum number of sweeps over the features per pass. A warning is logged if it is reached.
        identity_terms: Groups of interchangeable lower-case identity terms.
    """

    max_examples: int = 20_000
    max_pairs: int = 100_000
    pairing: float = 1.0
    sparsity: float = 0.02
    tolerance: float = 0.05
    max_passes: int = 12
    max_sweeps: int = 1000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: sorted feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, using its top passage so that long texts do not dilute abuse."""
        words = split_words(texts, NON_ALPHANUMERIC)
        return pa.array(sigmoid(self.worst_passages(words, _hash_features(words))[1]))

    def worst_passages(
        self, words: TokenizedWords, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and logit of each text's highest-scoring passage. Ties go to the middle one."""
        prefix_sums = np.append(
            0, np.cumsum(self.weights_of(features).sum(axis=0)[words.ids])
        )
        lengths = np.minimum(words.counts, PASSAGE_WORDS)
        passage_counts = words.counts - lengths + 1
        starts = concat_ranges(words.offsets[:-1], passage_counts)
        offsets = sizes_to_offsets(passage_counts)
        scores = (
            prefix_sums[starts + np.repeat(lengths, passage_counts)]
            - prefix_sums[starts]
        )
        max_scores = np.maximum.reduceat(scores, offsets[:-1])
        ties = np.flatnonzero(scores == np.repeat(max_scores, passage_counts))
        tie_offsets = np.searchsorted(ties, offsets)
        return starts[
            ties[(tie_offsets[:-1] + tie_offsets[1:]) // 2]
        ], self.intercept + max_scores * _occurrence_weights(lengths)

    def weights_of(self, features: np.ndarray) -> np.ndarray:
        """Look up the weight of each feature, returning 0 for features that are not in the model."""
        return np.append(self.weights, 0)[lookup_sorted(features, self.features)]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier using only the ``text`` of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null ids and labels are skipped, and duplicate ids count once. Without toxic examples, nothing is predicted toxic.
    A very long text is loaded in full, using tens of times its size in memory, but only its selected passages are
    passed to the solver.
    """
    sample = sample_labelled_documents(documents, labels, "toxic", config.max_examples)
    examples = settled(sample.withColumn("text", sanitized_text()))
    all_pairs = examples.select("text").mapInArrow(
        partial(_generate_counterfactual_pairs, config.identity_terms),
        "one string, other string",
    )
    pairs = settled(
        bounded_sample(settled(all_pairs.distinct()), config.max_pairs, "one", "other")
    )
    pairs = None if pairs.isEmpty() else pairs

    models = [ToxicityModel(np.empty(0, np.int64), np.empty(0), _prior_logit(examples))]
    for pass_index in range(config.max_passes):
        candidates = _select_candidate_features(
            examples, models, config.sparsity, _INITIAL_FEATURE_BATCH_SIZE << pass_index
        )
        model, improvement = _refit_model(
            examples, pairs, models, np.union1d(models[-1].features, candidates), config
        )
        models.append(model)
        if pass_index and improvement < config.tolerance:
            break
    else:
        log.warning(
            "the classifier has not converged after %d passes", config.max_passes
        )
    return models[-1]


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that the full ``text`` is toxic. Null and empty texts are scored by the intercept alone."""
    return apply_text_udf(
        model.probabilities, "double", sanitized_text().cast("binary")
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns.

    Rows are scored independently, and empty input gives empty output.
    """
    return documents.where(toxicity_score(model) < threshold)


def _prior_logit(examples: DataFrame) -> float:
    toxic_count, non_toxic_count = examples.agg(
        *[count_if(col("label") == label) for label in (1, 0)]
    ).first()
    return float(np.log((toxic_count + 0.25) / (non_toxic_count + 0.75)))


def _select_candidate_features(
    examples: DataFrame, models: list[ToxicityModel], l1_penalty: float, limit: int
) -> np.ndarray:
    """Return the top features by estimated gain among those whose negative gradient exceeds the L1 penalty."""
    partial_sums = examples.mapInArrow(
        partial(_accumulate_gradients, models),
        "feature long, pull long, curvature long",
    )
    totals = (
        partial_sums.groupBy("feature")
        .sum("pull", "curvature")
        .toDF(*partial_sums.columns)
    )
    excess_gradient = col("pull") - l1_penalty / _WEIGHT_UNIT**2
    gain = excess_gradient * excess_gradient / (col("curvature") + 1)
    return (
        totals.where(excess_gradient > 0)
        .orderBy(gain.desc(), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .to_numpy()
    )


def _refit_model(
    examples: DataFrame,
    pairs: DataFrame | None,
    models: list[ToxicityModel],
    features: np.ndarray,
    config: TrainingConfig,
) -> tuple[ToxicityModel, float]:
    """Refit on the given features and the passages selected so far. Return the model and its relative improvement."""
    vectors = examples.mapInArrow(
        partial(_vectorize_examples, models, features),
        f"id long, label int, vector {_SPARSE_VECTOR_TYPE}",
    )
    example_table = vectors.toArrow().sort_by("id")
    pair_table = example_table.slice(0, 0)
    if pairs is not None:
        differences = pairs.mapInArrow(
            partial(_vectorize_pair_differences, features),
            f"vector {_SPARSE_VECTOR_TYPE}",
        )
        pair_table = (
            differences.distinct()
            .withColumn("id", xxhash64("vector"))
            .toArrow()
            .sort_by("id")
        )
    weights, intercept, improvement = fit_paired_logistic(
        _to_sparse_columns(example_table, len(features)),
        example_table["label"].to_numpy(),
        _to_sparse_columns(pair_table, len(features)),
        config.pairing * len(example_table) / max(len(pair_table), 1),
        config.sparsity,
        config.max_sweeps,
        (models[-1].weights_of(features), models[-1].intercept),
    )
    weights = np.round(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT
    return (
        ToxicityModel(features[weights != 0], weights[weights != 0], intercept),
        improvement,
    )


class _Passages:
    """Token spans over a batch of texts. Each text is a single passage until :meth:`choose` selects others."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts, NON_ALPHANUMERIC)
        self.features = _hash_features(self.words)
        self.owners, self.lengths, self._ids = (
            np.arange(len(texts)),
            self.words.counts,
            self.words.ids,
        )

    def choose(self, labels: np.ndarray, models: list[ToxicityModel]) -> "_Passages":
        """Select top passages: under the latest model for toxic texts, and under every model for non-toxic texts.

        Models without weights are ignored.
        """
        if top_starts := [
            model.worst_passages(self.words, self.features)[0]
            for model in models
            if len(model.weights)
        ]:
            starts = np.sort(
                np.where(labels == 1, top_starts[-1], top_starts), axis=0
            ).T
            self.owners, start_indices = np.nonzero(np.diff(starts, prepend=-1))
            self.lengths = np.minimum(self.words.counts, PASSAGE_WORDS)[self.owners]
            self._ids = self.words.ids[
                concat_ranges(starts[self.owners, start_indices], self.lengths)
            ]
        return self

    def logits(self, model: ToxicityModel) -> np.ndarray:
        """Return the logit of each passage."""
        scores = sums(
            model.weights_of(self.features).sum(axis=0)[self._ids],
            sizes_to_offsets(self.lengths),
        )
        return model.intercept + scores * _occurrence_weights(self.lengths)

    def spread(self, passage_values: np.ndarray) -> np.ndarray:
        """Sum the per-passage values over the occurrences of each entry in the flattened ``features``."""
        word_totals = np.bincount(
            self._ids, np.repeat(passage_values, self.lengths), self.features.shape[1]
        )
        return np.tile(word_totals, len(self.features))

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat index in the passage-by-feature matrix and the value of each occurrence of the features."""
        vocab_columns = lookup_sorted(self.features, features)
        token_indices = np.flatnonzero(
            (vocab_columns < len(features)).any(axis=0)[self._ids]
        )
        token_columns = vocab_columns[:, self._ids[token_indices]]
        feature_types, matches = np.nonzero(token_columns < len(features))
        passage_indices = (
            np.searchsorted(
                sizes_to_offsets(self.lengths), token_indices[matches], "right"
            )
            - 1
        )
        return (
            passage_indices * len(features) + token_columns[feature_types, matches],
            _occurrence_weights(self.lengths)[passage_indices],
        )


def _hash_features(words: TokenizedWords) -> np.ndarray:
    """Return case-insensitive hashes of each vocabulary word and its prefixes, indexed by (feature type, word)."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.large_string())).cast(
        pa.large_binary()
    )
    lengths = pc.binary_length(lowercased).to_numpy()
    prefixes = [
        np.where(lengths >= size, pack_prefix_bytes(lowercased, size), _NO_FEATURE)
        for size in _PREFIX_BYTE_LENGTHS
    ]
    return np.stack([compute_fingerprints(lowercased), *prefixes]).view(np.int64)


def _occurrence_weights(lengths: np.ndarray) -> np.ndarray:
    """Return the length-normalised weight of one occurrence, smoothed for very short texts."""
    return 50 / (lengths + 20)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch[column])
    )


def _accumulate_gradients(
    models: list[ToxicityModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's negative loss gradient (``pull``) and curvature, in fixed point so that sums are exact."""
    for chunk in _iter_chunks(batches, "text"):
        labels = chunk["label"].to_numpy()
        passages = _Passages(chunk["text"]).choose(labels, models)
        residuals = labels[passages.owners] - sigmoid(passages.logits(models[-1]))
        values = _occurrence_weights(passages.lengths)
        features, inverse = np.unique(passages.features.ravel(), return_inverse=True)
        neg_gradient, curvature = (
            np.bincount(
                inverse, passages.spread(np.round(contributions / _WEIGHT_UNIT**2))
            ).astype(np.int64)
            for contributions in (residuals * values, (residuals * values) ** 2)
        )
        partial_sums = pa.record_batch(
            {"feature": features, "pull": neg_gradient, "curvature": curvature}
        )
        yield partial_sums.filter(
            (features != _NO_FEATURE) & ((neg_gradient != 0) | (curvature != 0))
        )


def _build_sparse_vectors(
    flat_indices: np.ndarray, values: np.ndarray, num_rows: int, num_features: int
) -> pa.Array:
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    totals = np.bincount(inverse, values)
    is_nonzero = np.abs(totals) > 1e-9
    row_indices, features = np.divmod(flat_indices[is_nonzero], num_features)
    return build_list_array(
        row_indices,
        build_struct_array(
            feature=features.astype(np.int32),
            value=totals[is_nonzero].astype(np.float32),
        ),
        num_rows,
    )


def _vectorize_examples(
    models: list[ToxicityModel], features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, "text"):
        passages = _Passages(chunk["text"]).choose(chunk["label"].to_numpy(), models)
        vectors = _build_sparse_vectors(
            *passages.occurrences(features), len(passages.owners), len(features)
        )
        source_docs = chunk.select(["doc_id", "label"]).take(passages.owners)
        yield pa.record_batch(
            {
                "id": source_docs["doc_id"].cast(pa.int64()),
                "label": source_docs["label"],
                "vector": vectors,
            }
        )


def _generate_counterfactual_pairs(
    terms: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield counterfactual pairs in batches bounded by total text length."""
    schema = pa.schema({"one": pa.string(), "other": pa.string()})
    buffer = []
    buffer_size = 0
    for text in (text for batch in batches for text in batch["text"]):
        for left, right in generate_counterfactual_pairs(text.as_py(), terms):
            buffer.append({"one": left, "other": right})
            if (buffer_size := buffer_size + len(left)) > CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _vectorize_pair_differences(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in _iter_chunks(batches, "one"):
        (left_indices, left_values), (right_indices, right_values) = (
            _Passages(side).occurrences(features) for side in pairs.columns
        )
        vectors = _build_sparse_vectors(
            np.append(left_indices, right_indices),
            np.append(left_values, -right_values),
            len(pairs),
            len(features),
        )
        yield pa.record_batch({"vector": vectors})


def _to_sparse_columns(table: pa.Table, num_features: int) -> list[SparseColumn]:
    vectors = table["vector"].combine_chunks()
    features, values = (field.to_numpy() for field in vectors.flatten().flatten())
    order = np.argsort(features, kind="stable")
    row_indices, values = vectors.value_parent_indices().to_numpy()[order], values[
        order
    ].astype(np.float64)
    offsets = np.searchsorted(features[order], np.arange(num_features + 1))
    return [
        (row_indices[start:end], values[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
