"""Document scoring with a GRU language model trained on the corpus.

Tokens are words split on ASCII whitespace, with ASCII letters lowercased, plus one end token per document. Words are
identified by 64-bit hashes. The network reads every word: the most frequent (head) words have dedicated embeddings, and
the remaining (tail) words use hashed embeddings. It predicts head words directly. For a tail word it predicts a *prefix
class* (``spellings`` in the config), one of several equally likely groups of leading bytes, which also covers unseen
words. A class's probability is split among its words by smoothed count, with one extra share for unseen words.

The word count table grows with the corpus. A bounded *lexicon* of the most frequent words is broadcast, and the
remaining words, none of which is frequent in training, are joined to the table. After counting, each text is read once
more and encoded as token ids, which are used for both training and inference.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from marginbook.llm.corpus import apply_text_udf, settled, text_bytes
from marginbook.llm.kernels.gru import END_TOKEN_ID, GruNetwork, NetworkConfig, Trainer
from marginbook.llm.kernels.texts import (
    WHITESPACE,
    iter_chunk_slices,
    unflatten,
    lookup_sorted,
    compute_fingerprints,
    flatten,
    pack_prefix_bytes,
    build_list_array,
    split_words,
    build_struct_array,
    sums,
)
from marginbook.llm.pools import salt_repeated_pieces
from marginbook.operators.joins import salted_join

# Additive smoothing applied to the count of every word, seen or unseen.
SMOOTHING = 0.5

# Training phases, as (cumulative fraction of documents read by the end of the phase, learning rate).
TRAINING_SCHEDULE = (
    (1 / 32, 0.04),
    (1 / 16, 0.04),
    (1 / 8, 0.04),
    (1 / 4, 0.03),
    (1 / 2, 0.02),
    (3 / 4, 0.015),
    (1, 0.007),
)

MAX_LEXICON_WORDS = 2**19
SHARD_TOKENS = 2**20

# The hash reserved for the end-of-document token.
_END_WORD = 0

_TOKEN_ID_DTYPE = np.dtype("<u2")
_NO_SYMBOL = -1
_PREFIX_BYTES = 2

# Weights are quantised to 16-bit integers and shuffled in blocks. Integer sums are exact, so order does not matter.
_WEIGHT_DTYPE = np.dtype("<i2")
_WEIGHTS_PER_BLOCK = 2048
_PHASE_HASH_BUCKETS = 2**20

# Larger scoring batches amortise the longest document's time steps over more documents.
_SCORING_CHUNK_BYTES = 20 * 2**20


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training words. Per-word lookup arrays end with an extra entry for out-of-lexicon words.

    Attributes:
        shape: The configuration of the network that the lexicon is built for.
        words: The sorted word hashes.
        symbols: The output symbol of each word that has a dedicated one.
        log_counts: The log10 of each word's smoothed count; 0 for out-of-lexicon words.
        tail_symbols: The output symbol for words without a dedicated one, indexed by prefix bytes.
        masses: The sum of smoothed word counts for each symbol.
        tokens: The number of training tokens.
        distinct: The number of distinct training tokens.
    """

    shape: NetworkConfig
    words: np.ndarray
    symbols: np.ndarray
    log_counts: np.ndarray
    tail_symbols: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int

    @property
    def coverage(self) -> float:
        """The fraction of training tokens that the network predicts as words rather than as prefix classes."""
        return float(
            np.maximum(self.masses[: self.shape.words] - SMOOTHING, 0).sum()
        ) / max(self.tokens, 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``(word, initials, count)`` table of all training words, the lexicon and the network."""

    counts: DataFrame
    lexicon: Lexicon
    network: GruNetwork


def train_language_model(
    documents: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count the tokens of every ``text`` and train the network on them for one epoch.

    The documents in each phase of ``schedule`` are hash-partitioned into shards of about ``shard_tokens`` tokens. Every
    shard starts from the same weights and is read in hash order, and the resulting weights are averaged, so the model
    does not depend on the input partitioning. ``max_lexicon_words`` bounds the broadcast size. A null text is treated
    as empty, duplicate rows are counted, and empty input gives a model for which every word is unseen.
    """
    return _fit_and_encode(
        documents, lit(True), config, schedule, max_lexicon_words, shard_tokens
    )[0]


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole text under the
    model, and ``base_score`` is the same under the smoothed unigram counts. A null or empty text has only the end
    token. Rows are scored independently, regardless of id. Other columns are ignored, and empty input gives empty
    output. A text's tokens are processed sequentially, so a very long one takes about 30 seconds per million words, and
    tens of times its size in memory.
    """
    return _score_encoded(_encode_documents(documents, model.lexicon), model)


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    config: NetworkConfig = NetworkConfig(),
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows where ``is_training`` is true, then score all rows.

    This saves one pass over the texts compared with calling :func:`train_language_model` and :func:`score_documents`.
    """
    model, encoded_df = _fit_and_encode(
        documents, is_training, config, schedule, max_lexicon_words, shard_tokens
    )
    return model, _score_encoded(encoded_df, model)


def _fit_and_encode(
    documents: DataFrame,
    is_training: Column,
    config: NetworkConfig,
    schedule: Sequence[tuple[float, float]],
    max_lexicon_words: int,
    shard_tokens: int,
) -> tuple[LanguageModel, DataFrame]:
    """Train the model and return it along with all documents encoded as token ids."""
    if config.ids > np.iinfo(_TOKEN_ID_DTYPE).max:
        raise ValueError(
            f"a network can have {np.iinfo(_TOKEN_ID_DTYPE).max} ids at most"
        )
    texts_df = documents.where(is_training).select(text_bytes().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_tokens, "word bigint, initials int, count bigint"
    )
    counts_df = settled(
        partial_counts_df.groupBy("word", "initials").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(counts_df, config, max_lexicon_words)
    encoded_df = _encode_documents(documents, lexicon, is_training.alias("is_training"))

    training_df = (
        encoded_df.where("is_training")
        .select("ids", "lot", "n_tokens")
        .toDF("piece", "lot", "weight")
    )
    salted_df = salt_repeated_pieces(training_df, shard_tokens)
    hash_fraction = (
        pmod(xxhash64("lot"), lit(_PHASE_HASH_BUCKETS)) / _PHASE_HASH_BUCKETS
    )
    network = GruNetwork(config, lexicon.masses / lexicon.masses.sum())
    phase_start = 0.0
    for phase_end, learning_rate in schedule:
        shard_id = pmod(
            "lot",
            lit(int(lexicon.tokens * (phase_end - phase_start)) // shard_tokens + 1),
        )
        phase_df = salted_df.where(
            (hash_fraction >= phase_start) & (hash_fraction < phase_end)
        ).withColumn("shard", shard_id)
        network = _train_and_average_shards(phase_df, network, learning_rate)
        phase_start = phase_end
    return LanguageModel(counts_df, lexicon, network), encoded_df


def _train_and_average_shards(
    phase_df: DataFrame, network: GruNetwork, learning_rate: float
) -> GruNetwork:
    """Train a copy of the network on each ``shard`` and average the resulting weights."""
    quantization_scale = network.shape.bound / np.iinfo(_WEIGHT_DTYPE).max

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("piece", "ascending")])
        trainer = Trainer(network, learning_rate)
        documents = (
            shard["piece"]
            .combine_chunks()
            .take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
        )
        trainer.learn(_to_token_stream(documents))
        weights = np.round(trainer.network.weights / quantization_scale).astype(
            _WEIGHT_DTYPE
        )
        blocks = np.split(
            weights, range(_WEIGHTS_PER_BLOCK, len(weights), _WEIGHTS_PER_BLOCK)
        )
        return pa.table(
            {
                "block": np.arange(len(blocks)),
                "weights": [block.tobytes() for block in blocks],
            }
        )

    shard_weights_df = phase_df.groupBy("shard").applyInArrow(
        train_shard, "block bigint, weights binary"
    )
    block_means = (
        shard_weights_df.repartition("block")
        .mapInArrow(_average_weight_blocks, "block bigint, mean array<float>")
        .toArrow()
    )
    weights = (
        block_means.sort_by("block")["mean"].combine_chunks().flatten().to_numpy()
        * quantization_scale
    )
    return (
        GruNetwork(network.shape, network.shares, weights) if len(weights) else network
    )


def _encode_documents(
    documents: DataFrame, lexicon: Lexicon, *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, a unique ``row`` id, a hash key ``lot``, ``extra_cols`` and the :func:`_encode_texts` fields."""
    schema = "ids binary, n_tokens bigint, log_counts double, log_masses double, rare array<bigint>"
    encoding = apply_text_udf(
        partial(_encode_texts, lexicon), schema, text_bytes()
    ).alias("encoding")
    indexed_df = documents.select(
        "doc_id", monotonically_increasing_id().alias("row"), *extra_cols, encoding
    )
    hash_key = xxhash64("doc_id", "encoding.ids").alias("lot")
    return settled(indexed_df.select("*", "encoding.*", hash_key).drop("encoding"))


def _score_encoded(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score encoded documents using ``P(word) = P(symbol) * smoothed word count / symbol mass``."""
    symbol_log_prob = apply_text_udf(
        partial(_log_likelihoods, model.network),
        "double",
        col("ids"),
        _SCORING_CHUNK_BYTES,
    )
    log_prob_per_mass = (symbol_log_prob - col("log_masses")).alias("per_mass")
    scored_df = settled(
        encoded_df.select("doc_id", "row", "n_tokens", "log_counts", log_prob_per_mass)
    )

    rare_words_df = salted_join(
        encoded_df.select("row", explode("rare").alias("word")), model.counts, ["word"]
    )
    rare_stats_df = rare_words_df.groupBy("row").agg(
        count_if(col("count").isNull()).alias("unseen"),
        F.sum(F.log10(coalesce("count", lit(0)) + SMOOTHING)).alias("rare_log_counts"),
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0))
    base_score = log_counts - col("n_tokens") * log10(
        model.lexicon.tokens + SMOOTHING * (model.lexicon.distinct + 1)
    )
    score = least(log_counts + col("per_mass"), lit(0.0))
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - coalesce("unseen", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _build_lexicon(
    counts_df: DataFrame, config: NetworkConfig, max_words: int
) -> Lexicon:
    # A count has fewer than 64 bits, so there are at most 512 frequency buckets.
    bucket = floor(8 * log2("count"))
    histogram = sorted(
        counts_df.groupBy(bucket).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    bucket_ids, distinct_counts, token_counts = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    top_buckets = bucket_ids[np.cumsum(distinct_counts) <= max_words].tolist()
    lexicon_table = (
        counts_df.where(bucket.isin(top_buckets) | (col("word") == _END_WORD))
        .toArrow()
        .sort_by("word")
    )
    words = lexicon_table["word"].to_numpy()
    smoothed_counts = lexicon_table["count"].to_numpy() + SMOOTHING

    head_indices = np.lexsort((-smoothed_counts, words != _END_WORD))[: config.words]
    symbols = np.full(len(words) + 1, _NO_SYMBOL, np.int32)
    symbols[head_indices] = np.arange(len(head_indices))

    prefix_masses = (
        counts_df.groupBy("initials")
        .agg(F.sum(col("count") + SMOOTHING).alias("mass"))
        .toArrow()
    )
    tail_masses = np.bincount(
        prefix_masses["initials"].to_numpy(),
        prefix_masses["mass"].to_numpy(),
        256**_PREFIX_BYTES,
    )
    tail_masses = tail_masses - np.bincount(
        lexicon_table["initials"].to_numpy()[head_indices],
        smoothed_counts[head_indices],
        len(tail_masses),
    )
    quantiles = (np.cumsum(tail_masses) - tail_masses / 2) / (tail_masses.sum() + 1)
    tail_symbols = (config.words + quantiles * config.spellings).astype(np.int32)

    masses = np.zeros(config.symbols)
    masses[END_TOKEN_ID] = masses[config.words :] = SMOOTHING
    masses[: len(head_indices)] = smoothed_counts[head_indices]
    masses += np.bincount(tail_symbols, tail_masses, config.symbols)
    log_counts = np.append(np.log10(smoothed_counts), 0)
    return Lexicon(
        config,
        words,
        symbols,
        log_counts,
        tail_symbols,
        masses,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


class _TokenizedChunk:
    """A tokenized chunk of texts. ``ids`` index into the distinct ``words``, whose last entry is the end token."""

    def __init__(self, texts: pa.Array):
        tokenized = split_words(texts, WHITESPACE)
        self.words = np.append(
            compute_fingerprints(tokenized.vocabulary).view(np.int64), _END_WORD
        )
        self.initials = np.append(
            pack_prefix_bytes(tokenized.vocabulary, _PREFIX_BYTES), 0
        ).astype(np.int32)
        self.ids = np.insert(tokenized.ids, tokenized.offsets[1:], len(self.words) - 1)
        self.offsets = tokenized.offsets + np.arange(len(tokenized.offsets))

    def look_up(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lexicon index, output symbol and network input id of each distinct word."""
        lexicon_indices = lookup_sorted(self.words, lexicon.words)
        config = lexicon.shape
        head_symbols = lexicon.symbols[lexicon_indices]
        head_symbols[-1] = END_TOKEN_ID
        symbols = np.where(
            head_symbols == _NO_SYMBOL,
            lexicon.tail_symbols[self.initials],
            head_symbols,
        )
        hashed_ids = (
            config.words
            + (symbols - config.words) * config.hashed
            + self.words % config.hashed
        )
        return (
            lexicon_indices,
            symbols,
            np.where(head_symbols == _NO_SYMBOL, hashed_ids, head_symbols),
        )


def _tokenize(texts: pa.Array) -> Iterator[_TokenizedChunk]:
    return (_TokenizedChunk(texts[rows]) for rows in iter_chunk_slices(texts))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = pa.concat_tables(
            pa.table(
                {
                    "word": tokens.words,
                    "initials": tokens.initials,
                    "count": np.bincount(tokens.ids),
                }
            )
            for tokens in _tokenize(batch["text"])
        )
        batch_counts = chunk_counts.group_by(
            ["word", "initials"], use_threads=False
        ).aggregate([("count", "sum")])
        yield from batch_counts.rename_columns({"count_sum": "count"}).to_batches()


def _average_weight_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each weight block across shards, using running sums so memory does not grow with the shard count."""
    totals, shard_counts = Counter(), Counter()
    for batch in batches:
        for block, weights in zip(
            batch["block"].to_pylist(), batch["weights"].to_pylist()
        ):
            totals[block] += np.frombuffer(weights, _WEIGHT_DTYPE).astype(np.int64)
            shard_counts[block] += 1
    for block, total in totals.items():
        yield pa.record_batch(
            {
                "block": [block],
                "mean": [(total / shard_counts[block]).astype(np.float32)],
            }
        )


def _encode_texts(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    """Return each text's token ids, network-independent score terms and out-of-lexicon words."""
    tokens = _TokenizedChunk(texts)
    (lexicon_indices, symbols, ids), offsets = tokens.look_up(lexicon), tokens.offsets
    rare_positions = np.flatnonzero((lexicon_indices == len(lexicon.words))[tokens.ids])
    text_indices = np.searchsorted(offsets, rare_positions, "right") - 1
    return build_struct_array(
        ids=unflatten(
            ids.astype(_TOKEN_ID_DTYPE)[tokens.ids].tobytes(),
            offsets * _TOKEN_ID_DTYPE.itemsize,
        ).cast(pa.binary()),
        n_tokens=np.diff(offsets),
        log_counts=sums(lexicon.log_counts[lexicon_indices][tokens.ids], offsets),
        log_masses=sums(
            np.log10(np.maximum(lexicon.masses, SMOOTHING))[symbols][tokens.ids],
            offsets,
        ),
        rare=build_list_array(
            text_indices, tokens.words[tokens.ids[rare_positions]], len(texts)
        ),
    )


def _log_likelihoods(network: GruNetwork, ids: pa.Array) -> pa.Array:
    return pa.array(network.log_likelihoods(_to_token_stream(ids)) / log(10))


def _to_token_stream(ids: pa.Array) -> np.ndarray:
    return np.frombuffer(flatten(ids)[0], _TOKEN_ID_DTYPE)
