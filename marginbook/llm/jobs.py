"""Jobs that run the LLM operators on the tables in a data directory and report one row per document or example.

The input tables are ``documents (doc_id, text)``, ``labels (doc_id, quality, toxic)``, ``benchmark (item_id, text)``,
``conversations (conv_id, turn, role, text)`` and ``embeddings (vec_id, embedding, label)``. See each operator's
docstring for how it handles edge cases and invalid rows.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    transform,
    try_sum,
)
from tokenizers import Tokenizer

from marginbook.llm.balancing import DEFAULT_WINDOW_TOKENS, fill_windows, plan_windows
from marginbook.llm.chat import CHUNK_CHARS, render_speaker_perspectives
from marginbook.llm.corpus import in_fold, read_table, settled, text_bytes
from marginbook.llm.decontamination import MatchingConfig, find_contamination
from marginbook.llm.kernels.gru import NetworkConfig
from marginbook.llm.kernels.minhash import MinHashConfig
from marginbook.llm.language_model import train_and_score
from marginbook.llm.manifest import Manifest, MerkleTreeConfig, write_manifest
from marginbook.llm.near_duplicates import group_near_duplicates
from marginbook.llm.packing import pack_documents
from marginbook.llm.pii.detector import BoostingConfig, detect_pii, fit_detector
from marginbook.llm.pii.examples import generate_synthetic_examples
from marginbook.llm.pii.patterns import HIGH_CONFIDENCE_PATTERNS, PII_KINDS
from marginbook.llm.quality import apply_quality_rules, learn_quality_rules
from marginbook.llm.repeats import remove_repeats
from marginbook.llm.sequences import fill_sequences
from marginbook.llm.tokens import (
    count_tokens,
    load_token_counter,
    resolve_tokenizer_path,
)
from marginbook.llm.toxicity import ToxicityModel, fit_toxicity_model, toxicity_score
from marginbook.llm.vector_codes import (
    QuantizationConfig,
    encode_vectors,
    fit_codebooks,
    read_codebooks,
    write_codebooks,
)
from marginbook.operators.joins import lookup_join
from marginbook.sources.workspace import output_folder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Folds held out from training for model evaluation.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), load_token_counter(tokenizer)
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_token: str = "<|endoftext|>",
) -> DataFrame:
    """Encode documents with a ``.json`` tokenizer into packed, padded token ids with document boundaries."""
    documents = read_table(spark, data_dir, "documents")
    return fill_sequences(
        documents,
        Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer))),
        end_token,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    score = toxicity_score(train_toxicity(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
            score.alias("score"),
        )
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 200
) -> DataFrame:
    """Remove duplicate substrings of at least ``length`` bytes and report removal counts and a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), load_token_counter(tokenizer)
    )
    over_limit = col("n_tokens") > limit
    return counts_df.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def personal_data(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return counts and a hash of each document's high-confidence PII spans, plus all spans as ``kind:start:end``."""
    documents = read_table(spark, data_dir, "documents")
    pii_df = detect_pii(
        documents, fit_detector(generate_synthetic_examples(documents), boosting)
    )
    confident_spans = F.filter("spans", lambda span: span["certain"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*[filter_by_kind(spans, kind) for kind in PII_KINDS])
        return concat_ws(
            ",",
            transform(
                by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return pii_df.select(
        "doc_id",
        *[
            size(filter_by_kind(confident_spans, pattern.kind))
            .cast("bigint")
            .alias(f"n_{pattern.kind}")
            for pattern in HIGH_CONFIDENCE_PATTERNS
        ],
        sha2(format_spans(confident_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Render each conversation as a training example for every speaker, with the spans included in the loss."""
    return render_speaker_perspectives(
        read_table(spark, data_dir, "conversations"), chunk_chars
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Report each document's word overlap with the benchmark, the items it matches and a contamination flag."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, matching).select(
        *["doc_id", "n_words", "n_hit"],
        size("items").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    minhash: MinHashConfig = MinHashConfig(percent=85),
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), minhash)


def language_model_scores(
    spark: SparkSession, data_dir: str, shape: NetworkConfig = NetworkConfig()
) -> DataFrame:
    """Return document log probabilities under a language model and a unigram baseline, both fit on an 80% split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model, scores = train_and_score(documents, ~held_out, shape)
    return scores.select(
        *["doc_id", held_out.alias("held_out"), "n_tokens", "n_known"],
        lit(model.lexicon.tokens).cast("bigint").alias("train_tokens"),
        *["base_score", "score", "perplexity"],
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Return each document's quality statistics, whether it is kept, and the learned rule that rejects it, if any."""
    documents = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(
        documents, _read_training_labels(spark, data_dir), max_examples
    )
    return apply_quality_rules(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def dataset_manifest(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: MerkleTreeConfig = MerkleTreeConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write a Merkle manifest of the documents, sharded by language, and return each document's inclusion proof."""
    documents = read_table(spark, data_dir, "documents")
    manifest = write_manifest(
        documents, output_folder(spark, output_dir, "manifest"), fields, shape=shape
    )
    return manifest.proofs().withColumnsRenamed({"key": "doc_id", "shard": "lang"})


def dataset_changes(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str
) -> DataFrame:
    """Return the documents added, removed or modified since the manifest with this root hash was written.

    Only ``root`` has to be trusted: a manifest whose leaves do not hash to it raises ``ValueError``.
    """
    manifest = Manifest(spark, manifest_dir)
    if manifest.root != root or not manifest.is_intact():
        raise ValueError(f"the leaves in {manifest_dir} do not give the root {root}")
    return manifest.changes(read_table(spark, data_dir, "documents")).withColumnRenamed(
        "key", "doc_id"
    )


def balanced_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = 1,
    window: int = DEFAULT_WINDOW_TOKENS,
    longest_piece: int = DEFAULT_WINDOW_TOKENS,
    max_padding: float | None = 0.05,
) -> DataFrame:
    """Return the position of each document chunk in length-balanced windows, with a checksum of its token ids.

    A document that fits in a window is split only if the padding ratio would otherwise exceed ``max_padding``.
    """
    documents = read_table(spark, data_dir, "documents")
    encoder = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer)))
    return plan_windows(
        documents, encoder, end_id, window, longest_piece, max_padding
    ).select(
        *[
            "doc_id",
            col("doc_offset").alias("start"),
            col("n_tokens").alias("length"),
            "ids_crc32",
            "doc_tokens",
        ],
        *[
            "sequence_id",
            col("sequence_offset").alias("offset"),
            "sequence_tokens",
            "capacity",
        ],
    )


def training_windows(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = 1,
    window: int = DEFAULT_WINDOW_TOKENS,
    max_padding: float | None = 0.01,
) -> DataFrame:
    """Pack token ids into balanced windows, splitting documents if the padding ratio would exceed ``max_padding``."""
    documents = read_table(spark, data_dir, "documents")
    encoder = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer)))
    return fill_windows(documents, encoder, end_id, window, max_padding=max_padding)


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    quantizing: QuantizationConfig = QuantizationConfig(),
) -> DataFrame:
    """Return each embedding's hex code and quantization error, its label's total error, and a hash of the codebooks."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings, quantizing)
    encoded_df = settled(
        encode_vectors(embeddings, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors_df = encoded_df.groupBy("label").agg(
        try_sum("error").alias("label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return lookup_join(encoded_df, label_errors_df, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def compressed_vectors(
    spark: SparkSession,
    data_dir: str,
    codebooks_dir: str,
    quantizing: QuantizationConfig = QuantizationConfig(),
) -> DataFrame:
    """Replace each embedding vector with a code of a few bytes and its quantization error.

    The first run with valid vectors fits the codebooks and writes them to ``codebooks_dir``. Later runs reuse them,
    so codes are consistent across batches.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = read_codebooks(spark, codebooks_dir)
    if codebooks is None:
        codebooks = fit_codebooks(embeddings, quantizing)
        if codebooks.entries.size:
            write_codebooks(spark, codebooks, codebooks_dir)
    return encode_vectors(embeddings, codebooks).drop("embedding")


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents in ``data_dir``, excluding labels in the test fold."""
    return fit_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~in_fold(CLASSIFIER_TEST_FOLD))


def _text_byte_length() -> Column:
    return F.length(text_bytes()).cast("bigint")
