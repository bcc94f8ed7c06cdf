"""Corpus pipeline: toxicity filtering, deduplication, benchmark decontamination, PII redaction and sequence packing.

Each stage takes the session, the previous stage's output and the directory of the other input tables. All stages but
the last preserve their input columns, whatever they are named. Null ids and texts are processed like any other value,
and empty input yields empty output. The second stage keeps one copy of each duplicate row. Each text is loaded in
full and needs tens of times its size in memory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from tokenizers import Tokenizer

from marginbook.llm.corpus import read_table, unique_column_name
from marginbook.llm.decontamination import decontaminate
from marginbook.llm.jobs import train_toxicity
from marginbook.llm.near_duplicates import drop_near_duplicates
from marginbook.llm.pii.detector import fit_detector, redact
from marginbook.llm.pii.examples import generate_synthetic_examples
from marginbook.llm.sequences import fill_sequences
from marginbook.llm.tokens import resolve_tokenizer_path
from marginbook.llm.toxicity import drop_toxic_documents
from marginbook.sources.workspace import run_staged_steps


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic_documents(docs, train_toxicity(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates (80% shingle overlap)."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents, and remove the matching passages from those with only minor overlap."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_text_edit(docs, lambda df: decontaminate(df, benchmark))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    detector = fit_detector(generate_synthetic_examples(docs))
    return _apply_text_edit(docs, lambda df: redact(df, detector))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Best-fit pack all tokens into training sequences with padded ``input_ids`` and per-document ``segments``."""
    return fill_sequences(docs, Tokenizer.from_file(str(resolve_tokenizer_path())))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmarks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    Only the final sequences are retained, so no unredacted copy of the text is left behind.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_staged_steps(read_table(spark, sf_dir, "documents"), steps)


def _apply_text_edit(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``edit_fn`` and recompute ``n_chars`` for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return edit_fn(docs)
    original_col = unique_column_name(docs, "_original")
    edited_df = edit_fn(docs.withColumn(original_col, col("text")))
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("text") != col(original_col), text_length).otherwise(
        col("n_chars")
    )
    return edited_df.withColumn("n_chars", n_chars).drop(original_col)
