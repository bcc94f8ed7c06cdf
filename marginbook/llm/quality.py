"""Quality filtering with two fixed checks and a learned, interpretable decision list.

Statistics and rules are row-level built-in expressions, so filtering requires no shuffle and no Python UDFs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marginbook.llm.arrays import bind_once, total
from marginbook.llm.corpus import (
    sample_labelled_documents,
    sanitized_text,
    with_struct_fields,
)
from marginbook.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of quality statistics for a non-null text.

    The counts are ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated n-gram). ``base_failed`` flags a text that is too short or too repetitive, regardless of the
    rules. ``ratios`` holds the features available to rules; a ratio with a zero denominator is 0.
    """

    def build_statistics(text: Column, words: Column, lines: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(text, f"[^{char_class}]+", ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct": size(array_distinct(words)),
            "n_capitals": count_chars("A-Z"),
            "n_digits": count_chars("0-9"),
            "n_marks": count_chars("!?"),
        }
        return bind_once(
            _with_ratios,
            struct(
                *[count.cast("bigint").alias(name) for name, count in counts.items()]
            ),
        )

    def split_and_compute(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        return bind_once(
            build_statistics,
            text,
            regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            lines,
        )

    return bind_once(split_and_compute, text)


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents with a ``quality`` label of 0, from at most ``max_examples`` labelled ones.

    Documents that fail the fixed checks are excluded, as are null ids and labels. Duplicate ids count once. Returns no
    rules if there are no low-quality examples.
    """
    sample = sample_labelled_documents(documents, labels, "quality", max_examples)
    with_stats = with_struct_fields(sample, compute_text_statistics(sanitized_text()))
    feature_names = with_stats.schema["ratios"].dataType.names
    rows = sorted(
        with_stats.select("doc_id", "base_failed", "label", "ratios.*").collect()
    )
    examples = np.array(
        [row[2:] for row in rows if not row.base_failed], np.float64
    ).reshape(-1, 1 + len(feature_names))
    return learn_rules(dict(zip(feature_names, examples[:, 1:].T)), examples[:, 0] == 0)


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the fields of :func:`compute_text_statistics`, the first ``rule`` that rejects the ``text``, and ``kept``.

    A document is kept unless it fails the fixed checks or matches a rule. Existing columns with these names are
    replaced, and all others are preserved. A null text has no words and is rejected. Rows are evaluated independently,
    and empty input yields empty output. For a very long text, runtime is dominated by sorting its words, and memory use
    is tens of times its size.
    """
    with_stats = with_struct_fields(
        documents, compute_text_statistics(sanitized_text())
    )
    with_rule = with_stats.withColumn("rule", first_matching_rule(rules, col("ratios")))
    return with_rule.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _with_ratios(counts: Column) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    ratios = {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "marks_per_word": ratio("n_marks", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "distinct_share": ratio("n_distinct", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return struct(
        *[
            counts[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ],
        ((counts["n_words"] < MIN_WORDS) | too_repetitive).alias("base_failed"),
        struct(*[value.alias(name) for name, value in ratios.items()]).alias("ratios"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    Building an n-gram string is slow, so it is only done where the hash of every other word in it is duplicated.
    """

    def hash_ngram(word: Column, start: Column) -> Column:
        return xxhash64(
            word, *[get(words, start + step) for step in range(2, REPEAT_WINDOW, 2)]
        )

    def build_ngram(start: Column) -> Column:
        # N-grams truncated by the end of the text all differ in length, so they are never duplicates.
        return _keyed_entry(
            concat_ws(
                " ", *[get(words, start + step) for step in range(REPEAT_WINDOW)]
            ),
            start,
        )

    def count_covered(starts: Column) -> Column:
        # The distance to the next start is null for the last element, and ``least`` ignores nulls.
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicate_starts(transform(hashes, _keyed_entry))
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind_once(
                count_covered,
                _find_duplicate_starts(transform(candidates, build_ngram)),
            ),
        ).otherwise(0)

    return bind_once(count_from_hashes, transform(words, hash_ngram))


def _keyed_entry(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _find_duplicate_starts(entries: Column) -> Column:
    """Return the sorted start positions of entries whose key occurs more than once."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                get(sorted_entries, i - 1)["key"], get(sorted_entries, i + 1)["key"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    return bind_once(find_duplicates, sort_array(entries))
