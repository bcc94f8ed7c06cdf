import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, struct

from marginbook.llm.decision_list import Condition, first_matching_rule, learn_rules
from marginbook.llm.jobs import quality_verdicts
from marginbook.llm.quality import apply_quality_rules, learn_quality_rules
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import (
    assert_no_python_udfs,
    assign_fold,
    get_physical_plan,
    prose,
    normalize_rows,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_learned_rules_tolerate_label_noise_and_are_pruned():
    rng = np.random.default_rng(0)
    statistics = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (statistics["a"] > 0.9) | (
        (statistics["b"] <= 0.3) & (statistics["c"] > 0.5)
    )
    rules = learn_rules(statistics, true_labels ^ (rng.random(6000) < 0.03))
    predicted = np.any(
        [
            np.all([c.holds(statistics[c.statistic]) for c in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == true_labels).mean() > 0.99
    assert len(rules) <= 3 and max(map(len, rules)) <= 3


def test_first_matching_rule_returns_rule_description(spark):
    rules = [
        (Condition("x", True, 2.5),),
        (Condition("x", True, 0.5), Condition("x", False, 1.5)),
    ]
    result_df = spark.range(4).select(
        first_matching_rule(
            [*rules, (Condition("x", True, 2),)], struct(col("id").alias("x"))
        )
    )
    assert [rule for [rule] in result_df.collect()] == [
        None,
        "x > 0.5 and x <= 1.5",
        None,
        "x > 2.5",
    ]


def test_metrics_match_reference_on_edge_cases(documents):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "\n", "\r\n", "\t", "😀#", "\xa0", "<é> "]
    texts = [
        "".join(rng.choices(fragments, [9, 9, 9, 3, *[1] * 6], k=rng.randrange(150)))
        for _ in range(150)
    ]
    repeated_passage = prose(1, 15)
    texts += [
        None,
        "",
        " \n\n \n",
        "a " * 8,
        "a " * 9,
        "x " * 50_000,
        prose(0, 100_000) + "\n",
    ]
    texts += [
        f"{repeated_passage} {prose(2, n_filler)} {repeated_passage}"
        for n_filler in (69, 70)
    ] + [prose(3, 19), prose(3, 20)]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(rows), "kept", "n_words", "ratios"), []
    ).cache()
    assert normalize_rows(result_df.select(METRIC_COLUMNS).collect()) == normalize_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert result_df.where(
        (col("kept") == col("base_failed")) | (col("_fields") != "mine")
    ).isEmpty()
    assert apply_quality_rules(documents([]), []).collect() == []


def test_document_is_kept_unless_base_checks_or_rules_reject_it(documents):
    rules = [
        (
            Condition("symbols_per_word", True, 0.25),
            Condition("capital_share", False, 0.1),
        )
    ]
    rules += [(Condition("digit_share", True, 0.2),)]
    rng, texts = random.Random(0), []
    for seed in range(200):
        texts.append(
            " ".join(
                [
                    prose(seed, rng.randint(10, 30)),
                    *(char * rng.randrange(50) for char in "#A7"),
                ]
            )
        )

    def should_keep(text):
        _, n_words, word_chars, n_symbols, *_, base_failed = reference_quality_metrics(
            None, text
        )
        is_noisy = n_symbols / n_words > 0.25 and text.count("A") / word_chars <= 0.1
        return not (base_failed or is_noisy or text.count("7") / word_chars > 0.2)

    kept_flags = [
        row.kept
        for row in apply_quality_rules(
            documents(list(enumerate(texts))), rules
        ).collect()
    ]
    assert kept_flags == list(map(should_keep, texts)) and 20 < sum(kept_flags) < 180


def test_learns_no_rules_without_usable_labels(spark, documents):
    labels_df = create_constant_table(
        spark,
        [(1, None), (None, 0), (2, 1), (2, 1), (3, 0)],
        "doc_id bigint, quality int",
    )
    docs_df = with_conflicting_columns(
        documents([(1, prose(1, 30)), (2, prose(2, 30)), (3, None)])
    )
    assert (
        learn_quality_rules(docs_df, labels_df)
        == learn_quality_rules(documents([]), labels_df)
        == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus, corpus_texts):
    report_df = quality_verdicts(spark, corpus)
    rows = report_df.collect()
    assert_no_python_udfs(report_df)
    assert "Exchange" not in get_physical_plan(report_df)
    assert normalize_rows(row[:7] for row in rows) == normalize_rows(
        reference_quality_metrics(*row) for row in corpus_texts.items()
    )
    true_labels = dict(
        spark.read.parquet(f"{corpus}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    held_out = [
        row
        for row in rows
        if assign_fold(row.doc_id) == 0
        and row.doc_id in true_labels
        and not row.base_failed
    ]
    assert np.mean([row.kept == true_labels[row.doc_id] for row in held_out]) > 0.94
    assert any(not row.kept for row in held_out)
