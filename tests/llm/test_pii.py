"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, struct, transform

from marginbook.llm.jobs import personal_data
from marginbook.llm.kernels.logit_pairing import sigmoid
from marginbook.llm.pii.boosting import fit_calibration, fit_trees, margin
from marginbook.llm.pii.detector import PiiDetector, detect_pii, fit_detector, redact
from marginbook.llm.pii.examples import generate_synthetic_examples
from marginbook.llm.pii.features import extract_candidate_features
from marginbook.llm.pii.patterns import CANDIDATE_PATTERNS, PII_KINDS, find_matches
from marginbook.sources.constants import create_constant_table
from tests.llm.helpers import (
    assert_no_python_udfs,
    get_physical_plan,
    prose,
    sha256,
    with_conflicting_columns,
)


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_validated_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def detector(documents):
    return fit_detector(
        generate_synthetic_examples(
            documents([(seed, prose(seed, 12)) for seed in range(300)])
        )
    )


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 8, (400, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = fit_trees(features, labels, 20, 2, 0.5)
    margins = sum(tree.predict(features) for tree in trees)
    assert ((margins > 0) == labels).all()
    features_df = create_constant_table(
        spark, [[row] for row in features.tolist()], "features array<int>"
    )
    assert [
        value
        for [value] in features_df.select(margin(trees, col("features"))).collect()
    ] == pytest.approx(margins)


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(log_odds)
    assert fit_calibration(4 * log_odds - 2, labels) == pytest.approx(
        (0.25, 0.5), abs=0.05
    )


def test_redaction_depends_on_format_and_context(documents, detector):
    cases = {
        "😀 mail jo.doe@example.org, or +1 (555) 010-9999.": "😀 mail [EMAIL], or [PHONE].",
        "please call (555) 010-9999 today": "please call [PHONE] today",
        "my mobile 5550109999 is new": "my mobile [PHONE] is new",
        "your order 5550109999 is late": None,
        "write to jo [at] example [dot] org soon": "write to [EMAIL] soon",
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" here': 'set token = "[SECRET]" here',
        "see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 here": None,
        "the SSN 078-05-1120 was reused": "the SSN [SSN] was reused",
        "on 2024-03-15 at 12:30:05, version 3.11.4 came": None,
        "﻿paid by 4111 1111 1111 1111﻿ from 10.0.0.1": "﻿paid by [CARD]﻿ from [IP]",
        "call (555) 010-9999 10.0.0.1 now": "call [PHONE] [IP] now",
        "root@10.0.0.1 overlaps": "[EMAIL] overlaps",
    }
    input_df = with_conflicting_columns(documents(list(enumerate(cases))), "spans")
    redacted_df = redact(input_df, detector)
    assert redacted_df.columns == input_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        after or before for before, after in cases.items()
    ]


def test_certain_spans_match_reference_patterns_on_edge_cases(documents, detector):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()é\n",
        "a",
        "b.c",
        "1",
        "25",
        "0255",
        "256",
        "4111",
        "1111",
        ".7",
        "+49",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111111111111111 1",
        "1 " * 50_000,
    ]
    texts += ["a@b.c " * 5000, "a@" + "b." * 20_000]
    rows = [*enumerate(texts), (None, "a@b.c"), (0, texts[0])]
    result = detect_pii(
        with_conflicting_columns(
            documents([*rows, (-1, "a" * 10**6 + " @1")]), "spans"
        ),
        detector,
    ).collect()
    assert len(result) == len(rows) + 1
    for row in result:
        certain_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ]
        assert sorted(certain_spans) == (
            [] if row.doc_id == -1 else sorted(find_validated_spans(row.text))
        )
        assert (row.redacted == row.text) == (not row.spans)


def test_detects_synthetic_pii_in_held_out_examples(documents, detector):
    examples_df = generate_synthetic_examples(
        documents([(seed, prose(seed, 12)) for seed in range(1000, 1100)]), 1500
    )
    rows = detect_pii(
        examples_df.withColumnRenamed("spans", "truth"), detector
    ).collect()
    assert (
        np.mean(
            [
                tuple(row.truth[0]) in [span[:3] for span in row.spans]
                for row in rows
                if row.truth
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [
                any(not span.certain for span in row.spans)
                for row in rows
                if not row.truth
            ]
        )
        < 0.03
    )


def test_predicted_spans_are_outermost_candidates_meeting_threshold(
    documents, detector
):
    examples_df = generate_synthetic_examples(
        documents([(seed, prose(seed, 12)) for seed in range(30)]), 400
    ).select("text")
    candidates = transform(
        find_matches(col("text"), CANDIDATE_PATTERNS),
        lambda m: struct(m, extract_candidate_features(m)),
    )
    for row in detect_pii(
        examples_df.withColumn("candidates", candidates), detector
    ).collect():
        ranked = [
            (start, -end, -2, kind)
            for kind, start, end in find_validated_spans(row.text)
        ]
        for match, features in row.candidates:
            log_odds = sum(
                tree.predict(np.array([features]))[0] for tree in detector.trees
            )
            if (
                probability := sigmoid(detector.slope * log_odds + detector.intercept)
            ) >= detector.thresholds[match.kind]:
                ranked.append((match.start, -match.end, -probability, match.kind))
        ranked.sort()
        outermost = [
            span
            for i, span in enumerate(ranked)
            if all(span[1] < other[1] for other in ranked[:i])
        ]
        expected = [
            (start, -end, kind) for start, end, rank, kind in outermost if rank > -2
        ]
        assert [span[:3] for span in row.spans if not span.certain] == expected


def test_detects_formats_unseen_in_training(documents, detector):
    expected_kinds = {
        "call 030-1234 5678 today": "phone",
        "Tel: 0171 555 01 99 or": "phone",
        "IBAN NL91 ABNA 0417 1643 00 please": "iban",
        "contact first_last (at) mail (dot) example (dot) org soon": "email",
        "client 2a02:6b8::1f:7a0:3 left": "ip",
        "api_key: 9fK2mQ7xLp0Zr4Tn8VbW3cYd6HsJ1uEa5G here": "secret",
    }
    rows = detect_pii(documents(list(enumerate(expected_kinds))), detector).collect()
    assert (
        sum(
            [span.kind for span in row.spans] == [expected_kinds[row.text]]
            for row in rows
        )
        >= 5
    )


def test_deduplicates_tied_spans_and_handles_empty_input(documents):
    constant_detector = PiiDetector([], 0.0, 0.0, dict.fromkeys(PII_KINDS, 0.5))
    [row] = detect_pii(documents([(1, "078-05-1120")]), constant_detector).collect()
    assert [span[:3] for span in row.spans] == [(0, 11, "phone")]
    assert redact(documents([]), constant_detector).collect() == []


def test_training_contexts_are_sampled_across_whole_text(documents):
    rows = [(seed, f"{'head ' * 30}{prose(seed, 300)}") for seed in range(50)]
    assert (
        np.mean(
            [
                "head" in row.text
                for row in generate_synthetic_examples(documents(rows), 50).collect()
            ]
        )
        < 0.3
    )


def test_untrained_detector_finds_only_certain_spans(documents):
    untrained_detector = fit_detector(
        generate_synthetic_examples(documents([])).limit(0)
    )
    [row] = detect_pii(
        documents([(1, "call 555-010-9999 or a@b.c")]), untrained_detector
    ).collect()
    assert row.redacted == "call 555-010-9999 or [EMAIL]"


def test_report_matches_reference_on_sample_corpus(spark, corpus, corpus_texts):
    report_df = personal_data(spark, corpus)
    rows = report_df.collect()
    assert_no_python_udfs(report_df)
    assert "Exchange" not in get_physical_plan(report_df) and len(rows) == len(
        corpus_texts
    )
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in find_validated_spans(corpus_texts[row.doc_id])
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == sha256(",".join(spans))
        secrets = re.finditer(
            '(?i)(?<=token = ")[0-9a-f]{40}', corpus_texts[row.doc_id]
        )
        assert set(row.spans.split(",")) >= {
            *spans,
            *(f"secret:{match.start()}:{match.end()}" for match in secrets),
        }
        assert not row.spans or re.search("[0-9@]", corpus_texts[row.doc_id])
