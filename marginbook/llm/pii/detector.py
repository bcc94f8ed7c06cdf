"""PII detector: high-recall patterns find overlapping candidates, trees score them, and thresholds select what to redact."""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    encode,
    exists,
    exp,
    explode,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from marginbook.llm.arrays import (
    slice_around_spans,
    bind_once,
    prefix_scan,
    merge_overlapping_spans,
)
from marginbook.llm.corpus import unique_column_name, sanitized_text
from marginbook.llm.kernels.logit_pairing import sigmoid
from marginbook.llm.pii.boosting import Tree, fit_calibration, fit_trees, margin
from marginbook.llm.pii.features import extract_candidate_features
from marginbook.llm.pii.patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    CANDIDATE_PATTERNS,
    PII_KINDS,
    find_matches,
)

_THRESHOLDS = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters for the detector.

    Attributes:
        max_candidates: The maximum number of labeled candidates to use. A third is held out for calibration.
        trees: The number of trees.
        depth: The depth of each tree.
        learning_rate: The shrinkage factor applied to each tree.
        miss_cost: The cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
    """

    max_candidates: int = 30_000
    trees: int = 60
    depth: int = 5
    learning_rate: float = 0.4
    miss_cost: float = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A trained model: the trees, their calibration coefficients, and a redaction probability threshold per PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_detector(
    annotated: DataFrame, config: BoostingConfig = BoostingConfig()
) -> PiiDetector:
    """Train a detector on ``(text, spans)`` rows. Each span has a ``kind`` and code point offsets ``start`` and ``end``.

    A candidate is labeled positive if it exactly matches an annotated span. A kind with no calibration examples gets
    the threshold implied by ``miss_cost``. If there are no training candidates, the detector rejects all candidates.
    """

    def build_example(match: Column) -> Column:
        def is_exact_match(span: Column) -> Column:
            return (
                (span["start"] == match["start"])
                & (span["end"] == match["end"])
                & (span["kind"] == match["kind"])
            )

        return struct(
            xxhash64(match).alias("lot"),
            match["kind"].alias("kind"),
            coalesce(exists("spans", is_exact_match), lit(False)).alias("label"),
            extract_candidate_features(match).alias("features"),
        )

    candidates = annotated.select(
        "spans",
        explode(find_matches(sanitized_text(), CANDIDATE_PATTERNS)).alias("match"),
    )
    examples = candidates.select(build_example(col("match")).alias("example")).select(
        "example.*"
    )
    rows = examples.orderBy("lot").limit(config.max_candidates).collect()
    if not rows:
        return PiiDetector([], 0.0, 0.0, dict.fromkeys(PII_KINDS, 1.0))
    hashes, kinds, labels, features = map(np.array, zip(*rows))

    is_holdout = hashes % 3 == 0
    trees = fit_trees(
        features[~is_holdout],
        labels[~is_holdout],
        config.trees,
        config.depth,
        config.learning_rate,
    )
    kinds, labels, margins = (
        kinds[is_holdout],
        labels[is_holdout],
        sum(tree.predict(features[is_holdout]) for tree in trees),
    )
    slope, intercept = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], config.miss_cost
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``spans``, the PII found in the full ``text`` ordered by position, and ``redacted``, the text with it masked.

    Each span has ``start`` and exclusive ``end`` offsets in code points, ``kind``, ``certain`` and ``probability``.
    High-confidence pattern matches are marked ``certain`` and always kept. A candidate is accepted if it meets its
    kind's threshold and is not contained in a certain span or another accepted one; for identical offsets, the higher
    probability wins. In ``redacted``, overlapping or adjacent spans become a single placeholder, such as ``[EMAIL]``.

    Existing columns with these names are overwritten, and all others are preserved. Null text has no spans and stays
    null. Rows are processed independently, and empty input gives an empty result. Very long texts take near-linear
    time and a few times their size in memory.
    """
    with_spans = _with_pii_spans(documents, "spans", detector)
    return with_spans.withColumn("redacted", bind_once(_redact_spans, col("spans")))


def redact(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return the same rows and columns with ``text`` redacted as in :func:`detect_pii`."""
    spans_col = unique_column_name(documents, "_spans")
    return (
        _with_pii_spans(documents, spans_col, detector)
        .withColumn("text", bind_once(_redact_spans, col(spans_col)))
        .drop(spans_col)
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest error cost, breaking ties toward the optimum under perfect calibration."""
    accepted = probabilities >= _THRESHOLDS[:, None]
    costs = (accepted & ~labels).sum(axis=1) + miss_cost * (~accepted & labels).sum(
        axis=1
    )
    return float(
        _THRESHOLDS[np.lexsort((np.abs(_THRESHOLDS - 1 / (1 + miss_cost)), costs))[0]]
    )


def _with_pii_spans(
    documents: DataFrame, output_col: str, detector: PiiDetector
) -> DataFrame:
    def build_span(match: Column, certain: bool, probability: Column) -> Column:
        match_fields = [match[field].alias(field) for field in ("start", "end", "kind")]
        return struct(
            *match_fields,
            lit(certain).alias("certain"),
            probability.alias("probability"),
        )

    def score_candidate(match: Column) -> Column:
        log_odds = (
            detector.slope * margin(detector.trees, extract_candidate_features(match))
            + detector.intercept
        )
        return build_span(match, False, 1 / (1 + exp(-log_odds)))

    thresholds = create_map(
        *[lit(part) for entry in detector.thresholds.items() for part in entry]
    )
    certain_spans = transform(
        col(output_col)[0], lambda match: build_span(match, True, lit(1.0))
    )
    accepted_spans = F.filter(
        transform(col(output_col)[1], score_candidate),
        lambda s: s["probability"] >= thresholds[s["kind"]],
    )
    # Spark resolves nested lambdas one level per analyzer pass, so several small projections analyze faster than one.
    return (
        documents.withColumn(
            output_col,
            array(
                find_matches(sanitized_text(), HIGH_CONFIDENCE_PATTERNS),
                find_matches(sanitized_text(), CANDIDATE_PATTERNS),
            ),
        )
        .withColumn(output_col, concat(certain_spans, accepted_spans))
        .withColumn(output_col, _drop_nested_spans(col(output_col)))
    )


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = struct(
            span["start"], -span["end"], ~span["certain"], -span["probability"]
        )
        return struct(sort_key.alias("order"), span.alias("span"))

    def filter_nested(sorted_spans: Column, running_max_end: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["certain"]
            | (i == 0)
            | (span["end"] > get(running_max_end, i - 1)),
        )

    sorted_spans = sort_array(transform(spans, with_sort_key))["span"]
    return bind_once(
        lambda sorted_spans: bind_once(
            filter_nested, sorted_spans, prefix_scan(sorted_spans["end"], greatest)
        ),
        sorted_spans,
    )


def _redact_spans(spans: Column) -> Column:
    def build_redacted_text(merged_spans: Column) -> Column:
        def append_placeholder(segment: Column, span: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            decoded = decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")
            return concat_ws(
                "", decoded, concat(lit("["), upper(span["kind"]), lit("]"))
            )

        # UTF-32 uses four bytes per code point, so slicing at an offset needs no scan from the start of the text.
        segments = slice_around_spans(
            encode(sanitized_text(), "UTF-32"), merged_spans, unit=4
        )
        return concat_ws("", zip_with(segments, merged_spans, append_placeholder))

    return when(
        size(spans) > 0, bind_once(build_redacted_text, merge_overlapping_spans(spans))
    ).otherwise(col("text"))
