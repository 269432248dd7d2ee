"""Detect and redact PII using weak supervision. Text is processed with built-in Spark functions only.

Detectors generate candidate spans and labeling functions vote on them. Spark counts each combination
of detector, votes and shape features, so the aggregate's size is bounded regardless of corpus size.
From these counts, expectation-maximisation estimates each labeler's reliability (Dawid and Skene, 1979),
and a logistic regression span classifier is trained on the resulting soft labels (Ratner et al.,
"Data Programming", 2016). Inference is a projection, so text is never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.binding import (
    built_once,
    let,
    large_literal,
    with_column_no_pushdown,
)
from docfacts.llm.corpus import text_or_empty
from docfacts.llm.pii_labelers import DETECTORS, LABELERS, SHAPES, Detector, shapes
from docfacts.sources.scratch import materialize

_CONTEXT_CHARS = 40

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 50
_RELIABILITY_RANGE = 0.7, 0.995


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier parameters: a bias per detector, a weight per vote and shape feature."""

    reliabilities: dict[str, float]
    biases: list[float]
    weights: list[float]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidate spans in an unlabeled corpus. Returns the prior if the corpus is empty."""
    return _fit(docs.select(F.inline(_candidate_spans())))


def _fit(candidates: DataFrame) -> SpanModel:
    patterns = sorted(candidates.groupBy("detector", "features").count().collect())
    detectors = np.array([row["detector"] for row in patterns], int)
    features = np.array([row["features"] for row in patterns], float).reshape(
        -1, len(LABELERS) + len(SHAPES)
    )
    counts = np.array([row["count"] for row in patterns], float)

    reliabilities, labels = estimate_reliabilities(features[:, : len(LABELERS)], counts)
    # The prior is a reliability-weighted vote, with a negative bias so that a positive vote is required.
    prior = np.concatenate(
        [np.full(len(DETECTORS), -0.5), _logit(reliabilities), np.zeros(len(SHAPES))]
    )
    coefficients = _fit_logistic(
        np.hstack([np.eye(len(DETECTORS))[detectors], features]), labels, counts, prior
    )
    biases, weights = np.split(coefficients, [len(DETECTORS)])
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())), biases.tolist(), weights.tolist()
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each row of votes, using EM.

    Rows with no positive vote get probability zero.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(1000):
        labels = _sigmoid(votes @ _logit(reliabilities))
        n_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        estimate = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, previous = estimate.clip(*_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities, labels * (votes > 0).any(axis=1)


def find_spans(
    docs: DataFrame, model: SpanModel, output_col: str = "spans"
) -> DataFrame:
    """Add or replace ``output_col`` with the PII spans found in the full ``text``, sorted by start offset.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, ``byte_start`` and
    ``byte_end``, its ``detector`` index, ``is_base`` and the classifier's ``probability``.
    Base spans are always kept, even if they overlap. Other spans need a positive vote and a probability
    above 0.5, and are dropped if nested in another span. Null or empty text has no spans. Rows are
    processed independently, including duplicates, and other columns are unchanged.
    """
    return _classify_candidate_spans(
        with_column_no_pushdown(docs, output_col, _candidate_spans()), model, output_col
    )


def learn_spans(
    docs: DataFrame, output_col: str = "spans", keep_text: bool = True
) -> DataFrame:
    """Fit a model on ``docs`` and apply it as ``find_spans`` does, scanning the text only once.

    The rows and their candidate spans are materialized as Parquet and reused for fitting and scoring.
    If ``keep_text`` is false, ``text`` is dropped from both that table and the result.
    """
    candidates = with_column_no_pushdown(docs, output_col, _candidate_spans())
    candidates = materialize(
        candidates if keep_text else candidates.drop("text"), "proposals"
    )
    return _classify_candidate_spans(
        candidates, _fit(candidates.select(F.inline(output_col))), output_col
    )


def _classify_candidate_spans(
    candidates: DataFrame, model: SpanModel, spans_col: str
) -> DataFrame:
    """Score the candidates in ``spans_col`` and replace them with the accepted spans."""
    kinds = large_literal([detector.kind for detector in DETECTORS], "array<string>")
    biases = large_literal(model.biases, "array<double>")
    weights = large_literal(model.weights, "array<double>")

    def score_span(span: Column) -> Column:
        terms = F.zip_with(
            span["features"], weights, lambda value, weight: value * weight
        )
        logit = F.aggregate(
            terms, biases[span["detector"]], lambda acc, term: acc + term
        )
        has_positive_vote = F.array_contains(
            F.slice(span["features"], 1, len(LABELERS)), 1
        )
        fields = {
            # The first three fields form the sort key: for equal starts, the longest span sorts first.
            "start": span["start"],
            "shortness": -span["end"],
            **{
                name: span[name]
                for name in ("detector", "end", "byte_start", "byte_end", "is_base")
            },
            "kind": kinds[span["detector"]],
            "probability": F.when(has_positive_vote, 1 / (1 + F.exp(-logit))).otherwise(
                0.0
            ),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def drop_nested_spans(max_ends: Column) -> Column:
        return F.filter(
            spans_col,
            lambda span, i: span["is_base"] | (span["end"] > _lag_or_zero(max_ends, i)),
        )

    accepted = F.filter(
        F.transform(spans_col, score_span),
        lambda span: span["is_base"] | (span["probability"] > 0.5),
    )
    scored = with_column_no_pushdown(candidates, spans_col, F.sort_array(accepted))
    spans = let(_prefix_scan(F.col(spans_col)["end"], F.greatest), drop_nested_spans)
    return with_column_no_pushdown(
        scored, spans_col, F.transform(spans, lambda span: span.dropFields("shortness"))
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span, or group of overlapping spans, with a placeholder for its kind, e.g. ``[EMAIL]``."""

    def replace_spans(data: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = _lag_or_zero(max_ends, i)
            gap = F.substring(data, prev_end + 1, span["byte_start"] - prev_end).cast(
                "string"
            )
            return F.when(
                span["byte_start"] >= prev_end,
                F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        suffix = F.substring(data, F.array_max(max_ends) + 1, F.length(data)).cast(
            "string"
        )
        return F.concat_ws("", F.transform(spans, redact_segment), suffix)

    ends = _prefix_scan(spans["byte_end"], F.greatest)
    redacted = let(
        F.make_valid_utf8(text).cast("binary"),
        lambda data: let(ends, lambda e: replace_spans(data, e)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_documents(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Redact the PII in ``text``, preserving all rows and columns. Null text stays null.

    If no ``model`` is given, one is fitted on ``docs`` using ``learn_spans``.
    """
    temp_col = "spans".ljust(max(map(len, docs.columns)) + 1, "_")
    with_spans = (
        find_spans(docs, model, temp_col) if model else learn_spans(docs, temp_col)
    )
    return with_spans.withColumn(
        "text", redact_text(F.col("text"), F.col(temp_col))
    ).drop(temp_col)


@built_once
def _candidate_spans() -> Column:
    """Return the candidate spans from all detectors for the ``text`` column."""

    def detect(text: Column, has_digit: Column) -> Column:
        spans_by_detector = [
            F.when(
                has_digit | (not detector.needs_digit),
                _detector_candidate_spans(detector, detector_index, text),
            )
            for detector_index, detector in enumerate(DETECTORS)
        ]
        return F.flatten(
            F.filter(F.array(*spans_by_detector), lambda spans: spans.isNotNull())
        )

    return let(
        text_or_empty(),
        lambda text: let(
            text.rlike("[0-9]"), lambda has_digit: detect(text, has_digit)
        ),
    )


def _detector_candidate_spans(
    detector: Detector, detector_index: int, text: Column
) -> Column:
    """Return one detector's spans, or null if nothing matches. Offsets are cumulative match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(i: Column) -> Column:
            match = matches[i]
            before = F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS)
            after = F.substring(gaps[i + 1], 1, _CONTEXT_CHARS)
            features = let(
                before,
                lambda left: F.array(
                    *detector.votes(match, left), *shapes(match, left, after)
                ),
            )
            return F.struct(
                F.lit(detector_index).alias("detector"),
                F.lit(detector.is_base).alias("is_base"),
                (ends[0][i] - F.length(match)).alias("start"),
                ends[0][i].alias("end"),
                (ends[1][i] - F.octet_length(match)).alias("byte_start"),
                ends[1][i].alias("byte_end"),
                features.alias("features"),
            )

        indices = F.sequence(F.lit(0), F.size(matches) - 1)
        if detector.is_base and detector.check:
            indices = F.filter(indices, lambda i: detector.check(matches[i]))
        return F.transform(indices, build_span)

    def to_spans(matches: Column, gaps: Column) -> Column:
        def get_ends(length_fn: Callable[[Column], Column]) -> Column:
            return _prefix_scan(
                F.transform(
                    matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                ),
                add,
            )

        return let(
            F.array(get_ends(F.length), get_ends(F.octet_length)),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def to_spans_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(F.split(text, detector.pattern), lambda gaps: to_spans(matches, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), to_spans_or_null)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda value, i: combine(value, _lag_or_zero(acc, i, stride))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )


def _lag_or_zero(values: Column, i: Column, offset: Column | int = 1) -> Column:
    return F.coalesce(F.get(values, i - offset), F.lit(0))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise the weighted log loss by damped Newton steps, with a unit Gaussian prior centred on ``prior``."""
    weights = prior
    for _ in range(200):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
