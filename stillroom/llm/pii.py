"""PII and secret detection by scoring candidate spans with gradient-boosted trees.

Strict patterns match spans that are always redacted. High-recall patterns generate many more candidates, which may
overlap. The trees score each candidate from its format and context, Platt scaling converts the score to a
probability, and a per-kind threshold is applied. Overlaps are resolved in favour of the most probable candidate.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from stillroom.llm import text
from stillroom.llm.boosting import BoostedTrees, fit_trees
from stillroom.llm.pii_candidates import (
    CANDIDATE_PATTERNS,
    KINDS,
    STRICT_PATTERNS,
    Pattern,
    Span,
    extract_span_features,
)
from stillroom.llm.pii_examples import generate_synthetic_examples
from stillroom.llm.training import (
    TEXT_BYTES,
    TEXT_KEY,
    minimize,
    sigmoid,
    collect_training_sample,
)
from stillroom.schemas import BOOLEAN, DOUBLE, LONG, TEXT, columns

SPANS = columns(
    spans=ArrayType(
        columns(kind=TEXT, start=LONG, end=LONG, strict=BOOLEAN, probability=DOUBLE)
    )
)

_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, a calibration slope and intercept, and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.log_odds(features)))

    def find(self, texts: list[str]) -> list[list[tuple]]:
        """Return the PII spans of each text as tuples matching ``SPANS``."""
        spans_by_row = [[] for _ in texts]
        for row, span, pattern_index in _find_matches(texts, STRICT_PATTERNS):
            if STRICT_PATTERNS[pattern_index].is_valid(
                texts[row][span.start : span.end]
            ):
                spans_by_row[row].append((*span, True, 1.0))
        coverage_masks = {}
        for probability, row, span in sorted(
            self._accepted(texts), key=lambda candidate: -candidate[0]
        ):
            if row not in coverage_masks:
                coverage_masks[row] = _coverage_mask(len(texts[row]), spans_by_row[row])
            if not coverage_masks[row][span.start : span.end].any():
                coverage_masks[row][span.start : span.end] = True
                spans_by_row[row].append((*span, False, probability))
        return [
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
            for spans in spans_by_row
        ]

    def _accepted(self, texts: list[str]) -> Iterator[tuple[float, int, Span]]:
        candidates = list(_find_matches(texts, CANDIDATE_PATTERNS))
        for batch_start in range(0, len(candidates), _SCORING_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _SCORING_BATCH_SIZE]
            for (row, span, _), probability in zip(
                batch, self.probabilities(_build_feature_matrix(texts, batch)).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    yield probability, row, span


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column (kind, start, end, strict, probability), sorted in ``KINDS`` order and then by start.

    Offsets are in code points, and ends are exclusive. Strict spans of different kinds may overlap; predicted spans
    never overlap another span. Only ``text`` is read, without truncation, and null or empty text has no spans. All
    rows are preserved, including duplicates. An existing ``spans`` column is replaced and other columns pass
    through. No shuffle is required.
    """
    return text.map_text_batches(
        docs, lambda texts: [model.find(texts.strings())], SPANS
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Like ``detect_pii``, but also add ``redacted``: the text with spans replaced by placeholders like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes an empty string.
    """

    def find_and_redact(texts: text.Texts) -> tuple[list, list]:
        spans_by_row = model.find(strings := texts.strings())
        return spans_by_row, list(map(_redact_text, strings, spans_by_row))

    return text.map_text_batches(docs, find_and_redact, columns(SPANS, redacted=TEXT))


def fit_span_model(
    annotated_docs: DataFrame,
    precision: float = 0.97,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
) -> SpanModel:
    """Train on a sample of rows with ``text`` and ground-truth ``spans`` (kind, start, end).

    The sample is limited by ``max_documents`` and ``max_bytes``.
    """
    label_expr = (
        "transform(spans, span -> struct(span.kind, span.start, span.end)) AS label"
    )
    candidates = annotated_docs.where("spans IS NOT NULL").selectExpr(
        TEXT_KEY, TEXT_BYTES, label_expr, "xxhash64(text) AS rank"
    )
    texts, labels = collect_training_sample(
        annotated_docs, candidates.distinct(), max_documents, max_bytes
    )
    return fit_to_examples(zip(text.Texts.of(texts).strings(), labels), precision)


@functools.cache
def default_span_model() -> SpanModel:
    """Return a model trained on synthetic sentences.

    Its probabilities are calibrated only for that data; train on annotated real text for better estimates.
    """
    return fit_to_examples(generate_synthetic_examples(6000))


def fit_to_examples(
    examples: Iterable[tuple[str, Sequence[tuple]]], precision: float = 0.97
) -> SpanModel:
    """Fit the trees, holding out every fourth text to calibrate scores and select thresholds for ``precision``."""
    examples = list(examples)
    texts = [content for content, _ in examples]
    candidates = list(_find_matches(texts, CANDIDATE_PATTERNS))
    holdout_mask = np.array([row % 4 == 3 for row, _, _ in candidates], bool)
    if holdout_mask.all() or not holdout_mask.any():
        raise ValueError("Too few texts with candidate spans to learn from")
    features = _build_feature_matrix(texts, candidates)
    labels = np.array([span in examples[row][1] for row, span, _ in candidates], float)
    trees = fit_trees(features[~holdout_mask], labels[~holdout_mask])
    scores, labels = trees.log_odds(features[holdout_mask]), labels[holdout_mask]
    calibration = _fit_platt_scaling(scores, labels)
    probabilities = sigmoid(np.polyval(calibration, scores))
    kinds = np.array([span.kind for _, span, _ in candidates])[holdout_mask]
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic slope and intercept, using label smoothing to keep them finite (Platt, 1999)."""
    targets = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.polyval(coefficients, scores)
        errors = sigmoid(log_odds) - targets
        return (np.logaddexp(0, log_odds) - targets * log_odds).mean(), np.mean(
            [errors * scores, errors], axis=1
        )

    return minimize(loss, np.array([1.0, 0.0]), 50)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target precision, or 1.0 if none does."""
    cutoffs = (percent / 100 for percent in range(50, 101))
    return next(
        (
            cutoff
            for cutoff in cutoffs
            if labels[probabilities >= cutoff].sum()
            >= precision * (probabilities >= cutoff).sum()
        ),
        1.0,
    )


def _find_matches(
    texts: list[str], patterns: Sequence[Pattern]
) -> Iterator[tuple[int, Span, int]]:
    """Yield (text index, span, pattern index) for every match."""
    text_array = pa.array(texts, pa.large_string())
    rows_by_prefilter = {
        prefilter: np.flatnonzero(pc.match_substring_regex(text_array, prefilter))
        for prefilter in {pattern.gate for pattern in patterns}
    }
    for pattern_index, pattern in enumerate(patterns):
        for row in rows_by_prefilter[pattern.gate].tolist():
            yield from (
                (row, span, pattern_index) for span in pattern.spans(texts[row])
            )


def _build_feature_matrix(
    texts: list[str], candidates: list[tuple[int, Span, int]]
) -> np.ndarray:
    return np.array(
        [
            extract_span_features(texts[row], span, pattern_index)
            for row, span, pattern_index in candidates
        ],
        float,
    )


def _coverage_mask(length: int, spans: list[tuple]) -> np.ndarray:
    covered = np.zeros(length, bool)
    for _, start, end, *_ in spans:
        covered[start:end] = True
    return covered


def _redact_text(content: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += [content[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, content[position:]])
