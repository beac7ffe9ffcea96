"""Evaluate and tune zero-shot tagging against human-reviewed labels (``reviewed_label``)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from stillroom.core.relational import with_columns, aggregate_by
from stillroom.core.runtime import ship_package
from stillroom.functions import scores, sql
from stillroom.operators.vocabulary import (
    Vocabulary,
    dot_products,
    slice_batches,
    normalize_valid_embeddings,
    with_cosines,
)
from stillroom.schemas import BOOLEAN, DOUBLE, LONG, columns
from stillroom.settings import ScoringRule

_LOSS_SUMS = columns(
    scale=DOUBLE, examples=LONG, varies=BOOLEAN, loss=DOUBLE, slope=DOUBLE
)
_GRID_POINTS = 31


class ScaleFit(NamedTuple):
    """The softmax scale that minimises log loss, its loss, and the loss at the default scale."""

    example_count: int
    best_scale: float | None = None
    best_loss: float | None = None
    default_loss: float | None = None


def tagging_accuracy(
    images: DataFrame, vocabulary: Vocabulary, rule: ScoringRule = ScoringRule()
) -> DataFrame:
    """Compute precision and recall per label text over images whose reviewed label is in the vocabulary."""
    vocabulary = vocabulary.scorable()
    tagged = _prepare_examples(images, vocabulary).selectExpr(
        "reviewed_label",
        f"{scores.scored_tags('cosines', vocabulary.labels, rule)}.label AS tags",
    )
    label_outcomes = with_columns(
        tagged, label="explode(array_union(tags, array(reviewed_label)))"
    ).selectExpr(
        "label",
        "label = reviewed_label AS reviewed",
        "array_contains(tags, label) AS tagged",
    )
    all_labels = images.sparkSession.sql(
        f"SELECT explode({sql.string_array(vocabulary.labels)}), false, false"
    )
    return aggregate_by(
        label_outcomes.union(all_labels),
        ["label"],
        "count_if(reviewed) AS reviewed_count",
        "count_if(tagged) AS tagged_count",
        "count_if(reviewed AND tagged) AS correct_count",
        "try_divide(count_if(reviewed AND tagged), count_if(tagged)) AS tag_precision",
        "try_divide(count_if(reviewed AND tagged), count_if(reviewed)) AS tag_recall",
    )


def tune_thresholds(
    images: DataFrame, vocabulary: Vocabulary, rule: ScoringRule = ScoringRule()
) -> DataFrame:
    """Find the integer percentage threshold that maximises each label's F1, and report F1 at the rule's threshold.

    Examples are pre-aggregated into a histogram per label, so evaluating all 99 thresholds adds negligible cost.
    """
    vocabulary = vocabulary.scorable()
    indexed_labels = images.sparkSession.sql(
        f"SELECT posexplode({sql.string_array(vocabulary.labels)}) AS (position, label)"
    )
    histogram = _score_histogram(
        _prepare_examples(images, vocabulary), vocabulary, rule
    )
    meets_threshold = "scored = position AND reached >= pct"
    f1_curves = aggregate_by(
        with_columns(
            indexed_labels.join(histogram, "label", "left"),
            pct="explode(sequence(1, 99))",
        ),
        ["label", "position", "pct"],
        "sum(if(scored = -1, examples, 0)) AS positives",
        f"sum(if({meets_threshold}, examples, 0)) AS tagged",
        f"sum(if({meets_threshold} AND correct, examples, 0)) AS hits",
    ).selectExpr("*", "2 * hits / greatest(positives + tagged, 1) AS f1")
    return aggregate_by(
        f1_curves,
        [f"{sql.integers(vocabulary.ids)}[position] AS label_id", "label", "positives"],
        "min(struct(-f1, pct)).pct AS threshold_pct",
        "max(f1) AS best_f1",
        f"max(f1) FILTER (WHERE pct = {round(100 * rule.threshold)}) AS default_f1",
    )


def fit_softmax_scale(
    images: DataFrame,
    vocabulary: Vocabulary,
    lowest: float = 1.0,
    highest: float = 1000.0,
    precision: float = 3e-4,
) -> ScaleFit:
    """Find the softmax scale for the cosine similarities that maximises the likelihood of the reviewed labels.

    The loss is convex in the scale, so its gradient changes sign once. Each pass over the examples evaluates a
    grid of scales and narrows the range to one grid interval; three passes reach the default relative precision.
    """
    vocabulary = vocabulary.scorable()
    examples = _filter_reviewed(images, vocabulary.labels).selectExpr(
        f"array_position({sql.string_array(vocabulary.labels)}, reviewed_label) - 1 AS target",
        "embedding",
    )
    while True:
        grid = np.geomspace(lowest, highest, _GRID_POINTS).tolist()
        trials = _compute_losses(
            examples, vocabulary, sorted({*grid, ScoringRule.scale})
        )
        if not trials:
            return ScaleFit(0)
        baseline = trials[ScoringRule.scale]
        # A zero gradient at a large scale is a negative gradient that underflowed.
        lowest = max(
            (scale for scale in grid if trials[scale].slope <= 0), default=lowest
        )
        highest = min(
            (scale for scale in grid if trials[scale].slope > 0), default=highest
        )
        if highest - lowest <= precision * lowest:
            best = (
                min(trials[highest], trials[lowest], key=lambda trial: trial.loss)
                if baseline.varies
                else baseline
            )
            return ScaleFit(best.examples, best.scale, best.loss, baseline.loss)


def train_classifier(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[Vocabulary, ScoringRule]:
    """Fit a nearest-centroid classifier on normalised reviewed embeddings and calibrate its softmax scale.

    The model is returned as a vocabulary and a scoring rule, so it is a drop-in replacement for zero-shot labels.
    """
    labels = list(dict.fromkeys(vocabulary.labels))
    dim = vocabulary.width
    with_norms = _filter_reviewed(examples, labels).selectExpr(
        f"array_position({sql.string_array(labels)}, reviewed_label) - 1 AS position",
        f"{scores.l2_norm('embedding', dim)} AS norm",
        "embedding",
    )
    elements = with_norms.selectExpr(
        "position", "norm", "posexplode(if(norm > 0, embedding, NULL)) AS (axis, x)"
    )
    totals = aggregate_by(
        elements, [f"position * {dim} + axis AS element"], "sum(x / norm) AS total"
    ).toArrow()
    sums = np.bincount(totals["element"], totals["total"], len(labels) * dim).reshape(
        -1, dim
    )
    centroids = Vocabulary.of(labels, sums).where(sums.any(axis=1))
    if not centroids and not with_norms.where("norm = 0").isEmpty():
        # Examples exist but every centroid is a zero vector, so all labels are equally likely.
        centroids = Vocabulary.of(labels, sums)
    scale = fit_softmax_scale(
        examples, centroids, highest=ScoringRule.scale, precision=0.2
    ).best_scale
    return centroids, ScoringRule(scale=scale) if scale else ScoringRule()


def classify(images: DataFrame, centroids: Vocabulary, rule: ScoringRule) -> DataFrame:
    """Predict the top label and its probability for each valid image. Both are null if the model has no labels."""
    return with_columns(
        with_cosines(images, cosines=centroids),
        predicted_label=f"{sql.string_array(centroids.labels)}[{scores.argmax('cosines')}]",
        confidence=f"array_max({scores.softmax('cosines', rule.scale)})",
    ).drop("cosines")


def _filter_reviewed(images: DataFrame, labels: Sequence[str]) -> DataFrame:
    return images.where(
        f"reviewed_label IN ({', '.join(map(sql.text, [*labels, None]))})"
    )


def _prepare_examples(images: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    reviewed = _filter_reviewed(images, vocabulary.labels)
    return with_cosines(
        reviewed.selectExpr("reviewed_label", "embedding"), cosines=vocabulary
    )


def _score_histogram(
    examples: DataFrame, vocabulary: Vocabulary, rule: ScoringRule
) -> DataFrame:
    """Count examples by label position (``scored``), highest percentage threshold met (``reached``) and ``correct``.

    Each example is also counted once under its reviewed label at sentinel position -1 to give the positive count.
    """
    label = f"{sql.string_array(vocabulary.labels)}[entry.position]"
    # Multiplying by 100 may round across an integer boundary, so finish with the same comparison that tagging uses.
    rounded_pct = "int(entry.probability * 100 + 0.5)"
    bucket = f"{rounded_pct} - int(entry.probability < {rounded_pct} / 100)"
    candidates = scores.top_entries(
        "cosines", ScoringRule(rule.top_k, 0.01, rule.scale)
    )
    bucketed = examples.selectExpr(
        f"""inline(array_append(
        transform({candidates}, entry -> named_struct(
            'label', {label}, 'scored', entry.position, 'reached', {bucket}, 'correct', {label} = reviewed_label)),
        named_struct('label', reviewed_label, 'scored', -1, 'reached', 0, 'correct', true)))"""
    )
    return aggregate_by(bucketed, bucketed.columns, "count(*) AS examples")


def _compute_losses(
    examples: DataFrame, vocabulary: Vocabulary, scales: list[float]
) -> dict[float, Row]:
    """Compute the mean loss and summed gradient at each scale from per-batch partial sums."""
    ship_package(examples.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(vocabulary)):
            valid_mask, unit_vectors = normalize_valid_embeddings(
                batch["embedding"], vocabulary.width
            )
            if not valid_mask.any():
                continue
            cosines = dot_products(unit_vectors, vocabulary.vectors)
            margins = np.sort(
                cosines
                - np.take_along_axis(
                    cosines, batch["target"].to_numpy()[valid_mask, None], axis=1
                )
            )
            # Factor the top label out of the log-sum-exp so that losses near zero stay numerically accurate.
            top = margins[:, -1]
            rest = margins[:, :-1]
            partial_sums = []
            for scale in scales:
                weights = np.exp(scale * (rest - top[:, None]))
                total = weights.sum(axis=1)
                loss = scale * top + np.log1p(total)
                gradient = (top + (weights * rest).sum(axis=1)) / (1 + total)
                partial_sums.append(
                    (
                        scale,
                        len(margins),
                        bool(margins.any()),
                        loss.sum(),
                        gradient.sum(),
                    )
                )
            yield pa.record_batch(list(zip(*partial_sums)), to_arrow_schema(_LOSS_SUMS))

    results = aggregate_by(
        examples.mapInArrow(compute_partial_sums, _LOSS_SUMS),
        ["scale"],
        "sum(examples) AS examples",
        "bool_or(varies) AS varies",
        "sum(loss) / sum(examples) AS loss",
        "sum(slope) AS slope",
    )
    return {row.scale: row for row in results.collect()}
