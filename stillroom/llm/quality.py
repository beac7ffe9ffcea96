"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its emission score depends on its own features and those of the previous and next
lines, and a transition matrix models dependencies between adjacent labels. A document's score is the expected
fraction of its bytes in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from stillroom.core.relational import aggregate_by
from stillroom.llm import text
from stillroom.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    run_start_mask,
    to_list_array,
)
from stillroom.llm.training import (
    TEXT_BYTES,
    TEXT_KEY,
    minimize,
    collect_training_sample,
)
from stillroom.schemas import DOUBLE, columns

SCORES_SCHEMA = columns(score=DOUBLE, line_scores=ArrayType(DOUBLE))

_LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _PAUSE, _SYMBOL = _CLASSES = range(7)
_NUM_LINE_FEATURES = 43


def _classify_character(character: str) -> int:
    class_matches = (
        character.islower() or not character.isascii(),
        character.isupper(),
        character.isdigit(),
        character.isspace(),
        character in ".?",
        character in ",;:'\"()-",
        True,
    )
    return class_matches.index(True)


_BYTE_CLASSES = bytes(_classify_character(chr(byte)) for byte in range(256))


@dataclass(frozen=True)
class LineFeatures:
    """Per-line features for a batch of documents. Document ``i`` starts at ``offsets[i]`` and has at least one line."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters. ``weights`` has one row each for the current, previous and next line. Label 0 is bad, 1 is good."""

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's emission score (log potential) for the good label. The bad label's is fixed at 0."""
        emissions, previous_scores, next_scores = self.weights @ features.T
        has_previous = _has_previous_line(offsets)[1:]
        emissions[1:] += has_previous * previous_scores[:-1]
        emissions[:-1] += has_previous * next_scores[1:]
        return emissions

    def score(self, texts: text.Texts) -> tuple[np.ndarray, pa.Array]:
        lines = extract_line_features(texts)
        line_scores, _, _ = forward_backward(
            self.evidence(lines.features, lines.offsets),
            self.transitions,
            lines.offsets,
        )
        doc_starts = lines.offsets[:-1]
        doc_scores = np.add.reduceat(
            line_scores * lines.lengths, doc_starts
        ) / np.add.reduceat(lines.lengths, doc_starts)
        return doc_scores.round(12), to_list_array(lines.offsets, line_scores)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores``, each line's probability of being good. No shuffle is required.

    Only ``text`` is read, without truncation. Null or empty text is treated as one empty line. All rows are
    preserved, including duplicates. Existing columns with the output names are replaced and others pass through.
    """
    return text.map_text_batches(docs, model.score, SCORES_SCHEMA)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, leaving the input columns unchanged."""
    scored_docs = score_quality(docs.selectExpr("text", "struct(*) AS whole"), model)
    return scored_docs.where(scored_docs.score >= threshold).select("whole.*")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 24 << 20,
    max_lines: int = 100_000,
) -> QualityModel:
    """Train on a sample of distinct texts using ``labels`` (doc_id, quality 0 or 1).

    The sample is limited by ``max_documents``, ``max_bytes`` and ``max_lines``. Null labels and labels with no
    matching document are ignored. Multiple labels for one id are resolved by majority vote, with ties counted as
    good. With no labels, the model scores every text 0.5.
    """
    valid_labels = labels.where("quality IN (0, 1)")
    majority_labels = aggregate_by(
        valid_labels, ["doc_id"], "int(avg(quality) >= 0.5) AS label"
    )
    labelled_docs = (
        docs.selectExpr("doc_id", TEXT_KEY, TEXT_BYTES)
        .distinct()
        .join(majority_labels, "doc_id")
    )
    candidates = labelled_docs.selectExpr(
        "text_key", "text_bytes", "label", "xxhash64(text_key) AS rank"
    ).distinct()
    texts, doc_labels = collect_training_sample(
        docs, candidates, max_documents, max_bytes
    )
    selected_indices, remaining_lines = [], max_lines
    for index, content in enumerate(texts.to_pylist()):
        if (num_lines := content.count(b"\n") + 1) <= remaining_lines:
            selected_indices.append(index)
            remaining_lines -= num_lines
    return fit_crf(
        texts.take(pa.array(selected_indices, pa.int64())),
        np.array(doc_labels)[selected_indices],
    )


def fit_crf(
    texts: pa.Array,
    doc_labels: np.ndarray,
    l2_penalty: float = 0.05,
    max_iterations: int = 80,
) -> QualityModel:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood of the line labels.

    Each line inherits its document's label. Documents are concatenated in pairs, since the model would otherwise
    never see a transition between good and bad lines.
    """
    num_weights = 3 * _NUM_LINE_FEATURES

    def unpack(parameters: np.ndarray) -> QualityModel:
        return QualityModel(
            parameters[:num_weights].reshape(3, -1),
            parameters[num_weights:].reshape(2, 2),
        )

    if not len(texts):
        return unpack(np.zeros(num_weights + 4))
    feature_batches = [
        extract_line_features(batch) for batch in text.iter_batches(texts)
    ]
    features = np.concatenate([lines.features for lines in feature_batches])
    line_counts = np.concatenate([np.diff(lines.offsets) for lines in feature_batches])
    labels = np.repeat(doc_labels, line_counts)
    chain_offsets = np.union1d(counts_to_offsets(line_counts)[::2], len(labels))
    has_previous = _has_previous_line(chain_offsets)[1:]
    observed_transitions = np.bincount(
        (2 * labels[:-1] + labels[1:])[has_previous], minlength=4
    ).reshape(2, 2)

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(parameters)
        emissions = model.evidence(features, chain_offsets)
        marginals, expected_transitions, log_partition = forward_backward(
            emissions, model.transitions, chain_offsets
        )
        errors = np.zeros((3, len(labels)))
        errors[0] = marginals - labels
        errors[1, :-1], errors[2, 1:] = (
            has_previous * errors[0, 1:],
            has_previous * errors[0, :-1],
        )
        value = (
            log_partition
            - emissions @ labels
            - (observed_transitions * model.transitions).sum()
        )
        gradient = np.concatenate(
            [
                (errors @ features).ravel(),
                (expected_transitions - observed_transitions).ravel(),
            ]
        )
        value = value + l2_penalty / 2 * parameters @ parameters
        gradient = gradient + l2_penalty * parameters
        return value / len(labels), gradient / len(labels)

    return unpack(minimize(loss, np.zeros(num_weights + 4), max_iterations))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's probability of being good, the expected transition counts, and the log partition function.

    The recursions are cumulative products of 2 x 2 matrices. A parallel prefix scan computes them for all chains
    at once, using O(log n) array operations, where n is the length of the longest chain.
    """
    has_previous = _has_previous_line(offsets)
    emissions = emissions.clip(-60, 60)
    transition_potentials = np.where(
        has_previous, np.exp(transitions.clip(-30, 30))[:, :, None], 1.0
    )
    potentials = transition_potentials * np.stack(
        [np.ones(len(emissions)), np.exp(emissions)]
    )
    max_chain_length = np.diff(offsets).max()
    forward = _cumulative_products(potentials, max_chain_length)[0]
    backward = np.ones_like(forward)
    backward[:, :-1] = _cumulative_products(
        potentials.transpose(1, 0, 2)[:, :, :0:-1], max_chain_length
    ).sum(0)[:, ::-1]
    pairwise_forward = (
        np.roll(forward / forward.sum(0), 1, axis=1)[:, None] * potentials
    )
    pairwise_marginals = pairwise_forward * backward
    pairwise_marginals /= pairwise_marginals.sum((0, 1))
    return (
        pairwise_marginals[:, 1].sum(0).clip(0, 1),
        pairwise_marginals @ has_previous,
        np.log(pairwise_forward.sum((0, 1))).sum(),
    )


def _cumulative_products(matrices: np.ndarray, max_chain_length: int) -> np.ndarray:
    """Compute cumulative matrix products, up to a scale factor.

    The matrix for a chain's first line has rank one, so earlier chains affect only the scale.
    """
    products = matrices / matrices.sum((0, 1))
    stride = 1
    while stride < max_chain_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, stride:] = combined / combined.sum((0, 1))
        stride *= 2
    return products


def _has_previous_line(offsets: np.ndarray) -> np.ndarray:
    has_previous = np.ones(offsets[-1], bool)
    has_previous[offsets[:-1]] = False
    return has_previous


def extract_line_features(texts: text.Texts) -> LineFeatures:
    """Extract vocabulary-independent character, word and repetition features for each line."""
    ends = np.flatnonzero(texts.data == ord("\n")) + 1
    bounds = np.concatenate([[0], ends])
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    num_lines = len(ends)
    offsets = np.searchsorted(bounds, texts.offsets)

    classes = np.frombuffer(texts.content.translate(_BYTE_CLASSES), np.uint8)
    bin_indices = np.repeat(np.arange(num_lines) * len(_CLASSES), lengths) + classes
    class_fractions = (
        np.bincount(bin_indices, minlength=num_lines * len(_CLASSES))
        .reshape(num_lines, -1)
        .T
        / lengths
    )

    words = texts.words(text.WHITESPACE_TABLE)
    hashes = words.hashes()
    word_counts = np.diff(np.searchsorted(words.starts, bounds))
    line_indices = parent_indices(word_counts)
    inverse_word_counts = 1 / np.maximum(word_counts, 1)
    bigram_starts = np.flatnonzero(line_indices[1:] == line_indices[:-1])
    line_hashes = text.hash_slices(texts.data, starts, ends) + parent_indices(
        np.diff(offsets)
    ).astype(np.uint64)
    is_duplicate_line = np.ones(num_lines)
    is_duplicate_line[np.unique(line_hashes, return_index=True)[1]] = 0

    scaled_log_lengths = np.minimum(np.log(lengths) / 7, 1)
    base_features = np.array(
        [
            *class_fractions,
            scaled_log_lengths,
            _count_repeats(line_indices, hashes, num_lines) * inverse_word_counts,
            _count_repeats(
                line_indices[bigram_starts],
                text.shingle_hashes(hashes, 2)[bigram_starts],
                num_lines,
            )
            * inverse_word_counts,
            np.bincount(
                line_indices[bigram_starts],
                hashes[bigram_starts] == hashes[bigram_starts + 1],
                num_lines,
            )
            * inverse_word_counts,
            classes[starts] == _UPPER,
            classes[np.maximum(ends - 2, starts)] == _STOP,
            is_duplicate_line,
        ]
    )
    # Square roots amplify small fractions, and the length interaction terms give long lines more weight.
    return LineFeatures(
        np.vstack(
            [
                np.ones(num_lines),
                base_features,
                np.sqrt(base_features),
                base_features * scaled_log_lengths,
            ]
        ).T,
        lengths,
        offsets,
    )


def _count_repeats(
    line_indices: np.ndarray, hashes: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the duplicate hashes within each line, excluding first occurrences."""
    keys = np.sort(line_indices.astype(np.uint64) << 32 | hashes >> 32)
    return np.bincount(line_indices, ~run_start_mask(keys), num_lines)
