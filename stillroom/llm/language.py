"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) and an elastic-net penalty (McMahan et al., 2013).
The probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.core.relational import skew_join, aggregate_by
from stillroom.core.runtime import save, ship_package, temporary_tables
from stillroom.llm import text
from stillroom.llm.arrays import counts_to_offsets, run_start_mask
from stillroom.llm.training import (
    TEXT_BYTES,
    TEXT_KEY,
    minimize,
    collect_training_sample,
)
from stillroom.schemas import DOUBLE, TEXT, columns

PREDICTION_SCHEMA = columns(lang_pred=TEXT, score=DOUBLE)
UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
# N-grams are hashed into 2 ** FEATURE_BITS features, which caps the model size at 1 MiB per language.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 256

# Each sampled text is augmented with one excerpt of each length, so the model also learns to classify short texts.
_EXCERPT_LENGTHS = (12, 40, 160)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts as a CSR matrix with one non-empty row per text, plus a mask of the texts containing a letter."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF values with sublinear term frequency, L2-normalised per row."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.add.reduceat(values * values, self.offsets[:-1]))
        return values / np.repeat(norms, np.diff(self.offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one row per language and one column per active feature. ``slots`` maps each feature to its
    column, with all inactive features sharing a column of zeros.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: text.Texts) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        ngrams = count_ngrams(texts.strings())
        values = ngrams.tf_idf(self.idf)
        slots = self.slots[ngrams.features]
        logits = np.array(
            [
                np.add.reduceat(row[slots] * values, ngrams.offsets[:-1])
                for row in self.weights
            ],
            float,
        ).T
        probs = np.exp(_log_softmax(logits / self.temperature))
        predictions = np.where(ngrams.has_letter, probs.argmax(1), len(self.languages))
        labels = (*self.languages, UNDETERMINED)
        return [labels[index] for index in predictions], probs.max(
            1
        ) * ngrams.has_letter


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its calibrated probability (``score``) without a shuffle.

    Only the ``text`` column is read, without truncation. Texts that are null or contain no letters get ``und`` with
    a score of 0, as do all texts if the model is empty. Ties go to the first language in code point order. All rows
    are preserved, including duplicates. Existing output columns are overwritten and other columns pass through.
    """
    return text.map_text_batches(docs, model.predict, PREDICTION_SCHEMA)


def fit_language_model(
    docs: DataFrame, max_documents: int = 4000, max_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights are fitted on a sample of distinct texts,
    roughly balanced across languages and limited by ``max_documents`` and ``max_bytes``. A fifth of the sample is
    held out to fit the temperature.
    """
    labelled = docs.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").selectExpr(
        "text", "string(lang) AS label"
    )
    with temporary_tables():
        distinct_texts = save(
            labelled.selectExpr(TEXT_KEY, TEXT_BYTES, "label").distinct()
        )
        label_stats = aggregate_by(
            distinct_texts, ["label"], "count(*) AS texts", "min(text_key) AS first_key"
        )
        rank_expr = "if(text_key = first_key, -1, texts * double(pmod(text_key, 1000000007))) AS rank"
        candidates = skew_join(
            distinct_texts, label_stats, ["label"], "text_key"
        ).selectExpr("*", rank_expr)
        texts, labels = collect_training_sample(
            labelled, candidates, max_documents, max_bytes
        )
    return fit_weights(text.Texts.of(texts).strings(), labels, compute_idf(labelled))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature over all rows. Each task emits its partial counts once."""
    ship_package(docs.sparkSession)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            totals[NUM_FEATURES] += len(batch)
            for texts in text.iter_batches(batch["text"]):
                totals += np.bincount(
                    count_ngrams(texts.strings()).features, minlength=NUM_FEATURES + 1
                )
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch(
            {"feature": seen_features, "documents": totals[seen_features]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    total_counts = aggregate_by(
        partial_counts, ["feature"], "sum(documents) AS documents"
    ).toArrow()
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def fit_weights(texts: list[str], labels: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit the model weights, holding out every fifth text of each language for calibration."""
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(0)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"A model travels with the tasks, and holds at most {MAX_LANGUAGES} languages"
        )
    training = []
    calibration = []
    label_counts = dict.fromkeys(languages, 0)
    for content, label in zip(texts, labels):
        label_counts[label] += 1
        examples = _generate_examples(content, languages.index(label), idf, rng)
        (training if label_counts[label] % 5 else calibration).extend(examples)
    weights = fit_ftrl(training, len(languages))
    active_features = np.flatnonzero(weights.any(1))
    slots = np.full(NUM_FEATURES, len(active_features), np.int32)
    slots[active_features] = np.arange(len(active_features))
    model = LanguageModel(
        languages,
        idf,
        slots,
        np.pad(weights[active_features], [(0, 1), (0, 0)]).T.copy(),
    )
    if not calibration:
        return model
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration], float
    )
    return replace(
        model,
        temperature=fit_temperature(
            logits, np.array([label for *_, label in calibration])
        ),
    )


def fit_ftrl(
    examples: list[Example],
    classes: int,
    alpha: float = 2.0,
    l1: float = 0.01,
    l2: float = 0.01,
    epochs: int = 2,
) -> np.ndarray:
    """Fit a (feature x class) weight matrix with FTRL-Proximal.

    As in McMahan et al., ``alpha`` scales the learning rate, ``z`` accumulates adjusted gradients and ``n``
    accumulates squared gradients. A weight stays exactly 0 until its accumulated gradient exceeds ``l1`` in magnitude.
    """
    z_accum, n_accum = np.zeros((2, NUM_FEATURES, classes), np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-l1, l1) - z) / ((0.1 + sqrt_n) / alpha + l2)

    for index in np.random.default_rng(0).permutation(epochs * len(examples)):
        features, values, label = examples[index % len(examples)]
        z, n = z_accum.take(features, 0), n_accum.take(features, 0)
        sqrt_n = np.sqrt(n)
        weights = compute_weights(z, sqrt_n)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n += gradient * gradient
        z_accum[features], n_accum[features] = (
            z + gradient - (np.sqrt(n) - sqrt_n) / alpha * weights,
            n,
        )
    for z, n in zip(np.split(z_accum, 64), np.split(n_accum, 64)):
        z[:] = compute_weights(z, np.sqrt(n))
    return z_accum


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the temperature that minimises log loss.

    Weak regularisation towards 1 keeps the optimum finite when every prediction is correct.
    """
    rows = np.arange(len(labels))

    def compute_loss_and_gradient(
        log_temperature: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(-log_temperature[0])
        log_probs = _log_softmax(scaled_logits)
        loss = log_temperature[0] ** 2 / 2 - log_probs[rows, labels].sum()
        gradient = (
            log_temperature
            + scaled_logits[rows, labels].sum()
            - (np.exp(log_probs) * scaled_logits).sum()
        )
        return loss / len(rows), gradient / len(rows)

    return float(np.exp(minimize(compute_loss_and_gradient, np.zeros(1), 30)[0]))


def count_ngrams(texts: list[str]) -> NgramCounts:
    """Count hashed n-grams in up to 16,384 texts, after lower-casing and replacing non-word characters with spaces."""
    pad = " " * (MAX_NGRAM_LENGTH - 1)
    code_points = np.frombuffer(
        "".join([*(f"{pad}{content} " for content in texts), pad]).encode("utf-32-le"),
        "<u4",
    )
    lengths = np.array([len(content) + MAX_NGRAM_LENGTH for content in texts])
    normalized = _build_normalization_table().take(code_points)
    total_length = lengths.sum()
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    keys = np.empty((MAX_NGRAM_LENGTH, total_length), np.uint32)
    hashes = np.zeros(total_length, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + normalized[offset : offset + total_length]
        ) * 0x9E3779B1
        keys[offset] = row_prefixes | hashes >> (32 - FEATURE_BITS)
    keys = np.sort(keys, axis=None)
    run_starts = np.flatnonzero(run_start_mask(keys))
    text_offsets = counts_to_offsets(lengths)
    return NgramCounts(
        offsets=np.searchsorted(run_starts, MAX_NGRAM_LENGTH * text_offsets),
        features=(keys[run_starts] & (NUM_FEATURES - 1)).astype(np.int32),
        counts=np.diff(run_starts, append=len(keys)),
        has_letter=np.bitwise_or.reduceat(normalized, text_offsets[:-1]) & 1 == 1,
    )


@functools.cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps each code point to ``2 * normalized_code_point + is_letter``."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    normalized = np.where(is_letter, code_points, np.uint32(ord(" ")))
    for code_point in np.flatnonzero(
        is_letter & np.strings.isupper(code_points.view("U1"))
    ):
        normalized[code_point] = ord(chr(code_point).lower()[0])
    marks = [
        code_point
        for code_point in range(0x300, 0x3100)
        if unicodedata.category(chr(code_point))[0] == "M"
    ]
    normalized[marks] = marks
    return 2 * normalized + is_letter


def _generate_examples(
    content: str, label: int, idf: np.ndarray, rng: np.random.Generator
) -> Iterator[Example]:
    lengths = [length for length in _EXCERPT_LENGTHS if length < len(content)]
    starts = [rng.integers(len(content) - length) for length in lengths]
    ngrams = count_ngrams(
        [
            content,
            *(
                content[start : start + length]
                for start, length in zip(starts, lengths)
            ),
        ]
    )
    values = ngrams.tf_idf(idf)
    for row in np.flatnonzero(ngrams.has_letter):
        row_slice = slice(ngrams.offsets[row], ngrams.offsets[row + 1])
        yield ngrams.features[row_slice], values[row_slice], label


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(-1, keepdims=True))
