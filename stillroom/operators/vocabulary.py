"""Label vocabularies and cosine similarity scoring of image embeddings against them.

A vocabulary is configuration: it doesn't grow with the image collection, its size is checked on load,
and it is serialized with each task. Images can therefore be scored without a join or a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stillroom import schemas
from stillroom.core.relational import with_columns
from stillroom.core.runtime import ship_package
from stillroom.functions import sql

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

MAX_BROADCAST_LABELS = 50_000

_MAX_SCORES_PER_SLICE = 1 << 20


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Ordered labels and their embeddings. ``vectors`` has one L2-normalized row per label, or NaN if it has none."""

    ids: tuple[int, ...]
    labels: tuple[str, ...]
    parents: tuple[int | None, ...]
    vectors: np.ndarray

    @classmethod
    def of(
        cls, labels: Sequence[str], vectors: Sequence[Sequence[float]] | None = None
    ) -> "Vocabulary":
        """Create a flat vocabulary with ids starting at zero."""
        matrix = (
            np.full((len(labels), 1), np.nan)
            if vectors is None
            else normalize_rows(np.array(vectors, np.float64))
        )
        return cls(
            tuple(range(len(labels))), tuple(labels), (None,) * len(labels), matrix
        )

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return self.vectors.shape[1]

    def scorable(self) -> "Vocabulary":
        """Return the entries that have a valid embedding."""
        return self.where(np.isfinite(self.vectors).all(axis=1))

    def where(self, mask: Sequence[bool]) -> "Vocabulary":
        """Return the entries selected by a boolean mask."""
        indices = np.flatnonzero(mask)
        fields = (
            tuple(values[i] for i in indices)
            for values in (self.ids, self.labels, self.parents)
        )
        return Vocabulary(*fields, self.vectors[indices])


@dataclass(frozen=True, eq=False)
class LargeVocabulary:
    """A DataFrame-backed vocabulary too large to serialize with each task. ``top_labels`` scores it in blocks."""

    entries: DataFrame
    size: int
    width: int

    def __len__(self) -> int:
        return self.size

    def blocks(self) -> Iterator[Vocabulary]:
        """Yield blocks of at most ``MAX_BROADCAST_LABELS`` labels, ordered by ``label_id``."""
        remaining = self.entries
        while rows := remaining.orderBy("label_id").take(MAX_BROADCAST_LABELS):
            yield _from_rows(rows, self.width)
            remaining = self.entries.where(f"label_id > {rows[-1].label_id}")

    def scorable(self) -> Vocabulary:
        """Raise ``ValueError``: operators that need all labels in memory are not supported."""
        raise ValueError(
            f"A vocabulary of more than {MAX_BROADCAST_LABELS} entries can only be used to tag stored embeddings"
        )

    @property
    def labels(self) -> tuple[str, ...]:
        """Raise ``ValueError``, as ``scorable`` does."""
        return self.scorable().labels


def load_vocabularies(
    label_vectors: DataFrame, names: Sequence[str], width: int
) -> list[Vocabulary | LargeVocabulary]:
    """Load the named vocabularies from a label table, each ordered by ``label_id``."""

    def load(name: str) -> Vocabulary | LargeVocabulary:
        entries = label_vectors.where(f"vocabulary = {sql.text(name)}")
        rows = sorted(
            entries.take(MAX_BROADCAST_LABELS + 1), key=lambda row: row.label_id
        )
        return (
            _from_rows(rows, width)
            if len(rows) <= MAX_BROADCAST_LABELS
            else LargeVocabulary(entries, entries.count(), width)
        )

    return list(map(load, names))


def _from_rows(rows: list[Row], width: int) -> Vocabulary:
    valid_mask, unit_vectors = normalize_valid_embeddings(
        pa.array([row.embedding for row in rows], pa.list_(pa.float64())), width
    )
    vectors = np.full((len(rows), width), np.nan)
    vectors[valid_mask] = unit_vectors
    return Vocabulary(
        *(
            tuple(row[column] for row in rows)
            for column in ("label_id", "label", "parent_id")
        ),
        vectors,
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1)


def normalize_valid_embeddings(
    embeddings: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the embeddings with exactly ``width`` values, all finite, and those embeddings L2-normalized."""
    valid_mask = pc.list_value_length(embeddings).fill_null(-1).to_numpy() == width
    matrix = (
        embeddings.filter(valid_mask)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )
    finite_mask = np.isfinite(matrix).all(axis=1)
    valid_mask[valid_mask] = finite_mask
    return valid_mask, normalize_rows(matrix[finite_mask].astype(np.float64))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row dot products. Unlike BLAS, the summation order is fixed, so equal vectors tie exactly."""
    return np.einsum("ij,kj->ik", left, right)


def slice_batches(batches: Iterator[Rows], label_count: int) -> Iterator[Rows]:
    """Split batches so that each slice's scores against ``label_count`` labels take at most a few megabytes."""
    step = _MAX_SCORES_PER_SLICE // max(label_count, 1) + 1
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def with_cosines(
    images: DataFrame, keep_invalid: bool = False, **vocabularies: Vocabulary
) -> DataFrame:
    """Replace ``embedding`` with one array column of cosine similarities per vocabulary, named after its keyword.

    Rows without a valid embedding are dropped, or get nulls if ``keep_invalid`` is set. Only the matrix product
    runs in NumPy: Spark evaluates array lambdas element by element, which is far slower for a matrix.
    """
    ship_package(images.sparkSession)
    matrix = np.vstack([vocabulary.vectors for vocabulary in vocabularies.values()])

    def compute_cosines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in slice_batches(batches, len(matrix)):
            valid_mask, unit_vectors = normalize_valid_embeddings(
                embeddings, matrix.shape[1]
            )
            offsets = pa.array(
                np.append(0, valid_mask.cumsum()) * len(matrix), pa.int32()
            )
            yield pa.ListArray.from_arrays(
                offsets,
                dot_products(unit_vectors, matrix).ravel(),
                mask=pa.array(~valid_mask),
            )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    cosine_udf = F.arrow_udf(
        compute_cosines, ArrayType(schemas.DOUBLE)
    ).asNondeterministic()
    scored = images.withColumn("_cosines", cosine_udf("embedding"))
    if not keep_invalid:
        scored = scored.where("_cosines IS NOT NULL")
    starts = np.cumsum([1, *map(len, vocabularies.values())])
    slices = {
        name: f"slice(_cosines, {start}, {len(vocabularies[name])})"
        for name, start in zip(vocabularies, starts)
    }
    return with_columns(scored, **slices).drop("embedding", "_cosines")
