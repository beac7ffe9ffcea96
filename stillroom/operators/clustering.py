"""Spherical k-means over embeddings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom import schemas
from stillroom.core.relational import with_columns, aggregate_by
from stillroom.core.runtime import ship_package
from stillroom.functions import scores, sql
from stillroom.operators.vocabulary import (
    Vocabulary,
    normalize_rows,
    normalize_valid_embeddings,
    with_cosines,
)

_PARTIAL_SUMS = schemas.columns(element=schemas.LONG, total=schemas.DOUBLE)


def find_nearest_centroid(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of each vector's nearest centroid. Ties resolve to the lowest index."""
    unique_indices = np.sort(np.unique(centroids, axis=0, return_index=True)[1])
    return unique_indices[(unit_vectors @ centroids[unique_indices].T).argmax(axis=1)]


def update_centroids(
    images: DataFrame, centroids: np.ndarray, max_iter: int
) -> np.ndarray:
    """Iteratively update each centroid to the mean direction of the embeddings assigned to it.

    Each iteration is one scan with per-partition aggregation, so only partial sums are shuffled, never
    embeddings. Empty clusters keep their previous centroid. Stops early on convergence.
    """
    ship_package(images.sparkSession)
    embeddings = images.selectExpr("embedding")
    for _ in range(max_iter):
        partial_sums = embeddings.mapInArrow(
            lambda batches, centroids=centroids: _compute_partial_sums(
                batches, centroids
            ),
            _PARTIAL_SUMS,
        )
        totals = aggregate_by(
            partial_sums, ["element"], "sum(total) AS total"
        ).toArrow()
        sums = np.bincount(totals["element"], totals["total"], centroids.size).reshape(
            centroids.shape
        )
        new_centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def refine_labels(
    images: DataFrame, vocabulary: Vocabulary, max_iter: int = 10
) -> tuple[Vocabulary, Vocabulary]:
    """Run k-means seeded with the scorable, non-zero label vectors and return the initial and refined vocabularies."""
    initial = vocabulary.scorable()
    initial = initial.where(initial.vectors.any(axis=1))
    centroids = update_centroids(images, initial.vectors, max_iter if initial else 0)
    return initial, Vocabulary(initial.ids, initial.labels, initial.parents, centroids)


def relabel_images(
    images: DataFrame, initial: Vocabulary, refined: Vocabulary
) -> DataFrame:
    """Add each image's nearest label before and after refinement. Zero vectors have no direction and are dropped."""
    nonzero_images = images.where(
        "exists(embedding, x -> x != 0)" if initial else "false"
    )
    return with_columns(
        with_cosines(nonzero_images, _before=initial, _after=refined),
        first_label=f"{sql.string_array(initial.labels)}[{scores.argmax('_before')}]",
        final_label=f"{sql.string_array(refined.labels)}[{scores.argmax('_after')}]",
        similarity="array_max(_after)",
    ).drop("_before", "_after")


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centroids.size)
    dim = centroids.shape[1]
    for batch in batches:
        _, unit_vectors = normalize_valid_embeddings(batch["embedding"], dim)
        flat_indices = find_nearest_centroid(unit_vectors, centroids)[
            :, None
        ] * dim + np.arange(dim)
        sums += np.bincount(flat_indices.ravel(), unit_vectors.ravel(), centroids.size)
    yield pa.record_batch(
        [np.flatnonzero(sums), sums[sums != 0]], names=_PARTIAL_SUMS.names
    )
