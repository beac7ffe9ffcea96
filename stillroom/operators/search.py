"""Text search over image embeddings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.core.runtime import ship_package
from stillroom.functions import sql
from stillroom.operators.vocabulary import (
    Vocabulary,
    dot_products,
    normalize_valid_embeddings,
)
from stillroom.schemas import DOUBLE, LONG, TEXT, columns

_CANDIDATES = columns(position=LONG, cell=LONG, image_hash=TEXT, similarity=DOUBLE)
_PROMPT_BATCH_SIZE = 256


def search_images(images: DataFrame, prompts: Vocabulary, top_k: int = 10) -> DataFrame:
    """Return the top-k images by cosine similarity for each valid prompt, breaking ties by ``image_hash``."""
    prompts = prompts.scorable()
    single_cell = images.selectExpr("image_hash", "embedding", "0L AS cell")
    return search_cells(
        single_cell, prompts, np.ones((len(prompts), 1), bool), top_k
    ).drop("position", "cell")


def search_cells(
    images: DataFrame, prompts: Vocabulary, probe_mask: np.ndarray, top_k: int
) -> DataFrame:
    """Like ``search_images``, but search only the cells where ``probe_mask[position, cell]`` is true for a prompt.

    Each Arrow batch emits only its local top-k candidates. Together these always contain the global top-k, so
    the final ranking sorts only a small fraction of the scores.
    """
    ship_package(images.sparkSession)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            for cell in np.unique(cells):
                cell_batch = batch.filter(cells == cell).sort_by("image_hash")
                yield from _top_k_in_batch(
                    cell_batch, prompts, np.flatnonzero(probe_mask[:, cell]), top_k
                )

    ranked = images.mapInArrow(select_candidates, _CANDIDATES).selectExpr(
        f"{sql.integers(prompts.ids)}[int(position)] AS label_id",
        f"{sql.string_array(prompts.labels)}[int(position)] AS prompt",
        "row_number() OVER (PARTITION BY position ORDER BY similarity DESC, image_hash) AS match_rank",
        "*",
    )
    return ranked.where(f"match_rank <= {top_k}")


def _top_k_in_batch(
    batch: pa.RecordBatch, prompts: Vocabulary, positions: np.ndarray, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's top-k images for each prompt in ``positions``. Ties at the cutoff go to earlier rows."""
    valid_mask, unit_vectors = normalize_valid_embeddings(
        batch["embedding"], prompts.width
    )
    keys = batch.select(["cell", "image_hash"]).filter(valid_mask)
    top_k = min(top_k, len(unit_vectors))
    if not top_k:
        return
    for start in range(0, len(positions), _PROMPT_BATCH_SIZE):
        batch_positions = positions[start : start + _PROMPT_BATCH_SIZE]
        similarities = dot_products(prompts.vectors[batch_positions], unit_vectors)
        cutoff = np.partition(similarities, -top_k, axis=1)[:, [-top_k]]
        above_cutoff = similarities > cutoff
        tied = similarities == cutoff
        remaining_slots = top_k - above_cutoff.sum(axis=1, keepdims=True)
        prompt_idx, image_idx = np.nonzero(
            above_cutoff | (tied & (tied.cumsum(axis=1) <= remaining_slots))
        )
        values = [
            batch_positions[prompt_idx],
            *keys.take(image_idx).columns,
            similarities[prompt_idx, image_idx],
        ]
        yield pa.record_batch(values, names=_CANDIDATES.names)
