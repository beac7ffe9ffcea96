"""Inverted file (IVF) index over image embeddings: ``entries`` partitioned by cluster, with centroids in ``cells``."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.relational import aggregate_by
from stillroom.core.runtime import save
from stillroom.operators.clustering import update_centroids, find_nearest_centroid
from stillroom.operators.search import search_cells
from stillroom.operators.vocabulary import Vocabulary, normalize_valid_embeddings
from stillroom.sources.parquet import read_partitions, write_manifest, write_partitions

_MAX_MISSED_MATCH_RATIO = 0.1
_ENTRIES = schemas.columns(
    image_hash=schemas.TEXT, embedding=schemas.VECTOR, cell=schemas.LONG
)
_CELLS = schemas.columns(cell=schemas.LONG, images=schemas.LONG, centre=schemas.VECTOR)
# Floats rarely repeat, so dictionary encoding only adds overhead.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


def build_index(images: DataFrame, path: str, width: int, iterations: int = 2) -> None:
    """Cluster all valid embeddings and write one partition per cluster, so searches can prune partitions."""
    spark = images.sparkSession
    vectors = images.where(f"size(embedding) = {width}").selectExpr(
        "image_hash", "embedding"
    )
    cell_count = math.isqrt(images.count()) // 4 + 1
    # Ordering by hash gives a deterministic, effectively random sample of initial centroids.
    seeds = (
        vectors.orderBy("image_hash")
        .limit(cell_count)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    _, centroids = normalize_valid_embeddings(seeds, width)
    centroids = update_centroids(
        vectors, centroids if len(centroids) else np.eye(1, width), iterations
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_mask, unit_vectors = normalize_valid_embeddings(
                batch["embedding"], width
            )
            yield batch.filter(valid_mask).append_column(
                "cell", pa.array(find_nearest_centroid(unit_vectors, centroids))
            )

    entries = vectors.mapInArrow(assign_cells, _ENTRIES)
    write_partitions(
        entries,
        storage.join(path, "entries"),
        ["cell"],
        replace="all",
        **_PLAIN_ENCODING,
    )
    cell_sizes = aggregate_by(
        _read_index_entries(spark, path), ["cell"], "count(*) AS images"
    ).toArrow()
    used_centroids = pa.array(
        centroids[cell_sizes["cell"].to_numpy()].tolist(), pa.list_(pa.float32())
    )
    cells = spark.createDataFrame(
        cell_sizes.append_column("centre", used_centroids), _CELLS
    )
    write_manifest(cells.coalesce(1), storage.join(path, "cells"))


def search_index(
    spark: SparkSession,
    path: str,
    prompts: Vocabulary,
    top_k: int = 10,
    probes: int = 2,
    at_least: int = 500,
) -> DataFrame:
    """Like ``search_images``, but probe only the cells whose centroids are nearest to each prompt.

    Probe ``probes`` cells regardless of index size, adding more until they cover ``at_least`` images. If many matches
    come from the farther half of those cells, unprobed cells likely hold more, so double the probe count and retry.
    Poorly clustered embeddings therefore increase latency rather than reduce recall. Similarities are exact.
    """
    prompts = prompts.scorable()
    cells = spark.read.schema(_CELLS).parquet(storage.join(path, "cells")).toArrow()
    cell_ids = cells["cell"].to_numpy()
    cell_sizes = cells["images"].to_numpy()
    _, centroids = normalize_valid_embeddings(
        cells["centre"].combine_chunks(), prompts.width
    )
    probe_order = np.argsort(-prompts.vectors @ centroids.T, axis=1)
    ranks = np.full((len(prompts), cell_ids.max(initial=0) + 1), np.inf)
    np.put_along_axis(ranks, cell_ids[probe_order], np.arange(len(cells)), axis=1)
    required_probes = (
        cell_sizes[probe_order].cumsum(axis=1) < max(at_least, top_k)
    ).sum(axis=1) + 1
    probe_counts = np.maximum(required_probes, probes)
    while True:
        probe_mask = ranks < probe_counts[:, None]
        entries = _read_index_entries(
            spark, path, {str(cell) for cell in np.flatnonzero(probe_mask.any(axis=0))}
        )
        matches = save(search_cells(entries, prompts, probe_mask, top_k))
        positions, match_cells = (
            column.to_numpy()
            for column in matches.select("position", "cell").toArrow().columns
        )
        in_far_half = (probe_counts[positions] < len(cells)) & (
            ranks[positions, match_cells] >= probe_counts[positions] / 2
        )
        if in_far_half.sum() <= _MAX_MISSED_MATCH_RATIO * len(in_far_half):
            return matches.drop("position", "cell")
        probe_counts = 2 * probe_counts


def _read_index_entries(
    spark: SparkSession, path: str, cell_ids: set[str] | None = None
) -> DataFrame:
    entries = read_partitions(
        spark, storage.join(path, "entries"), _ENTRIES, cell_ids, ["cell"]
    )
    return entries.selectExpr("image_hash", "embedding", "bigint(cell) AS cell")
