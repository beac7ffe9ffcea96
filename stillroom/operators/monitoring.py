"""Run monitoring metrics: counts, timings and sketches, each merged from per-task partial aggregates."""

import math

from pyspark.sql import DataFrame

from stillroom.core.relational import aggregate_by
from stillroom.functions import sql
from stillroom.functions.runs import IS_OK, STATUS_COUNTS
from stillroom.operators.manifests import distinct_files


def run_stats(manifests: DataFrame, raw_folder: str) -> DataFrame:
    """Count total, ok and failed files by run and collection (a direct subfolder of ``raw_folder``), with subtotals."""
    prefix = raw_folder.rstrip("/") + "/"
    subfolder_expr = (
        f"regexp_extract(substr(source_path, {len(prefix) + 1}), '^([^/]*)/', 1)"
    )
    collection_expr = f"if(startswith(source_path, {sql.text(prefix)}), {subfolder_expr}, '') AS collection"
    counts = aggregate_by(
        distinct_files(manifests, "status"), ["run_id", collection_expr], *STATUS_COUNTS
    )
    # The zero-count placeholder row ensures a grand total is returned even for empty input.
    return manifests.sparkSession.sql(
        """
        SELECT array('run_collection', 'run', 'collection', 'all')[int(grouping_id())] AS grain, run_id, collection,
               sum(total) AS total_images, sum(ok) AS ok_count, sum(failed) AS error_count,
               try_divide(sum(failed), sum(total)) AS error_rate
        FROM (SELECT * FROM {cells} UNION ALL SELECT '', '', 0, 0, 0) AS cells (run_id, collection, total, ok, failed)
        GROUP BY CUBE (run_id, collection)
        HAVING total_images > 0 OR grain = 'all'
        """,
        cells=counts,
    )


def stage_latency(outputs: DataFrame) -> DataFrame:
    """Compute mean inference time per captioned image by run and backend, counting each batch's duration once."""
    deduplicated = outputs.selectExpr(
        "output_id",
        "run_id",
        "model_backend",
        "batch_id",
        "batch_ms",
        "caption IS NOT NULL AS succeeded",
    ).distinct()
    batches = aggregate_by(
        deduplicated,
        ["run_id", "model_backend", "batch_id"],
        "coalesce(max(batch_ms), 0) AS ms",
        "count_if(succeeded) AS captions",
    )
    return aggregate_by(
        batches,
        ["run_id", "model_backend"],
        "count(*) AS batch_count",
        "sum(ms) AS elapsed_ms",
        "sum(captions) AS captioned",
        "sum(ms) DIV greatest(sum(captions), 1) AS caption_duration_ms",
    )


def approx_distinct_images(manifests: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate per-run and cumulative distinct image counts with HyperLogLog (standard error below 1% by default)."""
    # Rehash the image hash because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(if(image_hash IS NULL, NULL, xxhash64(image_hash)), {precision_bits})"
    runs = aggregate_by(
        manifests, ["run_id"], "max(written_at) AS run_at", f"{sketch} AS sketch"
    )
    # The unpartitioned window only processes one sketch per run.
    return runs.selectExpr(
        "run_id",
        "run_at",
        "hll_sketch_estimate(sketch) AS distinct_images",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY run_at, run_id)) AS distinct_so_far",
    )


def approx_duration_percentiles(
    manifests: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p95 and p99 preprocessing time per run, with a relative rank error of at most 1/``accuracy``."""
    is_valid = f"{IS_OK} AND processing_duration_ms >= 0 AND {sql.is_finite('processing_duration_ms')}"
    quantiles = f"percentile_approx(ms, array(0.5D, 0.95D, 0.99D), {accuracy})"
    return aggregate_by(
        distinct_files(
            manifests, f"if({is_valid}, processing_duration_ms, NULL) AS ms"
        ),
        ["run_id"],
        "count(ms) AS timed_images",
        f"{quantiles}[0] AS p50_ms",
        f"{quantiles}[1] AS p95_ms",
        f"{quantiles}[2] AS p99_ms",
        "max(ms) AS max_ms",
    )


def approx_frequent_captions(
    manifests: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return each model's captions with a relative frequency of at least ``min_support``, and none below half of it.

    Uses a fixed-size frequent-items sketch instead of counting every distinct caption. Its error is at most
    a tenth of ``min_support``, and the cutoff is midway between the two bounds.
    """
    sketch = f"approx_top_k(caption, {math.ceil(2 / min_support)}, {math.ceil(40 / min_support)})"
    captioned = manifests.where(f"{IS_OK} AND caption IS NOT NULL")
    top_k_by_model = aggregate_by(
        captioned, ["model_name"], f"{sketch} AS leaders", "count(*) AS model_rows"
    )
    captions = top_k_by_model.selectExpr(
        "model_name", "inline(leaders) AS (caption, estimated_count)", "model_rows"
    )
    return captions.where(
        f"estimated_count >= {sql.double(0.75 * min_support)} * model_rows"
    )
