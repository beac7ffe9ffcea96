"""DuckDB reference SQL for ``queries.publishing``, excluding the write timestamp columns."""

from stillroom.queries.captions_sql import LATEST_CAPTIONS, LATEST_TAGS
from stillroom.queries.common_sql import (
    IS_OK,
    MOCK_CAPTION,
    SCORE_LIST,
    TAG_LIST,
    deduplicated_rows,
    with_tags,
    truncate_to_integer,
)

_SIZES = f"{truncate_to_integer('processed_width', 'INT')}, {truncate_to_integer('processed_height', 'INT')}, {truncate_to_integer('file_size_bytes', 'BIGINT')}"

RESUME_STOPPED_RUNS = f"""
SELECT run_id, source_path, image_id, image_hash, status, {MOCK_CAPTION} AS caption, tags
FROM {with_tags(deduplicated_rows("prep_manifests"))}
"""

ENFORCE_SCHEMA = f"""
SELECT run_id, source_path, image_id, processed_path, NULL::VARCHAR AS caption, NULL::VARCHAR AS tags,
       NULL::VARCHAR AS tag_scores, NULL::VARCHAR AS model_backend, NULL::VARCHAR AS model_name, pipeline_version,
       image_hash, status, {_SIZES}, original_width, original_height, error, processing_duration_ms
FROM prep_manifests
"""

VERSION_DATASET = f"""
SELECT run_id, source_path, image_id, image_hash, status, caption, tags, tag_scores, model_backend, {_SIZES}
FROM {deduplicated_rows("tagged_manifests")}
"""

# The config fingerprint is also excluded because SQL can't sort nested JSON.
RECORD_LINEAGE = f"""
SELECT run_id, min(pipeline_version) AS pipeline_version, min(model_backend) AS captioning_backend,
       min(model_name) AS model_name, min(tagging_backend) AS tagging_backend,
       '/processed/' || run_id || '/tagged_manifest.parquet' AS input_manifest, count(*) AS total_images,
       count(*) FILTER ({IS_OK}) AS ok_count, count(*) FILTER (NOT {IS_OK}) AS error_count
FROM {deduplicated_rows("tagged_manifests")} GROUP BY run_id
"""

PUBLISH_PARALLEL_OUTPUTS = f"""
SELECT m.run_id, source_path, m.image_id, image_hash, status, caption, model_name,
       if(t.output_id IS NULL, '[]', tags) AS tags, if(t.output_id IS NULL, '{{}}', tag_scores) AS tag_scores
FROM {deduplicated_rows("prep_manifests")} m
LEFT JOIN {LATEST_CAPTIONS} c ON c.image_id = m.image_id AND {IS_OK}
LEFT JOIN {LATEST_TAGS} t ON t.image_id = m.image_id AND {IS_OK}
"""

REPUBLISH_RUNS = f"""
WITH final AS (
    SELECT run_id, status, image_id, true AS published FROM {deduplicated_rows("tagged_manifests")}
    UNION ALL
    SELECT run_id, status, image_id, false FROM dataset_rows ANTI JOIN tagged_manifests USING (run_id))
SELECT f.run_id, CASE WHEN NOT published THEN 'kept' WHEN n IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       coalesce(n, 0) AS rows_before, count(*) AS rows_after, count(*) FILTER ({IS_OK}) AS ok_after,
       min(image_id) AS first_image_id
FROM final f LEFT JOIN (SELECT run_id, count(*) AS n FROM dataset_rows GROUP BY ALL) s
  ON s.run_id IS NOT DISTINCT FROM f.run_id
GROUP BY ALL
"""

READ_VERSION = """
SELECT DISTINCT source_path, versioned_at, run_id, model_backend, model_name, status, image_hash, caption, tags
FROM dataset_rows WHERE run_id = '007' AND model_backend = 'sable'
"""

REPAIR_DATASET = """
SELECT coalesce(run_id, owner) AS run_id, source_path, versioned_at, image_id, image_hash, status, caption, model_name,
       d.run_id IS NULL AS adopted
FROM (SELECT DISTINCT * FROM dataset_rows) d LEFT JOIN (
    SELECT versioned_at, min(run_id) AS owner FROM dataset_rows GROUP BY ALL HAVING count(DISTINCT run_id) = 1)
USING (versioned_at)
WHERE coalesce(d.run_id, owner) IS NOT NULL
QUALIFY versioned_at = max(versioned_at) OVER (PARTITION BY coalesce(d.run_id, owner))
"""

MIGRATE_TAG_COLUMNS = f"""
SELECT source_path, versioned_at, run_id, parsed AS tags,
       list_transform(scores, lambda pair: pair.label) AS score_labels,
       list_transform(scores, lambda pair: pair.score) AS score_values, parsed IS NULL OR scores IS NULL AS damaged
FROM (SELECT DISTINCT *, {TAG_LIST} AS parsed, list_sort({SCORE_LIST}) AS scores FROM dataset_rows)
"""

EXPORT_JSON_SIDECAR = f"""
SELECT DISTINCT source_path, versioned_at, run_id, image_id, processed_path, caption, coalesce({TAG_LIST}, []) AS tags,
       model_backend, model_name, pipeline_version, image_hash, processed_width AS width, processed_height AS height,
       file_size_bytes, if(isfinite(processing_duration_ms), processing_duration_ms, NULL) AS processing_duration_ms
FROM dataset_rows
"""

UPSERT_SNAPSHOT = f"""
WITH offers AS (
    SELECT *, versioned_at AS updated_at, false AS offered FROM dataset_rows
    UNION ALL BY NAME SELECT *, written_at AS updated_at, true AS offered FROM tagged_manifests)
SELECT image_hash,
       CASE WHEN NOT offered THEN 'unchanged'
            WHEN bool_and(offered) OVER (PARTITION BY image_hash) THEN 'inserted' ELSE 'updated' END AS outcome,
       updated_at, run_id, source_path, caption, tags, model_name
FROM offers WHERE {IS_OK} AND image_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_hash ORDER BY updated_at DESC, offered, source_path, run_id) = 1
"""
