"""DuckDB reference SQL for ``queries.files``."""

from stillroom.queries.common_sql import RAW_IMAGE_FILES, IS_OK, RUN_KEY

_STEM = r"regexp_extract(path, '([^/]*)\.[^.]*$', 1)"

SCAN_IMAGES = rf"""
SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, {_STEM} AS stem,
       lower(regexp_extract(path, '[^.]*$')) AS extension, modified_at,
       octet_length(content) AS size_bytes, sha256(content) AS content_sha256
FROM {RAW_IMAGE_FILES}
"""

VALIDATE_INPUTS = f"""
SELECT request_id, {RUN_KEY} AS run_id, raw_dir, count(path) AS image_count,
       coalesce(sum(length), 0)::BIGINT AS total_bytes, count(path) > 0 AS passed
FROM (SELECT *, rtrim(coalesce(raw_images_dir, '/raw'), '/') AS raw_dir FROM run_requests)
LEFT JOIN {RAW_IMAGE_FILES} ON starts_with(path, raw_dir || '/') AND modified_at <= requested_at
GROUP BY request_id, raw_dir
"""

OUTPUT_NAME_COLLISIONS = f"""
SELECT path AS source_path, {_STEM} || '_processed.jpg' AS output_name,
       count(*) OVER (PARTITION BY output_name) AS source_count,
       count(DISTINCT content) OVER (PARTITION BY output_name) AS distinct_contents
FROM {RAW_IMAGE_FILES} QUALIFY source_count > 1
"""

PENDING_FILES = f"""
SELECT path,
       CASE WHEN attempts = 0 THEN 'new' WHEN last_ok_at IS NULL THEN 'failed'
            WHEN modified_at > last_ok_at THEN 'changed' END AS reason,
       modified_at, last_ok_at
FROM (SELECT path, modified_at, count(source_path) AS attempts, max(versioned_at) FILTER ({IS_OK}) AS last_ok_at
      FROM {RAW_IMAGE_FILES} LEFT JOIN dataset_rows ON source_path = path GROUP BY ALL)
WHERE reason IS NOT NULL
"""

VERIFY_INTEGRITY = f"""
SELECT run_id, source_path, processed_path,
       CASE WHEN path IS NULL THEN 'missing' WHEN image_hash IS NULL THEN 'no_hash'
            WHEN image_hash = sha256(content) THEN 'intact'
            WHEN EXISTS (SELECT 1 FROM prep_manifests o
                         WHERE o.processed_path = f.path AND o.image_hash = sha256(f.content)) THEN 'overwritten'
            ELSE 'corrupt' END AS verdict,
       octet_length(content) AS actual_bytes
FROM prep_manifests LEFT JOIN stored_files f ON path = processed_path
WHERE {IS_OK} AND processed_path IS NOT NULL
"""

ORPHAN_FILES = """
SELECT path, modified_at, octet_length(content) AS size_bytes, sha256(content) AS content_sha256,
       count(DISTINCT source_path) AS known_sources, min(source_path) AS first_source
FROM stored_files f LEFT JOIN prep_manifests ON image_hash = sha256(content)
WHERE NOT EXISTS (SELECT 1 FROM prep_manifests m WHERE m.processed_path = f.path)
GROUP BY ALL
"""
