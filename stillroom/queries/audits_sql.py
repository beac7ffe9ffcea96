"""DuckDB reference queries for the exact results of ``queries.audits``."""

from stillroom.queries.common_sql import (
    IS_OK,
    SCORE_LIST,
    TAG_LIST,
    json_field,
    strict_json,
)
from stillroom.queries.files_sql import VALIDATE_INPUTS

_PENDING_MANIFESTS = "(SELECT DISTINCT * FROM tagged_manifests)"
_LINEAGE_RECORDS = f"(SELECT run_id, modified_at, {strict_json('body', 'OBJECT')} AS record FROM lineage_files)"
_COMPARED_FIELDS = (
    "captioning_backend",
    "config_hash",
    "model_name",
    "pipeline_version",
    "tagging_backend",
)

CHECK_MANIFESTS = f"""
SELECT run_id, rule, violations, violations = 0 AS passed FROM (
    SELECT run_id,
           count(*) FILTER (status IS NULL OR status NOT IN ('ok', 'error')) AS unknown_status,
           count(image_id) - count(DISTINCT image_id) AS repeated_id,
           count(image_hash) - count(DISTINCT image_hash) AS repeated_hash,
           count(*) - count(parsed) AS bad_tags,
           count(*) - count(scores) AS bad_scores,
           count(*) FILTER (len(list_filter(scores, lambda pair: pair.score NOT BETWEEN 0 AND 1)) > 0) AS score_range,
           count(*) FILTER ({IS_OK} AND image_id IS NULL) AS null_id,
           count(*) FILTER ({IS_OK} AND (caption IS NULL OR caption = '')) AS empty_caption,
           (count(*) FILTER ({IS_OK}) = 0)::BIGINT AS no_ok_rows
    FROM (SELECT *, {TAG_LIST} AS parsed, {SCORE_LIST} AS scores FROM tagged_manifests) GROUP BY run_id)
UNPIVOT (violations FOR rule IN (unknown_status, repeated_id, repeated_hash, bad_tags, bad_scores, score_range,
                                 null_id, empty_caption, no_ok_rows))
"""

DUPLICATE_GROUPS = f"""
SELECT run_id, source_path, image_hash, first_value(source_path) OVER copies AS kept_path,
       first_value(image_id) OVER copies AS kept_image_id, count(*) OVER (PARTITION BY run_id, image_hash) AS group_size
FROM {_PENDING_MANIFESTS} WHERE image_hash IS NOT NULL
WINDOW copies AS (PARTITION BY run_id, image_hash ORDER BY source_path)
QUALIFY source_path != kept_path
"""

DEDUP_LATEST = f"""
SELECT run_id, source_path, image_hash, written_at, status, caption, tags FROM {_PENDING_MANIFESTS}
QUALIFY image_hash IS NULL
     OR row_number() OVER (PARTITION BY image_hash ORDER BY written_at DESC, source_path, run_id) = 1
"""

RUN_STATS = f"""
SELECT ['run_collection', 'run', 'collection', 'all'][grouping(run_id, collection) + 1] AS grain, run_id, collection,
       count(*) AS total_images, count(*) FILTER ({IS_OK}) AS ok_count, count(*) FILTER (NOT {IS_OK}) AS error_count,
       count(*) FILTER (NOT {IS_OK}) / nullif(count(*), 0) AS error_rate
FROM (SELECT *, regexp_extract(source_path, '^/raw/([^/]+)/', 1) AS collection FROM {_PENDING_MANIFESTS})
GROUP BY CUBE (run_id, collection)
"""

FAILING_FILES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY written_at, run_id) AS n FROM {_PENDING_MANIFESTS}),
marked AS (
    SELECT *, coalesce(max(n) FILTER ({IS_OK}) OVER (PARTITION BY source_path), 0) AS last_ok FROM numbered)
SELECT source_path, count(*) AS attempts, count(*) FILTER (NOT {IS_OK}) AS failures, max(n - last_ok) AS streak,
       max(written_at) FILTER (n = last_ok + 1) AS failing_since, max(written_at) FILTER (n = last_ok) AS last_ok_at,
       last(run_id ORDER BY n) AS last_run_id, last(error ORDER BY n) AS last_error
FROM marked GROUP BY source_path HAVING streak >= 2
"""

LATEST_SNAPSHOT = """
SELECT image_hash, versioned_at, run_id, source_path, image_id, status, caption, tags, model_name
FROM dataset_rows WHERE image_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_hash ORDER BY versioned_at DESC, source_path) = 1
"""

DIFF_RUNS = """
WITH content AS (
    SELECT *, dense_rank() OVER (ORDER BY versioned_at, run_id) AS n
    FROM (SELECT DISTINCT * FROM dataset_rows WHERE run_id IS NOT NULL
          QUALIFY versioned_at = max(versioned_at) OVER (PARTITION BY run_id))),
runs AS (SELECT DISTINCT n, run_id FROM content)
SELECT this.run_id, coalesce(a.source_path, b.source_path) AS source_path, prior.run_id AS previous_run_id,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
            WHEN a.status IS DISTINCT FROM b.status THEN 'status'
            WHEN a.image_hash IS DISTINCT FROM b.image_hash THEN 'content'
            WHEN a.caption IS DISTINCT FROM b.caption THEN 'caption' END AS change_type,
       a.image_hash AS old_hash, b.image_hash AS new_hash
FROM content a FULL JOIN content b ON b.n = a.n + 1 AND a.source_path = b.source_path
JOIN runs this ON this.n = coalesce(b.n, a.n + 1) JOIN runs prior ON prior.n = this.n - 1
WHERE change_type IS NOT NULL
"""

CAPTION_HISTORY = f"""
WITH seen AS (
    SELECT * FROM dataset_rows WHERE {IS_OK} AND image_hash IS NOT NULL AND caption IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY image_hash, versioned_at ORDER BY source_path) = 1),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY image_hash ORDER BY versioned_at))::INT AS period_no
    FROM (SELECT *,
                 caption IS DISTINCT FROM lag(caption) OVER (PARTITION BY image_hash ORDER BY versioned_at) AS changed
          FROM seen))
SELECT image_hash, period_no, caption, arg_min(model_name, versioned_at) AS model_name, min(versioned_at) AS valid_from,
       lead(min(versioned_at)) OVER (PARTITION BY image_hash ORDER BY period_no) AS valid_to, count(*) AS observations
FROM numbered GROUP BY image_hash, period_no, caption
"""

IMAGE_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT source_path, image_hash
    FROM (SELECT * FROM dataset_rows UNION ALL BY NAME SELECT * FROM tagged_manifests)
    WHERE {IS_OK} AND image_hash IS NOT NULL),
edges AS (
    SELECT unnest(['p' || source_path, 'h' || image_hash]) AS a, unnest(['h' || image_hash, 'p' || source_path]) AS b
    FROM links),
reach (node, origin) AS (
    SELECT 'h' || image_hash, min(source_path) FROM links GROUP BY image_hash
    UNION SELECT b, origin FROM reach JOIN edges ON a = node),
members AS (SELECT node, min(origin) AS group_path FROM reach GROUP BY node)
SELECT substr(node, 2) AS source_path, group_path,
       count(*) FILTER (node LIKE 'p%') OVER (PARTITION BY group_path) AS path_count,
       count(*) FILTER (node LIKE 'h%') OVER (PARTITION BY group_path) AS hash_count
FROM members QUALIFY node LIKE 'p%'
"""

IMAGE_PROVENANCE = f"""
SELECT image_hash, model_name, coalesce({json_field("record", "config_hash")}, 'unknown') AS config_hash,
       count(DISTINCT run_id) AS run_count, count(DISTINCT source_path) AS source_count,
       min(versioned_at) AS first_at, max(versioned_at) AS last_at
FROM dataset_rows LEFT JOIN {_LINEAGE_RECORDS} USING (run_id) WHERE {IS_OK} AND image_hash IS NOT NULL GROUP BY ALL
"""

RECONCILE_LINEAGE = f"""
WITH claims AS (
    SELECT run_id, {json_field("record", "total_images", "BIGINT")} AS claimed_rows,
           {json_field("record", "ok_count", "BIGINT")} AS claimed_ok
    FROM {_LINEAGE_RECORDS} WHERE claimed_rows IS NOT NULL AND claimed_ok IS NOT NULL),
runs AS (
    SELECT run_id, count(body) > 0 AS has_file, count(source_path) AS stored_rows,
           count(*) FILTER ({IS_OK}) AS stored_ok, count(DISTINCT versioned_at) AS attempts
    FROM dataset_rows FULL JOIN lineage_files USING (run_id) GROUP BY ALL)
SELECT run_id,
       CASE WHEN NOT has_file THEN 'no_lineage' WHEN claimed_rows IS NULL THEN 'bad_lineage'
            WHEN stored_rows = 0 AND claimed_rows != 0 THEN 'no_rows' WHEN attempts > 1 THEN 'written_twice'
            WHEN (claimed_rows, claimed_ok) != (stored_rows, stored_ok) THEN 'count_mismatch' END AS problem,
       stored_rows, stored_ok, attempts, claimed_rows, claimed_ok
FROM runs LEFT JOIN claims USING (run_id) WHERE problem IS NOT NULL
"""

COMPARE_RUNS = rf"""
WITH records AS (
    SELECT run_id, {json_field("record", "timestamp")} AS stamp, try_cast(stamp AS TIMESTAMPTZ) AS recorded_at,
           [{", ".join(json_field("record", field) for field in _COMPARED_FIELDS)}] AS own
    FROM {_LINEAGE_RECORDS} WHERE recorded_at IS NOT NULL AND regexp_matches(stamp, '\d\d:\d\d.*(Z|[+-]\d\d(:?\d\d)?)$'))
SELECT run_id, recorded_at, previous_run_id, own[3] AS model_name, own[2] AS config_hash,
       list_filter({list(_COMPARED_FIELDS)}, lambda field, i: prior IS NOT NULL AND own[i] IS DISTINCT FROM prior[i])
           AS changed_fields
FROM (SELECT *, lag(run_id) OVER by_time AS previous_run_id, lag(own) OVER by_time AS prior
      FROM records WINDOW by_time AS (ORDER BY recorded_at, run_id))
"""

SUMMARIZE_RUNS = f"""
SELECT request_id, v.run_id, image_count, CASE WHEN record IS NOT NULL THEN '/versioned/dataset' END AS versioned_to,
       '/versioned/lineage/' || r.run_id || '.json' AS lineage_file,
       CASE WHEN record IS NULL THEN 'INCOMPLETE' WHEN {json_field("record", "ok_count", "BIGINT")} > 0 THEN 'SUCCESS'
            ELSE 'FAILED' END AS status,
       modified_at AS completed_at
FROM ({VALIDATE_INPUTS}) v LEFT JOIN {_LINEAGE_RECORDS} r ON r.run_id = v.run_id AND record IS NOT NULL
"""
