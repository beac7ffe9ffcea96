"""DuckDB reference SQL for the queries in ``queries.captions`` that have exact results."""

from stillroom.queries.common_sql import MOCK_CAPTION

_IS_LATEST = (
    "row_number() OVER (PARTITION BY {} ORDER BY finished_at DESC, output_id DESC) = 1"
)
LATEST_CAPTIONS = (
    f"(SELECT * FROM caption_outputs QUALIFY {_IS_LATEST.format('image_id')})"
)
LATEST_TAGS = f"(SELECT * FROM tag_outputs QUALIFY {_IS_LATEST.format('image_id')})"

CAPTION_MANIFESTS = f"""
SELECT run_id, source_path, image_id, status, {MOCK_CAPTION} AS caption, 'mock' AS model_backend, 'mock' AS model_name
FROM prep_manifests
"""

ENSEMBLE_CAPTIONS = f"""
WITH outputs AS (SELECT * FROM caption_outputs WHERE model_backend IN ('quill', 'sable')),
offered AS (
    SELECT image_id, model_backend, model_name, trim(caption, ' ' || chr(9) || chr(10) || chr(13)) AS offer
    FROM outputs WHERE caption IS NOT NULL QUALIFY {_IS_LATEST.format("image_id, model_backend")})
SELECT image_id, offer AS caption, model_backend AS chosen_backend, model_name,
       (count(offer) OVER (PARTITION BY image_id))::INT AS offers
FROM (SELECT DISTINCT image_id FROM outputs) LEFT JOIN offered USING (image_id)
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY length(offer) DESC, model_backend) = 1
"""

MERGE_MANIFESTS = f"""
SELECT image_id,
       CASE WHEN t.output_id IS NULL THEN 'caption_only' WHEN c.output_id IS NULL THEN 'tags_only'
            ELSE 'both' END AS sides,
       caption, model_backend, model_name, tags, tag_scores, tagging_backend
FROM {LATEST_CAPTIONS} c FULL JOIN {LATEST_TAGS} t USING (image_id)
"""

STAGE_LATENCY = """
SELECT run_id, model_backend, count(*) AS batch_count, sum(ms)::BIGINT AS elapsed_ms, sum(n)::BIGINT AS captioned,
       (sum(ms) // greatest(sum(n), 1))::BIGINT AS caption_duration_ms
FROM (SELECT run_id, model_backend, batch_id, coalesce(max(batch_ms), 0) AS ms,
             count(DISTINCT output_id) FILTER (caption IS NOT NULL) AS n
      FROM caption_outputs GROUP BY ALL)
GROUP BY ALL
"""
