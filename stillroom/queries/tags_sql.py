"""DuckDB reference SQL for ``queries.tags``."""

from stillroom.queries.captions_sql import LATEST_TAGS
from stillroom.queries.common_sql import (
    IS_OK,
    SCORE_LIST,
    TAG_LIST,
    structural_tag_list,
    with_tags,
    deduplicate_list,
)

_MOCK_TAGS = """(
    SELECT image_hash, place, [0.9, 0.82, 0.74][place]::DOUBLE AS score, texts[(place - 1) % len(texts) + 1] AS label
    FROM (SELECT image_hash, unnest([1, 2, 3]) AS place,
                 (SELECT list(label ORDER BY label_id) FROM label_vectors WHERE vocabulary = 'base') AS texts
          FROM (SELECT DISTINCT image_hash FROM prep_manifests)))"""

_DISTINCT_IMAGES = f"""(
    SELECT * FROM prep_manifests WHERE {IS_OK}
    QUALIFY image_hash IS NULL OR row_number() OVER (PARTITION BY image_hash ORDER BY source_path, run_id) = 1)"""

_LABEL_OVERLAP_CTES = f"""
    held AS (
        SELECT image_hash, label, count(*) OVER (PARTITION BY label) AS images
        FROM (SELECT image_hash, unnest({SCORE_LIST}, recursive := true) FROM (
            SELECT * FROM tagged_manifests WHERE {IS_OK} AND image_hash IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY image_hash ORDER BY written_at DESC, source_path, run_id) = 1))
        WHERE score >= 0.15),
    pairs AS (
        SELECT *, both_count / (a_count + b_count - both_count) AS jaccard
        FROM (SELECT a.label AS label_a, b.label AS label_b, count(*) AS both_count,
                     a.images AS a_count, b.images AS b_count
              FROM held a JOIN held b ON a.image_hash = b.image_hash AND a.label < b.label GROUP BY ALL))"""

TAG_MANIFESTS = (
    f"SELECT run_id, source_path, tags, scores FROM {with_tags('prep_manifests')}"
)

TAG_MANIFESTS_MOCK = f"""
SELECT run_id, source_path, tags, scores, 'mock' AS tagging_backend FROM {with_tags("prep_manifests", _MOCK_TAGS)}
"""

MERGE_TAGS = f"""
SELECT run_id, source_path, image_id, {deduplicate_list("listed")} AS tags
FROM (SELECT m.*, coalesce({TAG_LIST}, []) || {structural_tag_list("processed_width", "processed_height")} AS listed
      FROM prep_manifests m LEFT JOIN {LATEST_TAGS} USING (image_id) WHERE {IS_OK})
"""

STRUCTURAL_TAGS = f"""
SELECT run_id, source_path, {structural_tag_list("original_width", "original_height")} AS original_tags,
       {structural_tag_list("processed_width", "processed_height")} AS processed_tags, original_tags != processed_tags AS differs
FROM prep_manifests WHERE {IS_OK}
"""

DEDUP_TAG_REPORT = f"""
SELECT tag, count(*) AS image_count, count(score) AS scored_count, avg(score) AS avg_confidence
FROM (SELECT unnest(tags) AS tag, unnest(scores) AS score FROM {with_tags(_DISTINCT_IMAGES)})
GROUP BY ALL
"""

FILTER_BY_TAGS = f"""
SELECT source_path, versioned_at, run_id, image_hash, parsed AS tags, len(parsed)::INT AS tag_count,
       list_contains(parsed, 'wide') AS has_tag
FROM (SELECT DISTINCT *, {TAG_LIST} AS parsed FROM dataset_rows WHERE {IS_OK})
WHERE has_tag OR tag_count > 3
"""

TAG_STATS = f"""
SELECT tag, count(*) AS image_count, count(score) AS scored_count, avg(score) AS avg_confidence
FROM (SELECT tag, list_filter(scores, lambda pair: pair.label = tag)[1].score AS score
      FROM (SELECT unnest(list_distinct({TAG_LIST})) AS tag, {SCORE_LIST} AS scores
            FROM (SELECT DISTINCT * FROM dataset_rows WHERE {IS_OK})))
GROUP BY ALL
"""

TOP_CONFIDENCE = f"""
SELECT (row_number() OVER (ORDER BY score DESC, image_hash))::INT AS confidence_rank, image_hash, run_id, source_path,
       label AS top_tag, score AS top_score
FROM (SELECT * FROM (SELECT image_hash, run_id, source_path, unnest({SCORE_LIST}, recursive := true)
                     FROM tagged_manifests WHERE {IS_OK} AND image_hash IS NOT NULL)
      WHERE score BETWEEN 0 AND 1
      QUALIFY row_number() OVER (PARTITION BY image_hash ORDER BY score DESC, source_path, run_id, label) = 1)
QUALIFY confidence_rank <= 100
"""

LABEL_OVERLAP = f"WITH {_LABEL_OVERLAP_CTES} SELECT * FROM pairs"

REDUNDANT_LABEL_GROUPS = f"""
WITH RECURSIVE {_LABEL_OVERLAP_CTES},
counts AS (SELECT DISTINCT label, images FROM held),
links AS (SELECT unnest([label_a, label_b]) AS a, unnest([label_b, label_a]) AS b
          FROM pairs WHERE 10 * both_count >= a_count + b_count - both_count),
reach (label, other) AS (
    SELECT label, label FROM counts UNION SELECT label, b FROM reach JOIN links ON a = other)
SELECT own.label, own.images AS image_count, first(other ORDER BY member.images DESC, other) AS keep_label,
       count(*)::INT AS group_size
FROM reach JOIN counts own ON own.label = reach.label JOIN counts member ON member.label = other
GROUP BY ALL
"""
