"""DuckDB SQL reference queries that produce exactly the same results as ``queries.vectors``."""

from stillroom.queries.common_sql import (
    IS_VALID_EMBEDDING,
    confident_pairs,
    cosines,
    labels,
    probabilities,
)
from stillroom.queries.images_sql import PIXEL_BYTES

_CATEGORIES = f"(SELECT * FROM {probabilities(cosines('coarse'))} WHERE place = 1)"
_CHILDREN = f"""(SELECT f.* FROM {cosines("fine")} f
                 JOIN {_CATEGORIES} c ON c.image_hash = f.image_hash AND c.label_id = f.parent_id)"""
_IS_EXAMPLE = f"reviewed_label IN (SELECT label FROM {labels('base')})"
_REVIEWED_COUNT = f"(SELECT count(*) FROM image_vectors WHERE {IS_VALID_EMBEDDING} AND reviewed_label = l.label)"

EMBED_IMAGES_BATCHED = f"""
WITH means AS (
    SELECT source_path, (4 * y // height * 4 + 4 * x // width) * 3 + 2 - c AS element, avg(v) AS mean
    FROM {PIXEL_BYTES} GROUP BY ALL),
vectors AS (
    SELECT source_path, list(coalesce(mean, 0) ORDER BY element) AS vector, sqrt(sum(mean * mean)) AS norm
    FROM (SELECT source_path, unnest(range(48)) AS element FROM (SELECT DISTINCT source_path FROM means))
    LEFT JOIN means USING (source_path, element) GROUP BY ALL)
SELECT source_path, list_transform(vector, lambda x: (x / greatest(norm, 1e-12))::FLOAT) AS embedding,
       if(vector IS NULL, 'unreadable', NULL) AS error
FROM decoded_images LEFT JOIN vectors USING (source_path)
"""

NORMALIZE_VECTORS = f"""
SELECT kind, vector_key, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS norm,
       list_transform(vector, lambda x: (x / greatest(norm, 1e-12))::FLOAT) AS unit_vector
FROM (SELECT kind, vector_key, CASE WHEN {IS_VALID_EMBEDDING} THEN embedding::DOUBLE[] END AS vector
      FROM (SELECT 'image' AS kind, image_hash AS vector_key, embedding FROM image_vectors
            UNION ALL SELECT 'label', label_id::VARCHAR, embedding FROM label_vectors))
"""

LABEL_PROBABILITIES = f"""
SELECT image_hash, label_id, label, similarity, probability FROM {probabilities(cosines("base"))}
"""

TOP_LABELS = f"SELECT image_hash, place::INT AS label_rank, label, score FROM {confident_pairs(cosines('base'))}"

HIERARCHICAL_TAGS = f"""
SELECT image_hash, label AS coarse_label, round(probability, 4) AS coarse_score,
       coalesce(labels, []) AS fine_labels, coalesce(scores, []) AS fine_scores
FROM {_CATEGORIES} LEFT JOIN (
    SELECT image_hash, list(label ORDER BY place) AS labels, list(score ORDER BY place) AS scores
    FROM {confident_pairs(_CHILDREN)} GROUP BY ALL) USING (image_hash)
"""

FLAT_VERSUS_HIERARCHICAL = f"""
SELECT flat.label AS flat_label, tree.label AS tree_label, count(*) AS image_count,
       count(*) / sum(count(*)) OVER () AS share, coalesce(flat.label = tree.label, false) AS agree
FROM (SELECT image_hash FROM image_vectors WHERE {IS_VALID_EMBEDDING})
LEFT JOIN (SELECT * FROM {probabilities(cosines("fine"))} WHERE place = 1) flat USING (image_hash)
LEFT JOIN (SELECT * FROM {probabilities(_CHILDREN)} WHERE place = 1) tree USING (image_hash)
GROUP BY flat.label, tree.label
"""

RETAG_NEW_VOCABULARY = f"""
SELECT image_hash,
       coalesce(list(label ORDER BY label) FILTER (NOT in_old), []) AS added,
       coalesce(list(label ORDER BY label) FILTER (NOT in_new), []) AS removed,
       coalesce(list(label ORDER BY label) FILTER (in_old AND in_new), []) AS kept
FROM (SELECT image_hash, label, bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
      FROM (SELECT *, true AS is_old FROM {confident_pairs(cosines("base"))}
            UNION ALL SELECT *, false FROM {confident_pairs(cosines("revised"))})
      GROUP BY ALL)
GROUP BY image_hash HAVING bool_or(in_old != in_new)
"""

SEARCH_IMAGES = f"""
SELECT label_id, label AS prompt,
       (row_number() OVER (PARTITION BY label_id ORDER BY similarity DESC, image_hash))::INT AS match_rank,
       image_hash, similarity
FROM {cosines("search")} QUALIFY match_rank <= 10
"""

TAGGING_ACCURACY = f"""
SELECT *, correct_count / nullif(tagged_count, 0) AS tag_precision,
       correct_count / nullif(reviewed_count, 0) AS tag_recall
FROM (SELECT l.label, {_REVIEWED_COUNT} AS reviewed_count, count(DISTINCT image_hash) AS tagged_count,
             count(DISTINCT image_hash) FILTER (reviewed_label = l.label) AS correct_count
      FROM (SELECT DISTINCT label FROM {labels("base")}) l
      LEFT JOIN (SELECT * FROM {confident_pairs(cosines("base"))} WHERE {_IS_EXAMPLE}) t ON t.label = l.label
      GROUP BY l.label)
"""

TUNE_LABEL_THRESHOLDS = f"""
WITH trials AS (
    SELECT label_id, label, {_REVIEWED_COUNT} AS positives, unnest(range(1, 100))::INT AS pct
    FROM (SELECT label_id, label FROM {labels("base")}) l),
curves AS (
    SELECT t.label_id, t.label, positives, pct,
           coalesce(2 * count(*) FILTER (reviewed_label = t.label) / nullif(positives + count(image_hash), 0), 0) AS f1
    FROM trials t LEFT JOIN (SELECT * FROM {probabilities(cosines("base"))} WHERE place <= 5 AND {_IS_EXAMPLE}) p
      ON p.label_id = t.label_id AND probability >= pct / 100
    GROUP BY t.label_id, t.label, positives, pct)
SELECT label_id, label, positives, first(pct ORDER BY f1 DESC, pct) AS threshold_pct, max(f1) AS best_f1,
       max(f1) FILTER (pct = 15) AS default_f1
FROM curves GROUP BY ALL
"""
