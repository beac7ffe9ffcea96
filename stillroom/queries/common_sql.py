"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

RAW_IMAGE_FILES = r"(SELECT * FROM raw_files WHERE regexp_matches(lower(path), '[^/]\.(jpg|jpeg|png|bmp|tif|tiff|webp)$'))"
RUN_KEY = "left(replace(replace(request_id, ':', '_'), '+', '_'), 64)"
IS_OK = "(status IS NOT DISTINCT FROM 'ok')"
IS_VALID_EMBEDDING = "coalesce(len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64, false)"


def strict_json(text: str, json_type: str) -> str:
    """Build SQL that parses text as JSON of the given type, or yields null.

    Rejects trailing commas and NaN, which DuckDB would otherwise accept.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_invalid_syntax = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    parsed = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = '{json_type}' AND NOT {has_invalid_syntax} THEN {parsed} END"


def json_field(record: str, field: str, sql_type: str = "VARCHAR") -> str:
    """Build SQL that extracts a string field, or an integer field for ``BIGINT``, from a JSON object.

    Uses the last occurrence of a duplicate key and yields null on a type mismatch.
    """
    last_index = f"-list_position(list_reverse(json_keys({record})), '{field}')"
    return f"""CASE WHEN json_type({record}, '$.*')[{last_index}] IN ('{sql_type}', 'U{sql_type}')
                    THEN try_cast(json_extract_string({record}, '$.*')[{last_index}] AS {sql_type}) END"""


TAG_LIST = f"""CASE WHEN list_has_all(['VARCHAR'], json_type({strict_json("tags", "ARRAY")}, '$[*]'))
                    THEN json_extract_string(tags, '$[*]') END"""

# A list of (label, score) structs, keeping the last occurrence of each duplicate key.
SCORE_LIST = f"""
    CASE WHEN list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type({strict_json("tag_scores", "OBJECT")}, '$.*'))
    THEN list_filter(
        list_transform(json_keys(tag_scores),
                       lambda k, i: {{'label': k, 'score': json_extract_string(tag_scores, '$.*')[i]::DOUBLE}}),
        lambda pair, i: NOT list_contains(json_keys(tag_scores)[i + 1:], pair.label)) END"""

MOCK_CAPTION = f"""
    CASE WHEN {IS_OK} THEN
        ['a photograph showing', 'an image depicting', 'a scene featuring'][
            1 + (list_sum(list_transform(string_split(md5(processed_path), ''), lambda d: ('0x' || d)::INT)) % 3)::INT]
        || ' ' || ['a landscape', 'an urban setting', 'various objects', 'natural scenery'][
            1 + ('0x' || right(md5(processed_path), 1))::INT % 4] END"""


def structural_tag_list(width: str, height: str) -> str:
    """Build SQL for an image's list of aspect ratio and resolution tags."""
    return f"""
        CASE WHEN isfinite({width}) AND isfinite({height}) AND {width} > 0 AND {height} > 0 THEN list_filter([
            CASE WHEN {width} / {height} > 1.5 THEN 'wide'
                 WHEN {width} / {height} < 0.67 THEN 'portrait_orientation' ELSE 'square_like' END,
            CASE WHEN greatest({width}, {height}) >= 1024 THEN 'high_res'
                 WHEN greatest({width}, {height}) <= 256 THEN 'low_res' END], lambda tag: tag IS NOT NULL)
        ELSE [] END"""


def deduplicate_list(items: str) -> str:
    """Build SQL that deduplicates a list, keeping the first occurrence of each element."""
    return f"list_filter({items}, lambda item, i: list_position({items}, item) = i)"


def truncate_to_integer(column: str, sql_type: str) -> str:
    """Build SQL that truncates a column toward zero and casts it, yielding null on overflow."""
    return f"try_cast(trunc({column}) AS {sql_type}) AS {column}"


def deduplicated_rows(manifests: str) -> str:
    """Build a subquery that deduplicates manifest rows the same way as publishing."""
    return f"""(SELECT * FROM (SELECT DISTINCT * FROM {manifests})
                QUALIFY image_hash IS NULL OR source_path = min(source_path) OVER (PARTITION BY run_id, image_hash))"""


def cosine(a: str, b: str) -> str:
    """Build SQL for the cosine similarity of two lists, yielding 0 if either is a zero vector."""
    a, b = f"{a}::DOUBLE[]", f"{b}::DOUBLE[]"
    norm_product = (
        f"sqrt(list_inner_product({a}, {a})) * sqrt(list_inner_product({b}, {b}))"
    )
    return f"coalesce(list_inner_product({a}, {b}) / nullif({norm_product}, 0), 0)"


def labels(vocabulary: str) -> str:
    """Build a subquery for the vocabulary's labels that have valid embeddings."""
    return f"(SELECT * FROM label_vectors WHERE vocabulary = '{vocabulary}' AND {IS_VALID_EMBEDDING})"


def cosines(vocabulary: str) -> str:
    """Build a subquery that cross joins valid image and label embeddings and computes their cosine similarity."""
    return f"""(SELECT image_hash, reviewed_label, label_id, label, parent_id,
                       {cosine("i.embedding", "l.embedding")} AS similarity
                FROM (SELECT * FROM image_vectors WHERE {IS_VALID_EMBEDDING}) i JOIN {labels(vocabulary)} l ON true)"""


def probabilities(pairs: str) -> str:
    """Build a subquery that adds the per-image softmax probability and rank to each image-label pair."""
    return f"""(SELECT *,
                       exp(100 * similarity) / sum(exp(100 * similarity)) OVER (PARTITION BY image_hash) AS probability,
                       row_number() OVER (PARTITION BY image_hash ORDER BY similarity DESC, label_id) AS place
                FROM {pairs})"""


def confident_pairs(pairs: str) -> str:
    """Build a subquery for the image-label pairs that meet the rank and confidence thresholds for tagging."""
    return f"""(SELECT *, round(probability, 4) AS score FROM {probabilities(pairs)}
                WHERE place <= 5 AND probability >= 0.15)"""


def with_tags(
    manifests: str, semantic_tags: str = confident_pairs(cosines("base"))
) -> str:
    """Build a subquery that adds ``tags`` and the semantic ``labels`` and ``scores`` to manifest rows."""
    tags = f"coalesce(s.labels, []) || {structural_tag_list('processed_width', 'processed_height')}"
    return f"""(
        SELECT m.*, coalesce(s.labels, []) AS labels, coalesce(s.scores, []) AS scores,
               CASE WHEN {IS_OK} THEN {deduplicate_list(tags)} ELSE [] END AS tags
        FROM {manifests} m LEFT JOIN (
            SELECT image_hash, list(label ORDER BY first_place) AS labels,
                   list(last_score ORDER BY first_place) AS scores
            FROM (SELECT image_hash, label, min(place) AS first_place, arg_max(score, place) AS last_score
                  FROM {semantic_tags} GROUP BY ALL)
            GROUP BY ALL) s ON m.image_hash IS NOT DISTINCT FROM s.image_hash AND {IS_OK})"""
