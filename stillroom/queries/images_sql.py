"""DuckDB reference SQL for the subset of ``queries.images`` expressible in SQL, using one row per pixel byte."""

_IS_VALID_IMAGE = (
    "width > 0 AND height > 0 AND octet_length(pixels) = 3::HUGEINT * width * height"
)

PIXEL_BYTES = f"""(
    SELECT source_path, width, height, i, i // (3 * width) AS y, i // 3 % width AS x, i % 3 AS c,
           ('0x' || digits)::INT AS v
    FROM (SELECT source_path, width, height, unnest(range(octet_length(pixels))) AS i,
                 unnest(regexp_extract_all(hex(pixels), '..')) AS digits
          FROM decoded_images WHERE {_IS_VALID_IMAGE}))"""


def _reflect_index(index: str, size: str) -> str:
    return f"greatest(least(abs({index}), 2 * {size} - 2 - ({index}), {size} - 1), 0)"


def _aggregate_blob(value: str, order: str) -> str:
    return f"unhex(string_agg(printf('%02x', ({value})::INT), '' ORDER BY {order}))"


_NEIGHBOURS = f"""(
    SELECT p.source_path, p.i, p.v, dx, dy, n.v AS neighbour
    FROM (SELECT *, k % 3 - 1 AS dx, k // 3 - 1 AS dy FROM (SELECT *, unnest(range(9)) AS k FROM {PIXEL_BYTES})) p
    JOIN {PIXEL_BYTES} n ON n.source_path = p.source_path AND n.c = p.c
     AND n.x = {_reflect_index("p.x + dx", "p.width")} AND n.y = {_reflect_index("p.y + dy", "p.height")})"""

_SHARPENED = f"""(
    SELECT source_path, {_aggregate_blob("least(greatest(round_even(1.5 * v - 0.5 * blurred, 0), 0), 255)", "i")} AS sharp
    FROM (SELECT source_path, i, v, (sum(neighbour * (2 - abs(dx)) * (2 - abs(dy))) + 8)::INT // 16 AS blurred
          FROM {_NEIGHBOURS} GROUP BY ALL)
    GROUP BY ALL)"""

_VARIANCES = f"""(
    SELECT source_path, (count(*) * sum(edge * edge) - sum(edge) * sum(edge)) / (count(*) * count(*)) AS variance,
           least(variance / 1000, 1) AS quality
    FROM (SELECT source_path, i, sum(neighbour - v) AS edge FROM {_NEIGHBOURS} WHERE abs(dx) + abs(dy) = 1 GROUP BY ALL)
    GROUP BY source_path)"""

SHARPEN_IMAGES = f"""
SELECT source_path, if(sharp IS NULL, NULL, width) AS width, if(sharp IS NULL, NULL, height) AS height, sharp AS pixels
FROM decoded_images LEFT JOIN {_SHARPENED} USING (source_path)
"""

CONVERT_COLORSPACE = f"""
SELECT source_path, colorspace, width, height, channels, pixels
FROM (SELECT source_path, unnest(['RGB', 'GRAY']) AS colorspace FROM decoded_images) LEFT JOIN (
    SELECT source_path, 'RGB' AS colorspace, width, height, 3 AS channels, {_aggregate_blob("v", "y, x, c DESC")} AS pixels
    FROM {PIXEL_BYTES} GROUP BY ALL
    UNION ALL
    SELECT source_path, 'GRAY', width, height, 1, {_aggregate_blob("grey", "y, x")}
    FROM (SELECT source_path, width, height, y, x, (sum(v * [114, 587, 299][c + 1]) + 500) // 1000 AS grey
          FROM {PIXEL_BYTES} GROUP BY ALL)
    GROUP BY ALL) USING (source_path, colorspace)
"""

NORMALIZE_PIXELS = f"""
SELECT source_path, t.width, t.height, tensor
FROM decoded_images LEFT JOIN (
    SELECT source_path, width, height,
           list(((v / 255 - [0.406, 0.456, 0.485][c + 1]) / [0.225, 0.224, 0.229][c + 1])::FLOAT ORDER BY y, x, c DESC)
               AS tensor
    FROM {PIXEL_BYTES} GROUP BY ALL) t USING (source_path)
"""

IMAGE_SHARPNESS = f"""
SELECT source_path, variance AS laplacian_variance, quality AS quality_score, variance < 50 AS blurry
FROM decoded_images LEFT JOIN {_VARIANCES} USING (source_path)
"""

REJECT_BLURRY_IMAGES = f"""
SELECT source_path,
       CASE WHEN variance IS NULL THEN 'error' WHEN variance < 50 THEN 'rejected_blurry' ELSE 'ok' END AS status,
       coalesce(variance BETWEEN 50 AND 100, false) AS sharpened,
       CASE WHEN variance > 100 THEN pixels WHEN variance >= 50 THEN sharp END AS pixels
FROM decoded_images LEFT JOIN {_VARIANCES} USING (source_path) LEFT JOIN {_SHARPENED} USING (source_path)
"""

RUN_QUALITY_SCORES = f"""
SELECT run_id, count(*) AS total_images, count(variance) AS scored_images,
       count(*) FILTER (variance < 50) AS blurry_images, avg(quality) AS avg_quality
FROM decoded_images LEFT JOIN {_VARIANCES} USING (source_path) GROUP BY ALL
"""
