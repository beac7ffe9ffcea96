"""Transform, validate, merge and deduplicate manifests, which have one row per run and source file."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stillroom import schemas
from stillroom.core.relational import (
    with_columns,
    first_per_key,
    skew_join,
    skew_join_where,
    aggregate_by,
)
from stillroom.functions import json_text, sql
from stillroom.functions.runs import IS_OK

_FILE_ORDER = "source_path, run_id"
_LATEST_OUTPUT_ORDER = "finished_at DESC, output_id DESC"


def where_ok(manifest: DataFrame) -> DataFrame:
    """Return the rows that were processed successfully."""
    return manifest.where(IS_OK)


def with_run_metadata(manifest: DataFrame, **constants: str | None) -> DataFrame:
    """Set constant string columns, such as the run id and model names."""
    return with_columns(
        manifest, **{name: sql.text(value) for name, value in constants.items()}
    )


def distinct_files(manifests: DataFrame, *columns: str) -> DataFrame:
    """Select the manifest key and the given columns, dropping duplicate rows from repeated deliveries."""
    return manifests.selectExpr("run_id", "source_path", *columns).distinct()


def enforce_schema(
    manifest: DataFrame, required_schema: StructType = schemas.REQUIRED
) -> DataFrame:
    """Cast required columns to their types, add missing ones as nulls, and set ``versioned_at`` to the current time.

    Integer casts truncate toward zero, and values that can't be cast become null. Extra columns are preserved.
    """
    manifest = tags_to_json(manifest)
    actual_types = {field.name: field.dataType for field in manifest.schema}
    casts = {}
    for field in required_schema:
        value = sql.name(field.name) if field.name in actual_types else "NULL"
        if (actual_types.get(field.name), field.dataType) == (
            schemas.DOUBLE,
            schemas.LONG,
        ):
            # Spark would cast the double 2^63 to the maximum bigint, even though it overflows by one.
            value = f"nullif({value}, {sql.double(2**63)})"
        if actual_types.get(field.name) != field.dataType:
            casts[field.name] = f"try_cast({value} AS {field.dataType.simpleString()})"
    return with_columns(manifest, **casts | {"versioned_at": "current_timestamp()"})


def tags_to_json(manifest: DataFrame) -> DataFrame:
    """Serialise ``tags`` and ``tag_scores`` to JSON strings, the storage format of manifests and the dataset."""
    nested_cols = [
        name
        for name, dtype in manifest.dtypes
        if name in ("tags", "tag_scores") and "<" in dtype
    ]
    return (
        with_columns(manifest, **{name: f"to_json({name})" for name in nested_cols})
        if nested_cols
        else manifest
    )


def tags_from_json(manifest: DataFrame) -> DataFrame:
    """Parse ``tags`` into an array and ``tag_scores`` into a map. Values that don't match these types become null."""
    return with_columns(
        manifest,
        tags=json_text.parse_string_array("tags"),
        tag_scores=json_text.parse_number_object("tag_scores"),
    )


def drop_duplicate_images(
    manifests: DataFrame, within_runs: bool = True, newest_by: str | None = None
) -> DataFrame:
    """Deduplicate by ``image_hash``, keeping every file whose hash is null.

    Keeps the row with the latest ``newest_by``, if given, breaking ties by smallest source path, then run id.
    """
    run_key = "run_id" if within_runs else "if(image_hash IS NULL, run_id, NULL)"
    dedup_keys = f"image_hash, {run_key}, if(image_hash IS NULL, source_path, NULL)"
    return first_per_key(
        manifests,
        dedup_keys,
        f"{newest_by} DESC, {_FILE_ORDER}" if newest_by else _FILE_ORDER,
    )


def mark_first_copies(manifests: DataFrame) -> DataFrame:
    """Add a ``first_copy`` flag that is true for the smallest source path of each hash across all runs."""
    hashed = manifests.where("image_hash IS NOT NULL")
    first_copies = aggregate_by(
        hashed, ["image_hash"], "min(source_path) AS source_path", "true AS first_copy"
    )
    return manifests.join(first_copies, ["image_hash", "source_path"], "left").fillna(
        False, ["first_copy"]
    )


def count_copies(manifests: DataFrame) -> DataFrame:
    """Deduplicate within runs like ``drop_duplicate_images``, adding each group's file count as ``copies``."""
    keyed = with_columns(
        manifests, _image="coalesce('hash ' || image_hash, 'path ' || source_path)"
    )
    # Deduplication and aggregation partition by the same keys, so joining them needs no extra shuffle.
    counts = aggregate_by(
        keyed, ["_image", "run_id"], "count(DISTINCT source_path) AS copies"
    )
    return (
        first_per_key(keyed, "_image, run_id", _FILE_ORDER)
        .join(counts, ["_image", "run_id"], "left")
        .drop("_image")
    )


def duplicate_groups(manifests: DataFrame) -> DataFrame:
    """Return each row that ``drop_duplicate_images`` drops, with its group's retained file and size."""
    # Applying the join's inferred filters up front gives both branches the same plan, so Spark reuses the shuffle.
    hashed = manifests.where(
        "image_hash IS NOT NULL AND run_id IS NOT NULL AND source_path IS NOT NULL"
    )
    files = distinct_files(hashed, "image_hash", "image_id")
    keys = ["run_id", "image_hash"]
    groups = aggregate_by(
        files,
        keys,
        "min(struct(source_path, image_id)) AS kept",
        "count(*) AS group_size",
    )
    members = skew_join(
        files,
        groups.where("group_size > 1"),
        keys,
        "source_path",
        "inner",
        counted=hashed,
    )
    return members.where("source_path != kept.source_path").selectExpr(
        "run_id",
        "source_path",
        "image_hash",
        "kept.source_path AS kept_path",
        "kept.image_id AS kept_image_id",
        "group_size",
    )


def check_manifests(manifests: DataFrame) -> DataFrame:
    """Count violations for each run and data quality rule."""
    scores = f"map_values({json_text.parse_number_object('tag_scores')})"
    row_rules = {
        "unknown_status": "count_if(status IS NULL OR status NOT IN ('ok', 'error'))",
        "bad_tags": f"count_if(NOT {json_text.is_string_array('tags')})",
        "bad_scores": "count_if(out_of_range IS NULL)",
        "score_range": "count_if(out_of_range)",
        "null_id": f"count_if({IS_OK} AND image_id IS NULL)",
        "empty_caption": f"count_if({IS_OK} AND coalesce(caption, '') = '')",
        "no_ok_rows": f"bigint(NOT bool_or({IS_OK}))",
    }
    flagged = with_columns(
        manifests, out_of_range=f"exists({scores}, score -> score < 0 OR score > 1)"
    )
    rule_counts = aggregate_by(
        flagged, ["run_id"], *(f"{expr} AS {rule}" for rule, expr in row_rules.items())
    )
    identifiers = manifests.selectExpr(
        "run_id",
        "stack(2, 'repeated_id', image_id, 'repeated_hash', image_hash) AS (rule, identity)",
    )
    duplicate_counts = aggregate_by(
        identifiers,
        ["run_id", "rule"],
        "count(identity) - count(DISTINCT identity) AS violations",
    )
    report = rule_counts.unpivot("run_id", None, "rule", "violations").unionByName(
        duplicate_counts
    )
    return report.selectExpr("*", "violations = 0 AS passed")


def merge_outputs(captions: DataFrame, tags: DataFrame) -> DataFrame:
    """Full outer join each image's latest caption and tag outputs; ``sides`` indicates which are present."""
    captions = latest_outputs(
        captions, "caption", "model_backend", "model_name", "true AS _captioned"
    )
    tags = latest_outputs(
        tags, "tags", "tag_scores", "tagging_backend", "true AS _tagged"
    )
    sides_expr = "CASE WHEN _captioned AND _tagged THEN 'both' WHEN _captioned THEN 'caption_only' ELSE 'tags_only' END"
    return captions.join(tags, "image_id", "full").selectExpr(
        "image_id", f"{sides_expr} AS sides", "* EXCEPT (image_id, _captioned, _tagged)"
    )


def attach_outputs(
    manifests: DataFrame, captions: DataFrame, tags: DataFrame
) -> DataFrame:
    """Join the latest outputs to successful rows on ``image_id``. Rows without a tag output get empty tags."""
    joined = skew_join_where(
        manifests, IS_OK, merge_outputs(captions, tags), "image_id", "source_path"
    )
    has_tags = "sides IN ('both', 'tags_only')"
    return with_columns(
        joined,
        tags=f"if({has_tags}, tags, '[]')",
        tag_scores=f"if({has_tags}, tag_scores, '{{}}')",
    ).drop("sides")


def latest_outputs(outputs: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from each image's latest worker output."""
    return first_per_key(outputs, "image_id", _LATEST_OUTPUT_ORDER).selectExpr(
        "image_id", *columns
    )
