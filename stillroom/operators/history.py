"""Cross-run views: the latest state of each image and the change history of images and files."""

from pyspark.sql import DataFrame

from stillroom.core.relational import (
    with_columns,
    first_per_key,
    skew_join,
    broadcast_or_skew_join,
    aggregate_by,
)
from stillroom.core.runtime import save, save_if_large
from stillroom.functions.runs import IS_OK, IS_OK_IMAGE
from stillroom.operators.components import connected_components
from stillroom.operators.manifests import distinct_files


def distinct_rows(dataset: DataFrame, *columns: str) -> DataFrame:
    """Select the key and the given columns from the published dataset, dropping duplicate rows."""
    return dataset.selectExpr("source_path", "versioned_at", *columns).distinct()


def latest_snapshot(df: DataFrame, timestamp_col: str = "versioned_at") -> DataFrame:
    """Return the latest full row for each ``image_hash``, breaking ties by smallest source path, then run id."""
    return first_per_key(
        df.where("image_hash IS NOT NULL"),
        "image_hash",
        f"{timestamp_col} DESC, source_path, run_id",
    )


def diff_runs(dataset: DataFrame) -> DataFrame:
    """Return the files added, removed or changed between the latest writes of consecutive runs.

    Each row is emitted twice: as the new side of its own run's diff and as the old side of the next run's.
    A single shuffle on (run, path) then pairs the two sides.
    """
    # The unpartitioned window only processes one row per run.
    window = "OVER (ORDER BY versioned_at, run_id)"
    runs = aggregate_by(
        dataset.where("run_id IS NOT NULL"),
        ["run_id"],
        "max(versioned_at) AS versioned_at",
    )
    runs = with_columns(
        runs, previous_run=f"lag(run_id) {window}", next_run=f"lead(run_id) {window}"
    )
    diff_sides = broadcast_or_skew_join(
        dataset, runs, ["run_id", "versioned_at"], "source_path", "inner"
    ).selectExpr(
        "source_path",
        "struct(status, image_hash, caption) AS state",
        "stack(2, run_id, previous_run, true, next_run, run_id, false) AS (compared_run, previous_run_id, is_new)",
    )
    paired = aggregate_by(
        diff_sides.where("compared_run IS NOT NULL AND previous_run_id IS NOT NULL"),
        ["source_path", "compared_run AS run_id", "previous_run_id"],
        "max(state) FILTER (WHERE is_new) AS new",
        "max(state) FILTER (WHERE NOT is_new) AS old",
    )
    change = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'removed'
                     WHEN NOT old.status <=> new.status THEN 'status'
                     WHEN NOT old.image_hash <=> new.image_hash THEN 'content'
                     WHEN NOT old.caption <=> new.caption THEN 'caption' END"""
    return paired.selectExpr(
        "run_id",
        "source_path",
        "previous_run_id",
        f"{change} AS change_type",
        "old.image_hash AS old_hash",
        "new.image_hash AS new_hash",
    ).where("change_type IS NOT NULL")


def caption_history(dataset: DataFrame) -> DataFrame:
    """Return each image's caption history as consecutive validity periods (SCD Type 2).

    Rows are first deduplicated to one observation per write, so each image's window partition holds at most
    one row per dataset write, regardless of how many files share its hash.
    """
    captioned = dataset.where(f"{IS_OK_IMAGE} AND caption IS NOT NULL")
    window = "OVER (PARTITION BY image_hash ORDER BY versioned_at)"
    observations = with_columns(
        first_per_key(captioned, "image_hash, versioned_at", "source_path"),
        number=f"row_number() {window}",
        total="count(*) OVER (PARTITION BY image_hash)",
        starts_period=f"NOT caption <=> lag(caption) {window}",
    )
    return observations.where("starts_period").selectExpr(
        "image_hash",
        f"row_number() {window} AS period_no",
        "caption",
        "model_name",
        "versioned_at AS valid_from",
        f"lead(versioned_at) {window} AS valid_to",
        f"coalesce(lead(number) {window}, total + 1) - number AS observations",
    )


def failing_files(manifests: DataFrame, min_streak: int = 2) -> DataFrame:
    """Return source files whose last ``min_streak`` attempts all failed. A file has at most one attempt per run."""
    attempts = with_columns(
        distinct_files(manifests, "written_at", "error", f"{IS_OK} AS ok"),
        in_streak="NOT bool_or(ok) OVER (PARTITION BY source_path ORDER BY written_at DESC, run_id DESC)",
    )
    latest_attempt = "max(struct(written_at, run_id, error))"
    return aggregate_by(
        attempts,
        ["source_path"],
        "count(*) AS attempts",
        "count_if(NOT ok) AS failures",
        "count_if(in_streak) AS streak",
        "min(written_at) FILTER (WHERE in_streak) AS failing_since",
        "max(written_at) FILTER (WHERE ok) AS last_ok_at",
        f"{latest_attempt}.run_id AS last_run_id",
        f"{latest_attempt}.error AS last_error",
    ).where(f"streak >= {min_streak}")


def find_identity_groups(df: DataFrame) -> DataFrame:
    """Group source paths that are transitively linked by shared hashes, tracking an image across all its paths.

    Each path is connected to the smallest path with the same hash, so a hash with n paths produces n edges.
    """
    path_hashes = save(
        df.where(IS_OK_IMAGE).selectExpr("source_path", "image_hash").distinct()
    )
    anchors = aggregate_by(path_hashes, ["image_hash"], "min(source_path) AS anchor")
    edges = save(
        skew_join(path_hashes, anchors, ["image_hash"], "source_path", "inner").drop(
            "image_hash"
        )
    )
    roots = connected_components(edges.toDF("a", "b")).toDF("source_path", "root")
    paths = aggregate_by(
        edges, ["source_path"], "count_if(source_path = anchor) AS hashes"
    )
    members = save_if_large(
        with_columns(
            paths.join(roots, "source_path", "left"),
            group_path="coalesce(root, source_path)",
        )
    )
    group_counts = aggregate_by(
        members, ["group_path"], "count(*) AS path_count", "sum(hashes) AS hash_count"
    )
    members_with_counts = skew_join(
        members, group_counts, ["group_path"], "source_path"
    )
    return members_with_counts.selectExpr(
        "source_path", "group_path", "path_count", "hash_count"
    )


def repair_runs(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows of each run's latest write, and the orphan rows that match no run.

    A null run id is backfilled when exactly one run has the same write timestamp; such rows are flagged ``adopted``.
    """
    writes = (
        dataset.where("run_id IS NOT NULL")
        .selectExpr("run_id", "versioned_at")
        .distinct()
    )
    run_lookup = aggregate_by(
        writes, ["versioned_at"], "if(count(*) = 1, min(run_id), NULL) AS owner"
    )
    orphans = broadcast_or_skew_join(
        dataset.where("run_id IS NULL"), run_lookup, ["versioned_at"], "source_path"
    )
    orphans = with_columns(orphans, run_id="owner", adopted="owner IS NOT NULL").drop(
        "owner"
    )
    assigned_rows = with_columns(
        dataset.where("run_id IS NOT NULL"), adopted="false"
    ).unionByName(orphans.where("adopted"))
    latest_writes = aggregate_by(
        writes, ["run_id"], "max(versioned_at) AS versioned_at"
    )
    latest_rows = broadcast_or_skew_join(
        assigned_rows, latest_writes, ["run_id", "versioned_at"], "source_path", "inner"
    )
    return (
        latest_rows.distinct(),
        orphans.where("NOT adopted").drop("adopted").distinct(),
    )
