"""Read-only reports on runs, manifests, lineage and image history."""

from pyspark.sql import DataFrame, SparkSession

from stillroom.operators import history, lineage, manifests, monitoring
from stillroom.plans.publish import dataset_path, lineage_path
from stillroom.queries.files import validate_inputs
from stillroom.sources.tables import RAW_FOLDER, VERSIONED_FOLDER, read_table


def check_manifests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations of each data quality rule in each pending run."""
    return manifests.check_manifests(read_table(spark, sf_dir, "tagged_manifests"))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files that publishing would drop as duplicates, each with the file retained instead."""
    return manifests.duplicate_groups(read_table(spark, sf_dir, "tagged_manifests"))


def dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate across pending runs, keeping the latest row per image and all rows with a null hash."""
    pending = read_table(spark, sf_dir, "tagged_manifests")
    deduplicated = manifests.drop_duplicate_images(
        pending, within_runs=False, newest_by="written_at"
    )
    return deduplicated.selectExpr(
        "run_id", "source_path", "image_hash", "written_at", "status", "caption", "tags"
    )


def run_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count images and errors by run and source collection, with subtotals."""
    return monitoring.run_stats(
        read_table(spark, sf_dir, "tagged_manifests"), RAW_FOLDER
    )


def approx_distinct_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the growth in distinct images from run to run."""
    return monitoring.approx_distinct_images(
        read_table(spark, sf_dir, "tagged_manifests")
    )


def approx_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each run's median and tail preprocessing time per image."""
    return monitoring.approx_duration_percentiles(
        read_table(spark, sf_dir, "tagged_manifests")
    )


def failing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List source files that keep failing in consecutive runs."""
    return history.failing_files(read_table(spark, sf_dir, "tagged_manifests"))


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published record for each distinct image."""
    return history.latest_snapshot(
        read_table(spark, sf_dir, "dataset_rows")
    ).selectExpr(
        "image_hash",
        "versioned_at",
        "run_id",
        "source_path",
        "image_id",
        "status",
        "caption",
        "tags",
        "model_name",
    )


def diff_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the changes between each published run and the previous one."""
    return history.diff_runs(read_table(spark, sf_dir, "dataset_rows"))


def caption_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when each image's caption changed and which model produced it."""
    return history.caption_history(read_table(spark, sf_dir, "dataset_rows"))


def image_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve image identity across renames, copies and edits in published and pending runs."""
    published, pending = (
        read_table(spark, sf_dir, name).selectExpr(
            "source_path", "image_hash", "status"
        )
        for name in ("dataset_rows", "tagged_manifests")
    )
    return history.find_identity_groups(published.union(pending))


def image_provenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the models and configurations that processed each published image."""
    dataset = read_table(spark, sf_dir, "dataset_rows")
    records = read_table(spark, sf_dir, "lineage_files")
    return lineage.image_provenance(dataset, records)


def reconcile_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs that are incomplete, written twice or purged, or that have a corrupt lineage record."""
    dataset = read_table(spark, sf_dir, "dataset_rows")
    records = read_table(spark, sf_dir, "lineage_files")
    return lineage.reconcile_lineage(dataset, records)


def compare_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report model, version and configuration changes between runs."""
    return lineage.compare_runs(read_table(spark, sf_dir, "lineage_files"))


def summarize_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each requested run's input count, output locations, status and completion time."""
    inputs = validate_inputs(spark, sf_dir).selectExpr(
        "request_id", "run_id", "image_count"
    )
    records = read_table(spark, sf_dir, "lineage_files")
    return lineage.summarize_runs(
        inputs, records, dataset_path(VERSIONED_FOLDER), lineage_path(VERSIONED_FOLDER)
    )
