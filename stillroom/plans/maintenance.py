"""Jobs that rewrite or export a published dataset without modifying their input."""

from pyspark.sql import DataFrame, SparkSession

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.relational import with_columns, first_per_key
from stillroom.functions import json_text, sql
from stillroom.functions.runs import IS_OK
from stillroom.functions.tags import NO_TAGS
from stillroom.operators.history import latest_snapshot, repair_runs
from stillroom.plans.publish import dataset_path
from stillroom.sources.changes import MergeOnReadTable
from stillroom.sources.parquet import read_partitions, write_manifest, write_partitions
from stillroom.sources.records import JSON_OPTIONS

SNAPSHOT_FIELDS = ("run_id", "source_path", "caption", "tags", "model_name")
SNAPSHOT = schemas.columns(
    image_hash=schemas.TEXT,
    updated_at=schemas.TIME,
    **dict.fromkeys(SNAPSHOT_FIELDS, schemas.TEXT),
)
_SNAPSHOT_TABLE = MergeOnReadTable(
    SNAPSHOT, lambda df: first_per_key(df, "image_hash", "updated_at DESC, batch")
)


def repair_dataset(dataset: DataFrame, root: str) -> DataFrame:
    """Write the dataset under ``root`` without duplicates from retries. Rows with no run id go to ``quarantine``."""
    repaired, quarantined = repair_runs(dataset)
    write_manifest(quarantined, storage.join(root, "quarantine"))
    write_partitions(repaired, dataset_path(root))
    return read_partitions(dataset.sparkSession, dataset_path(root), repaired.schema)


def migrate_tag_columns(dataset: DataFrame, root: str) -> DataFrame:
    """Write the dataset under ``root`` with tags as an array and scores as a map instead of JSON strings.

    Rows that fail to parse are flagged ``damaged`` and keep the raw JSON in ``tags_text`` and ``tag_scores_text``.
    """
    parsed = with_columns(
        dataset.distinct(),
        tags_text="tags",
        tag_scores_text="tag_scores",
        tags=json_text.parse_string_array("tags"),
        tag_scores=json_text.parse_number_object("tag_scores"),
    )
    is_malformed = "tags IS NULL OR tag_scores IS NULL"
    migrated = with_columns(
        parsed,
        damaged=is_malformed,
        tags_text=f"if({is_malformed}, tags_text, NULL)",
        tag_scores_text=f"if({is_malformed}, tag_scores_text, NULL)",
    )
    write_partitions(migrated, dataset_path(root))
    return read_partitions(dataset.sparkSession, dataset_path(root), migrated.schema)


def export_sidecar(dataset: DataFrame, path: str) -> None:
    """Export row metadata as JSON Lines partitioned by run, overwriting any previous export of those runs."""
    column_exprs = {
        "tags": f"coalesce({json_text.parse_string_array('tags')}, {NO_TAGS})",
        "timestamp": "versioned_at",
        "width": "processed_width",
        "height": "processed_height",
        "processing_duration_ms": f"if({sql.is_finite('processing_duration_ms')}, processing_duration_ms, NULL)",
    }
    fields = (
        f"{column_exprs.get(name, name)} AS {name}" for name in schemas.SIDECAR.names
    )
    # Partition by a copy of run_id so that each JSON record still contains its run id.
    records = dataset.selectExpr(*fields, "run_id AS run").distinct()
    write_partitions(records, path, ["run"], format="json", **JSON_OPTIONS)


def read_sidecar(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported metadata for all runs."""
    return read_partitions(
        spark, path, schemas.SIDECAR, by=["run"], format="json", **JSON_OPTIONS
    ).drop("run")


def upsert_snapshot(df: DataFrame, path: str, timestamp_col: str) -> None:
    """Upsert ok rows into the snapshot table of the latest record per image, creating it if needed.

    An existing row is replaced only by one with a strictly later ``timestamp_col``, so the upsert is idempotent.
    Each merge writes only the incoming rows; see ``MergeOnReadTable``.
    """
    updates = latest_snapshot(df.where(IS_OK), timestamp_col)
    _SNAPSHOT_TABLE.merge(
        updates.selectExpr(
            "image_hash", f"{timestamp_col} AS updated_at", *SNAPSHOT_FIELDS
        ),
        path,
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``upsert_snapshot``."""
    return _SNAPSHOT_TABLE.read(spark, path)
