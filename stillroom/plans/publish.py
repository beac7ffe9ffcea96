"""Publish and read the versioned dataset: ``<root>/dataset/run_id=<id>/`` and ``<root>/lineage/<id>.json``.

The two can't be written in one transaction, so lineage is written last and acts as the run's commit marker.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.runtime import save, temporary_tables
from stillroom.functions import sql
from stillroom.operators.lineage import lineage_records, summarize_runs
from stillroom.operators.manifests import (
    drop_duplicate_images,
    enforce_schema,
    with_run_metadata,
)
from stillroom.sources.parquet import (
    list_partition_folders,
    get_partition_values,
    read_manifest,
    read_partitions,
    write_partitions,
)
from stillroom.sources.records import (
    read_record_files,
    read_records,
    withdraw_records,
    write_records,
)


def dataset_path(root: str) -> str:
    """Return the path of the partitioned dataset."""
    return storage.join(root, "dataset")


def lineage_path(root: str) -> str:
    """Return the path of the lineage folder."""
    return storage.join(root, "lineage")


@temporary_tables()
def version_dataset(
    spark: SparkSession,
    manifest: str | DataFrame,
    root: str,
    run_id: str | None = None,
    settings: str | DataFrame | None = None,
    input_manifest: str | None = None,
    mode: str = "replace",
    files: int | None = None,
) -> DataFrame:
    """Publish a tagged manifest as ``run_id``, or under the run ids of its rows, and return those runs.

    Each run overwrites the existing partition with the same id, so retries are idempotent. Other runs are untouched.
    In ``"append"`` mode, existing rows are kept as history and the lineage counts only the new rows. ``files``
    is the number of output files for each run's new rows. ``settings`` and ``input_manifest`` are recorded in the
    lineage; see ``lineage_records``.
    """
    if mode not in ("replace", "append") or (files is not None and files < 1):
        raise ValueError(
            f"Give the mode 'replace' or 'append' and a positive file count, not {mode!r} and {files}"
        )
    df = read_manifest(spark, manifest)
    if run_id is not None:
        if df.isEmpty():
            raise ValueError(f"Run {run_id!r} has no rows to publish")
        df = with_run_metadata(df, run_id=run_id)
        run_ids = {run_id}
    else:
        run_ids = (
            get_partition_values(df)
            if list_partition_folders(spark, dataset_path(root))
            else None
        )
    prepared = prepare_for_publish(df)
    if mode == "append":
        prepared = save(prepared)
    else:
        withdraw_records(spark, lineage_path(root), run_ids or ())
    replace_mode = "nothing" if mode == "append" else "same"
    write_partitions(
        prepared,
        dataset_path(root),
        replace=replace_mode,
        regroup=run_id is None,
        files=files,
    )
    published = read_partitions(spark, dataset_path(root), prepared.schema, run_ids)
    manifest_path = input_manifest or (manifest if isinstance(manifest, str) else None)
    write_lineage(
        prepared if mode == "append" else published, root, manifest_path, settings
    )
    return published


def prepare_for_publish(manifests: DataFrame) -> DataFrame:
    """Apply the dataset's types and run metadata to manifest rows, and deduplicate images within each run."""
    return drop_duplicate_images(with_dataset_types(manifests))


def with_dataset_types(manifests: DataFrame) -> DataFrame:
    """Apply ``enforce_schema`` to required and any optional dataset columns present, so all runs read as one table."""
    column_names = {*schemas.REQUIRED.names, *manifests.columns}
    return enforce_schema(
        manifests,
        StructType([field for field in schemas.DATASET if field.name in column_names]),
    )


def write_lineage(
    published: DataFrame,
    root: str,
    input_manifest: str | None = None,
    settings: str | DataFrame | None = None,
) -> None:
    """Write a lineage record for each run in ``published``, overwriting any existing one."""
    write_records(
        lineage_records(published, input_manifest, settings), lineage_path(root)
    )


def read_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Read all lineage records into one DataFrame."""
    return read_records(spark, lineage_path(root), schemas.LINEAGE)


def read_version(
    spark: SparkSession,
    root: str,
    run_id: str | None = None,
    backend: str | None = None,
    partition_cols: Sequence[str] = ("run_id",),
    schema: StructType | None = schemas.DATASET,
) -> DataFrame:
    """Read the dataset, optionally filtered by run or caption backend. ``schema=None`` also reads extra columns."""
    df = read_partitions(
        spark,
        dataset_path(root),
        schema,
        None if run_id is None else {run_id},
        partition_cols,
    )
    return df if backend is None else df.where(f"model_backend = {sql.text(backend)}")


def run_summary(
    spark: SparkSession, root: str, run_id: str, image_count: int | None = None
) -> DataFrame:
    """Return one row with a run's input count, output locations, status and completion time."""
    count = "NULL" if image_count is None else image_count
    run = spark.sql(
        f"SELECT {sql.text(run_id)} AS run_id, bigint({count}) AS image_count"
    )
    return summarize_runs(
        run,
        read_record_files(spark, lineage_path(root)),
        dataset_path(root),
        lineage_path(root),
    )


def require_success(spark: SparkSession, root: str, run_id: str) -> None:
    """Raise ``RuntimeError`` unless the run finished and processed at least one image successfully."""
    status = run_summary(spark, root, run_id).first().status
    if status != "SUCCESS":
        raise RuntimeError(
            f"Run {run_id!r} is {status}: it has no successfully processed image on record"
        )
