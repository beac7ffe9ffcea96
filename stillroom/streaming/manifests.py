"""Tables maintained from a stream of tagged manifest rows, tolerating late and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.relational import with_columns, aggregate_by
from stillroom.functions.runs import IS_OK_IMAGE
from stillroom.operators.manifests import count_copies
from stillroom.plans.maintenance import SNAPSHOT_FIELDS
from stillroom.plans.publish import dataset_path, with_dataset_types, write_lineage
from stillroom.sources.changes import MergeOnReadTable
from stillroom.sources.parquet import (
    get_partition_values,
    read_partitions,
    write_partitions,
)
from stillroom.streaming.deliveries import for_each_batch

LIVE_SNAPSHOT_SCHEMA = schemas.columns(
    image_hash=schemas.TEXT,
    first_seen_at=schemas.TIME,
    last_seen_at=schemas.TIME,
    **dict.fromkeys(SNAPSHOT_FIELDS, schemas.TEXT),
)


def stream_version_runs(
    manifests: DataFrame,
    root: str,
    checkpoint: str,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain the deduplicated dataset and its lineage, with each row's occurrence count in ``copies``.

    A later row can supersede a published one, so all rows are logged under ``received`` and the runs affected by
    a micro-batch are republished from the log. Rows logged twice by a replay are counted once.

    Set ``buckets`` for large runs that span many micro-batches. Each run is then subpartitioned by image hash
    into that many buckets, and only the affected buckets are read and rewritten. The bucket count is fixed for
    the lifetime of the dataset, and no other job may write to that dataset.
    """
    log_path = storage.join(root, "received")
    partition_cols = ("run_id", "bucket") if buckets else ("run_id",)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        run_ids = get_partition_values(batch_df)
        if buckets:
            batch_df = with_columns(
                batch_df,
                bucket=f"string(pmod(xxhash64(coalesce(image_hash, source_path)), {buckets}))",
            )
        write_partitions(batch_df, log_path, partition_cols, replace="nothing")
        received = read_partitions(
            spark, log_path, batch_df.schema, run_ids, partition_cols
        )
        if buckets:
            received = received.where(
                received["bucket"].isin(get_partition_values(batch_df, "bucket"))
            )
        deduped = count_copies(with_dataset_types(received))
        write_partitions(
            deduped,
            dataset_path(root),
            partition_cols,
            regroup=len(run_ids) * (buckets or 1) > 1,
        )
        write_lineage(
            read_partitions(spark, dataset_path(root), deduped.schema, run_ids),
            root,
            log_path + "/run_id={run_id}",
        )

    return for_each_batch(manifests, publish_batch, checkpoint, interval)


def stream_latest_snapshot(
    manifests: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per image with its latest caption and tags and its first-seen and last-seen timestamps.

    The stored table is the only state. The merge uses only min and max aggregates, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = with_columns(
            batch_df.where(IS_OK_IMAGE),
            first_seen_at="written_at",
            last_seen_at="written_at",
        )
        MergeOnReadTable(LIVE_SNAPSHOT_SCHEMA, _aggregate_latest_per_image).merge(
            updates, path
        )

    return for_each_batch(manifests, upsert_batch, checkpoint, interval)


def read_live_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``stream_latest_snapshot``."""
    return MergeOnReadTable(LIVE_SNAPSHOT_SCHEMA, _aggregate_latest_per_image).read(
        spark, path
    )


def _aggregate_latest_per_image(sightings: DataFrame) -> DataFrame:
    other_cols = ", ".join(
        field for field in SNAPSHOT_FIELDS if field not in ("source_path", "run_id")
    )
    latest_expr = (
        f"min(struct(-unix_micros(last_seen_at), source_path, run_id, {other_cols}))"
    )
    return aggregate_by(
        sightings,
        ["image_hash"],
        "min(first_seen_at) AS first_seen_at",
        "max(last_seen_at) AS last_seen_at",
        *(f"{latest_expr}.{field} AS {field}" for field in SNAPSHOT_FIELDS),
        "max(batch) AS batch",
    )
