"""Incremental ingestion and curation of image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.runtime import temporary_tables
from stillroom.operators.inventory import image_files
from stillroom.plans.curate import curate_files
from stillroom.settings import RunSettings
from stillroom.sources.files import list_files
from stillroom.streaming.deliveries import for_each_batch, read_parquet_stream


def ingest_new_images(
    files: DataFrame,
    root: str,
    checkpoint: str,
    settings: RunSettings = RunSettings(),
    name: str = "delivery",
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each micro-batch of a file stream as the run ``<name>-<batch_id>``.

    The ``content`` column is optional. A replayed batch gets the same run ID and resumes that run, so
    nothing is processed or published twice.
    """

    def curate_batch(batch_df: DataFrame, batch_id: int) -> None:
        images = image_files(batch_df)
        if not images.isEmpty():
            curate_files(images, root, f"{name}-{batch_id:06d}", settings, resume=True)

    return for_each_batch(files, curate_batch, checkpoint, interval)


@temporary_tables()
def ingest_folder(
    spark: SparkSession,
    raw_folder: str,
    root: str,
    checkpoint: str,
    settings: RunSettings = RunSettings(),
    name: str = "delivery",
) -> None:
    """Curate the image files added or modified under ``raw_folder`` since the last call.

    New listing entries are appended to a log in the checkpoint directory, which serves as the streaming source.
    """
    log_path = storage.join(storage.qualify_path(spark, checkpoint), "arrivals")
    new_files = image_files(list_files(spark, raw_folder))
    if storage.exists(log_path):
        new_files = new_files.join(
            spark.read.schema(schemas.FILE_LISTING).parquet(log_path),
            new_files.columns,
            "left_anti",
        )
    new_files.write.parquet(log_path, mode="append")
    stream = read_parquet_stream(spark, log_path, schemas.FILE_LISTING)
    ingest_new_images(
        stream, root, storage.join(checkpoint, "stream"), settings, name
    ).awaitTermination()
