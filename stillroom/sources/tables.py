"""The service's tables, stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from stillroom import schemas
from stillroom.core import storage

EMBEDDING_DIM = 64

# The service's storage directories, as they appear in the tables' path columns.
RAW_FOLDER = "/raw"
PROCESSED_FOLDER = "/processed"
VERSIONED_FOLDER = "/versioned"

TABLES = {
    "raw_files": schemas.FILES,
    "stored_files": schemas.FILES,
    "decoded_images": schemas.DECODED_IMAGES,
    "prep_manifests": schemas.PREP_MANIFEST,
    "tagged_manifests": schemas.TAGGED_MANIFEST,
    "dataset_rows": schemas.DATASET,
    "image_vectors": schemas.IMAGE_VECTORS,
    "label_vectors": schemas.LABEL_VECTORS,
    "caption_outputs": schemas.CAPTION_OUTPUTS,
    "tag_outputs": schemas.TAG_OUTPUTS,
    "run_requests": schemas.RUN_REQUESTS,
    "lineage_files": schemas.LINEAGE_FILES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        storage.join(folder, f"{name}.parquet")
    )
