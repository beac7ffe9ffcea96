"""Explicit schemas for the tables that the jobs read and write. No schema inference is used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()
VECTOR = ArrayType(FloatType())
TAG_LIST = ArrayType(TEXT)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Merge base schemas and named columns. A duplicate column keeps its first position and takes the last type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | column_types
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCORED_TAGS = ArrayType(columns(label=TEXT, score=DOUBLE))

FILE_LISTING = columns(path=TEXT, modified_at=TIME, length=LONG)
FILES = columns(FILE_LISTING, content=BINARY)
DECODED_IMAGES = columns(
    source_path=TEXT, run_id=TEXT, width=INT, height=INT, pixels=BINARY
)

# Numeric columns in stored manifests are doubles because their writers widen integers.
PREP_MANIFEST = columns(
    source_path=TEXT,
    run_id=TEXT,
    image_id=TEXT,
    processed_path=TEXT,
    original_width=DOUBLE,
    original_height=DOUBLE,
    processed_width=DOUBLE,
    processed_height=DOUBLE,
    file_size_bytes=DOUBLE,
    image_hash=TEXT,
    pipeline_version=TEXT,
    status=TEXT,
    error=TEXT,
    processing_duration_ms=DOUBLE,
)
CAPTION_COLUMNS = columns(
    caption=TEXT, model_backend=TEXT, model_name=TEXT, caption_duration_ms=LONG
)
TAG_COLUMNS = columns(
    tags=TEXT, tag_scores=TEXT, tagging_backend=TEXT, tagging_duration_ms=LONG
)
TAGGED_MANIFEST = columns(PREP_MANIFEST, CAPTION_COLUMNS, TAG_COLUMNS, written_at=TIME)

# The manifest written by this library's own stages.
SAVED_MANIFEST = columns(
    PREP_MANIFEST,
    CAPTION_COLUMNS,
    TAG_COLUMNS,
    original_width=INT,
    original_height=INT,
    processed_width=INT,
    processed_height=INT,
    file_size_bytes=LONG,
    processing_duration_ms=LONG,
    pixel_sha256=TEXT,
)

# The 15 columns required in every published row, with their types.
REQUIRED = columns(
    image_id=TEXT,
    source_path=TEXT,
    processed_path=TEXT,
    caption=TEXT,
    tags=TEXT,
    tag_scores=TEXT,
    model_backend=TEXT,
    model_name=TEXT,
    pipeline_version=TEXT,
    run_id=TEXT,
    image_hash=TEXT,
    processed_width=INT,
    processed_height=INT,
    file_size_bytes=LONG,
    status=TEXT,
)
DATASET = columns(
    PREP_MANIFEST, CAPTION_COLUMNS, TAG_COLUMNS, REQUIRED, versioned_at=TIME
)

# The fields of a run's lineage record.
LINEAGE = columns(
    run_id=TEXT,
    pipeline_version=TEXT,
    timestamp=TIME,
    captioning_backend=TEXT,
    model_name=TEXT,
    tagging_backend=TEXT,
    input_manifest=TEXT,
    total_images=LONG,
    ok_count=LONG,
    error_count=LONG,
    config_hash=TEXT,
)

# The metadata fields exported as JSON alongside the dataset.
SIDECAR = columns(
    image_id=TEXT,
    source_path=TEXT,
    processed_path=TEXT,
    caption=TEXT,
    tags=TAG_LIST,
    model_backend=TEXT,
    model_name=TEXT,
    pipeline_version=TEXT,
    run_id=TEXT,
    timestamp=TIME,
    image_hash=TEXT,
    width=INT,
    height=INT,
    file_size_bytes=LONG,
    processing_duration_ms=DOUBLE,
)

IMAGE_VECTORS = columns(
    image_hash=TEXT, embedding=VECTOR, reviewed_label=TEXT, encoded_at=TIME
)
LABEL_VECTORS = columns(
    label_id=LONG, vocabulary=TEXT, label=TEXT, parent_id=LONG, embedding=VECTOR
)
CAPTION_OUTPUTS = columns(
    output_id=LONG,
    image_id=TEXT,
    run_id=TEXT,
    model_backend=TEXT,
    model_name=TEXT,
    caption=TEXT,
    batch_id=LONG,
    batch_ms=LONG,
    finished_at=TIME,
)
TAG_OUTPUTS = columns(
    output_id=LONG,
    image_id=TEXT,
    run_id=TEXT,
    tagging_backend=TEXT,
    tags=TEXT,
    tag_scores=TEXT,
    finished_at=TIME,
)
RUN_REQUESTS = columns(
    request_id=TEXT, requested_at=TIME, raw_images_dir=TEXT, settings=TEXT
)
LINEAGE_FILES = columns(run_id=TEXT, modified_at=TIME, body=TEXT)
