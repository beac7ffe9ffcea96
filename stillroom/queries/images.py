"""Queries for image decoding, preprocessing, quality scoring and encoding."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stillroom.core import storage
from stillroom.core.relational import with_columns
from stillroom.core.runtime import new_scratch_path, repartition_if_small
from stillroom.functions import paths
from stillroom.functions.runs import content_hash
from stillroom.functions.tags import structural_tags
from stillroom.imaging.color import to_colorspace
from stillroom.operators import codecs, pixels
from stillroom.operators.inventory import image_files
from stillroom.operators.pixels import IMAGE_COLUMNS
from stillroom.plans import stages
from stillroom.settings import PixelSettings, RunSettings
from stillroom.sources.files import read_contents, write_files
from stillroom.sources.parquet import write_manifest
from stillroom.sources.records import read_records, write_records
from stillroom.sources.tables import read_table

RUN_ID = "run01"


def read_raw_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the path and content of each raw image file."""
    return repartition_if_small(
        image_files(read_table(spark, sf_dir, "raw_files")).selectExpr(
            "path", "content"
        )
    )


def read_decoded_images(
    spark: SparkSession, sf_dir: str, key_column: str = "source_path"
) -> DataFrame:
    """Read the decoded images with the given key column."""
    return repartition_if_small(
        read_table(spark, sf_dir, "decoded_images").selectExpr(
            key_column, *IMAGE_COLUMNS
        )
    )


def decode_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the raw image files, returning error rows for unreadable files."""
    return codecs.decode_images(read_raw_images(spark, sf_dir)).selectExpr(
        "path AS source_path",
        "if(pixels IS NULL, 'error', 'ok') AS status",
        "if(pixels IS NULL, 'unreadable', NULL) AS error",
        *IMAGE_COLUMNS,
        f"if(lossless, {content_hash('pixels')}, NULL) AS lossless_sha256",
    )


def upright_images(files_df: DataFrame) -> DataFrame:
    """Decode and auto-orient images, adding the Exif orientation and structural tags for the corrected dimensions."""
    return codecs.decode_images(files_df, upright=True).selectExpr(
        "path AS source_path",
        "if(pixels IS NULL, 'error', 'ok') AS status",
        "orientation",
        *IMAGE_COLUMNS,
        f"if(lossless, {content_hash('pixels')}, NULL) AS lossless_sha256",
        f"{structural_tags('width', 'height')} AS tags",
    )


def preprocess_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full preprocessing stage, converting each raw image to a cleaned 512x512 JPEG file."""
    files_df = read_table(spark, sf_dir, "raw_files")
    output_dir = new_scratch_path(spark, "processed")
    return stages.preprocess_images(spark, files_df, output_dir, RUN_ID).selectExpr(
        "source_path",
        "run_id",
        "status",
        "error",
        "original_width",
        "original_height",
        "processed_width",
        "processed_height",
        "image_id",
        "processed_path",
        "file_size_bytes",
        "image_hash",
    )


def preprocess_to_png(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the preprocessing stage with sharpening only, writing greyscale PNG files at the original size."""
    pixel_settings = PixelSettings(
        denoise_strength=None,
        equalize_clip=None,
        target_size=None,
        colorspace="GRAY",
        output_format="PNG",
    )
    files_df = read_table(spark, sf_dir, "raw_files")
    output_dir = new_scratch_path(spark, "processed")
    return stages.preprocess_images(
        spark, files_df, output_dir, RUN_ID, RunSettings(pixels=pixel_settings)
    ).selectExpr(
        "source_path",
        "status",
        "processed_width",
        "processed_height",
        "processed_path",
        "image_hash",
        "pixel_sha256 AS grey_sha256",
    )


def denoise_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove sensor noise from each image."""
    return pixels.denoise_images(
        read_decoded_images(spark, sf_dir), outputs=(*IMAGE_COLUMNS, "mean_value")
    )


def sharpen_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sharpen each image with a 3x3 unsharp mask."""
    return pixels.sharpen_images(read_decoded_images(spark, sf_dir))


def equalize_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enhance the local contrast of each image."""
    return pixels.equalize_images(
        read_decoded_images(spark, sf_dir), outputs=(*IMAGE_COLUMNS, "mean_value")
    )


def resize_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize each image to 512x512 and summarise it by its diagonal and mean byte value."""
    return pixels.resize_images(
        read_decoded_images(spark, sf_dir),
        outputs=("width", "height", "diagonal", "mean_value"),
    )


def convert_colorspace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each image to both RGB and greyscale."""
    converted_df = pixels.convert_colorspace(
        read_decoded_images(spark, sf_dir), ("RGB", "GRAY")
    )
    return converted_df.selectExpr(
        "source_path", "colorspace", "width", "height", "channels", "pixels"
    )


def normalize_pixels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each image to a standardised float tensor."""
    return pixels.normalize_pixels(read_decoded_images(spark, sf_dir))


def image_sharpness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each image's sharpness and quality score, and flag blurry images."""
    return pixels.image_sharpness(read_decoded_images(spark, sf_dir))


def reject_blurry_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reject blurry images, sharpen borderline ones and write the resulting manifest."""
    checked_df = write_manifest(
        pixels.apply_sharpness_check(read_decoded_images(spark, sf_dir)),
        new_scratch_path(spark, "gated"),
    )
    return checked_df.selectExpr("source_path", "status", "sharpened", "pixels")


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the average image quality as one JSON record per run, then read the records back."""
    scores_df = pixels.quality_by_run(read_decoded_images(spark, sf_dir, "run_id"))
    output_dir = new_scratch_path(spark, "quality")
    write_records(scores_df, output_dir)
    return read_records(spark, output_dir, scores_df.schema)


def encode_jpeg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each image as JPEG at quality 90.

    Images over the format's limit of 65,500 pixels per side keep their dimensions but have null content.
    """
    return codecs.encode_images(read_decoded_images(spark, sf_dir), "JPEG").drop(
        "encode_error"
    )


def encode_webp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each image as lossless WEBP.

    Images over the format's limit of 16,383 pixels per side have null dimensions and content.
    """
    encoded_df = codecs.encode_images(read_decoded_images(spark, sf_dir), "WEBP")
    dimension_exprs = {
        column: f"if(encode_error IS NULL, {column}, NULL)"
        for column in ("width", "height")
    }
    return with_columns(encoded_df, **dimension_exprs).drop("encode_error")


def write_png_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one PNG file per image, then read the files back and return their metadata."""
    output_dir = new_scratch_path(spark, "png")
    files_df = codecs.encode_images(
        read_decoded_images(spark, sf_dir), "PNG"
    ).selectExpr(
        "source_path",
        f"if(content IS NULL, NULL, {paths.processed_path('source_path', output_dir, 'PNG')}) AS processed_path",
        "content",
    )
    manifest_df = write_manifest(
        write_files(files_df, "processed_path"),
        storage.join(output_dir, "manifest.parquet"),
    )
    stored_df = read_contents(manifest_df, "processed_path").selectExpr(
        "*",
        "bigint(length(content)) AS file_size_bytes",
        f"{content_hash('content')} AS image_hash",
    )
    to_rgb = partial(to_colorspace, colorspace="RGB")
    metadata_df = pixels.transform_images(
        codecs.decode_images(stored_df), [to_rgb], ("width", "height", "pixel_sha256")
    )
    return metadata_df.selectExpr(
        "source_path",
        "written",
        "width",
        "height",
        "pixel_sha256 AS rgb_sha256",
        "processed_path",
        "file_size_bytes",
        "image_hash",
    )
