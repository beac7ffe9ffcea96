"""Captioning queries and caption worker reports."""

from pyspark.sql import DataFrame, SparkSession

from stillroom.core.runtime import new_scratch_path
from stillroom.operators import captioning, manifests, monitoring
from stillroom.plans.stages import caption_manifest
from stillroom.sources.parquet import write_manifest
from stillroom.sources.tables import read_table

_CAPTIONED_COLUMNS = (
    "run_id",
    "source_path",
    "image_id",
    "status",
    "caption",
    "model_backend",
    "model_name",
)


def caption_manifests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the captioning stage with the mock backend."""
    manifest_df = read_table(spark, sf_dir, "prep_manifests")
    path = new_scratch_path(spark, "captioned")
    return caption_manifest(spark, manifest_df, path, "mock").selectExpr(
        *_CAPTIONED_COLUMNS
    )


def caption_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the captioning stage with a backend that reads each file and names its colours. Needs no model weights."""
    return _caption_stored_files(spark, sf_dir, "colours")


def caption_blip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the captioning stage with BLIP, the default pretrained model. It must be available on the executors."""
    return _caption_stored_files(spark, sf_dir, "blip")


def caption_blip2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the captioning stage with BLIP-2, the large pretrained model intended for GPU executors."""
    return _caption_stored_files(spark, sf_dir, "blip2")


def caption_git(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the captioning stage with GIT, the small pretrained model. It must be available on the executors."""
    return _caption_stored_files(spark, sf_dir, "git")


def ensemble_captions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the longer of two models' captions for each image."""
    return captioning.ensemble_captions(
        read_table(spark, sf_dir, "caption_outputs"), "quill", "sable"
    )


def merge_manifests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a manifest with the latest caption and tagging worker outputs for each image."""
    captions_df = read_table(spark, sf_dir, "caption_outputs")
    tags_df = read_table(spark, sf_dir, "tag_outputs")
    return write_manifest(
        manifests.merge_outputs(captions_df, tags_df), new_scratch_path(spark, "merged")
    )


def stage_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean inference time per captioned image for each run and backend."""
    return monitoring.stage_latency(read_table(spark, sf_dir, "caption_outputs"))


def approx_frequent_captions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's most frequent captions, which can indicate placeholder images or a failing model."""
    return monitoring.approx_frequent_captions(
        read_table(spark, sf_dir, "tagged_manifests")
    )


def _caption_stored_files(spark: SparkSession, sf_dir: str, backend: str) -> DataFrame:
    manifest_df = read_table(spark, sf_dir, "prep_manifests")
    files_df = read_table(spark, sf_dir, "stored_files")
    captioned_df = caption_manifest(
        spark, manifest_df, new_scratch_path(spark, "captioned"), backend, files_df
    )
    return captioned_df.selectExpr(*_CAPTIONED_COLUMNS, "processed_path", "error")
