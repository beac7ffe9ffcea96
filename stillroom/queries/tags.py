"""Manifest tagging queries and tag reports."""

from pyspark.sql import DataFrame, SparkSession

from stillroom.core.runtime import new_scratch_path
from stillroom.models import COLOUR_NAMES
from stillroom.operators import tag_reports, tagging
from stillroom.operators.manifests import (
    drop_duplicate_images,
    tags_from_json,
    where_ok,
)
from stillroom.plans.stages import tag_manifest
from stillroom.queries.vectors import read_embeddings, read_vocabularies
from stillroom.sources.tables import read_table

_TAGGED_COLUMNS = ("run_id", "source_path", "tags", "map_values(tag_scores) AS scores")


def tag_manifests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the tagging stage, adding zero-shot tags from stored embeddings, then aspect ratio and resolution tags."""
    manifest_df, (vocabulary,) = read_table(
        spark, sf_dir, "prep_manifests"
    ), read_vocabularies(spark, sf_dir, "base")
    path = new_scratch_path(spark, "tagged")
    tagged_df = tag_manifest(
        spark,
        manifest_df,
        path,
        "embeddings",
        vocabulary,
        vectors=read_embeddings(spark, sf_dir),
    )
    return tags_from_json(tagged_df).selectExpr(*_TAGGED_COLUMNS)


def tag_manifests_mock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the tagging stage with the mock backend, producing fixed semantic tags and real structural tags."""
    manifest_df, (vocabulary,) = read_table(
        spark, sf_dir, "prep_manifests"
    ), read_vocabularies(spark, sf_dir, "base")
    tagged_df = tag_manifest(
        spark, manifest_df, new_scratch_path(spark, "tagged"), "mock", vocabulary
    )
    return tags_from_json(tagged_df).selectExpr(*_TAGGED_COLUMNS, "tagging_backend")


def tag_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the tagging stage on the image files, using colour-name encoders that need no model weights."""
    manifest_df = read_table(spark, sf_dir, "prep_manifests")
    files_df = read_table(spark, sf_dir, "stored_files")
    tagged_df = tag_manifest(
        spark,
        manifest_df,
        new_scratch_path(spark, "tagged"),
        "colours",
        COLOUR_NAMES,
        files=files_df,
    )
    return tags_from_json(tagged_df).selectExpr(*_TAGGED_COLUMNS, "error")


def merge_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the tagging worker's labels with aspect ratio and resolution tags for each image with status ``ok``."""
    manifest_df = read_table(spark, sf_dir, "prep_manifests")
    outputs_df = read_table(spark, sf_dir, "tag_outputs")
    return tagging.complete_worker_tags(manifest_df, outputs_df)


def structural_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the aspect ratio and resolution tags for the original and processed dimensions."""
    return tagging.compare_structural_tags(read_table(spark, sf_dir, "prep_manifests"))


def dedup_tag_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distinct image count and mean confidence for each tag."""
    images_df = drop_duplicate_images(
        where_ok(read_table(spark, sf_dir, "prep_manifests")), within_runs=False
    )
    (vocabulary,) = read_vocabularies(spark, sf_dir, "base")
    return tag_reports.tag_counts(
        tagging.tag_images(
            images_df, "embeddings", vocabulary, vectors=read_embeddings(spark, sf_dir)
        )
    )


def filter_by_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return published images that are tagged ``wide`` or have more than three tags."""
    return tag_reports.filter_by_tags(
        read_table(spark, sf_dir, "dataset_rows"), "wide", more_than=3
    )


def tag_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the published image count and mean confidence for each tag."""
    return tag_reports.tag_stats(read_table(spark, sf_dir, "dataset_rows"))


def top_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 images by tag confidence."""
    return tag_reports.top_confidence(read_table(spark, sf_dir, "tagged_manifests"))


def label_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find label pairs that co-occur with high scores, which can indicate redundancy in the vocabulary."""
    return tag_reports.label_overlap(read_table(spark, sf_dir, "tagged_manifests"))


def redundant_label_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group overlapping labels and select a canonical label for each group."""
    return tag_reports.redundant_label_groups(
        read_table(spark, sf_dir, "tagged_manifests")
    )
