"""Queries for image embedding, zero-shot scoring, similarity search and training on reviewed images."""

from pyspark.sql import DataFrame, SparkSession

from stillroom import models
from stillroom.core.relational import with_columns
from stillroom.core.runtime import new_scratch_path
from stillroom.functions import sql
from stillroom.operators import clustering, inference, learning, search, zero_shot
from stillroom.operators.vocabulary import Vocabulary, load_vocabularies
from stillroom.plans.classifier import load_classifier, save_classifier
from stillroom.plans.search_index import build_index, search_index
from stillroom.queries.images import read_decoded_images
from stillroom.sources.tables import EMBEDDING_DIM, read_table


def read_vocabularies(
    spark: SparkSession, sf_dir: str, *names: str
) -> list[Vocabulary]:
    """Load the named vocabularies from the label table."""
    return load_vocabularies(
        read_table(spark, sf_dir, "label_vectors"), names, EMBEDDING_DIM
    )


def read_embeddings(
    spark: SparkSession, sf_dir: str, key_column: str = "image_hash"
) -> DataFrame:
    """Read the stored image embeddings with the given key column."""
    return read_table(spark, sf_dir, "image_vectors").selectExpr(
        key_column, "embedding"
    )


def embed_images_batched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each image as a unit vector using the model-free colour-grid encoder."""
    embeddings_df = inference.embed_images(
        read_decoded_images(spark, sf_dir), models.colour_grid()
    )
    return embeddings_df.selectExpr("source_path", "embedding", "model_error AS error")


def embed_stored_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each processed file with the colour-grid encoder. Unreadable files get a null embedding."""
    embeddings_df = inference.embed_files(
        read_table(spark, sf_dir, "stored_files"), models.colour_grid()
    )
    return embeddings_df.selectExpr("path", "embedding", "model_error AS error")


def embed_with_clip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed the processed files and label texts as unit vectors with CLIP, which must be available on the executors."""
    encoders = models.clip()
    files_df = inference.embed_files(
        read_table(spark, sf_dir, "stored_files"), encoders.image
    )
    labels_df = inference.embed_texts(
        read_table(spark, sf_dir, "label_vectors"), encoders.text
    )
    return files_df.selectExpr(
        "'image' AS kind", "path AS vector_key", "embedding"
    ).union(labels_df.selectExpr("'label'", "string(label_id)", "embedding"))


def normalize_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise all image and label embeddings to unit length."""
    images_df = read_embeddings(spark, sf_dir).selectExpr(
        "'image' AS kind", "image_hash AS vector_key", "embedding"
    )
    labels_df = read_table(spark, sf_dir, "label_vectors").selectExpr(
        "'label'", "string(label_id)", "embedding"
    )
    return zero_shot.normalize_vectors(images_df.union(labels_df), EMBEDDING_DIM)


def label_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cosine similarity and zero-shot probability for each image-label pair."""
    return zero_shot.label_probabilities(
        read_embeddings(spark, sf_dir), *read_vocabularies(spark, sf_dir, "base")
    )


def top_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each image's top labels that meet the confidence threshold, returning one row per label."""
    tagged_df = zero_shot.top_labels(
        read_embeddings(spark, sf_dir), *read_vocabularies(spark, sf_dir, "base")
    )
    ranked_df = tagged_df.selectExpr(
        "image_hash", "posexplode(scored) AS (position, pair)"
    )
    return ranked_df.selectExpr(
        "image_hash", "position + 1 AS label_rank", "pair.label", "pair.score"
    )


def hierarchical_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each image a coarse category and fine-grained labels within that category."""
    return zero_shot.hierarchical_tags(
        read_embeddings(spark, sf_dir),
        *read_vocabularies(spark, sf_dir, "coarse", "fine"),
    )


def flat_versus_hierarchical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare hierarchical (two-pass) tagging with flat (single-pass) tagging."""
    return zero_shot.compare_with_flat(
        read_embeddings(spark, sf_dir),
        *read_vocabularies(spark, sf_dir, "coarse", "fine"),
    )


def retag_new_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the images whose tags would change under the revised vocabulary."""
    return zero_shot.changed_tags(
        read_embeddings(spark, sf_dir),
        *read_vocabularies(spark, sf_dir, "base", "revised"),
    )


def search_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most similar images for each text prompt."""
    return search.search_images(
        read_embeddings(spark, sf_dir), *read_vocabularies(spark, sf_dir, "search")
    )


def approx_search_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate ``search_images`` by building and querying a persisted index that later prompts can reuse."""
    index_path = new_scratch_path(spark, "index")
    build_index(read_embeddings(spark, sf_dir), index_path, EMBEDDING_DIM)
    return search_index(
        spark, index_path, *read_vocabularies(spark, sf_dir, "search")
    ).drop("prompt")


def refine_label_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's label before and after adapting the label embeddings to the dataset."""
    images_df = read_embeddings(spark, sf_dir)
    return clustering.relabel_images(
        images_df,
        *clustering.refine_labels(images_df, *read_vocabularies(spark, sf_dir, "base")),
    )


def tagging_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the precision and recall of each zero-shot label against human-reviewed labels."""
    return learning.tagging_accuracy(
        read_embeddings(spark, sf_dir, "reviewed_label"),
        *read_vocabularies(spark, sf_dir, "base"),
    )


def tune_label_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the optimal confidence threshold for each label."""
    return learning.tune_thresholds(
        read_embeddings(spark, sf_dir, "reviewed_label"),
        *read_vocabularies(spark, sf_dir, "base"),
    )


def fit_softmax_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the softmax scale that best calibrates zero-shot confidence, and report the fitted and default losses."""
    fit_result = learning.fit_softmax_scale(
        read_embeddings(spark, sf_dir, "reviewed_label"),
        *read_vocabularies(spark, sf_dir, "base"),
    )
    return spark.sql(
        """SELECT bigint(:example_count) AS example_count, double(:best_scale) AS best_scale,
                  double(:best_loss) AS best_loss, double(:default_loss) AS default_loss""",
        fit_result._asdict(),
    )


def train_tag_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on reviewed images, holding out a quarter for testing, and predict every image's label."""
    (vocabulary,), model_path = read_vocabularies(
        spark, sf_dir, "base"
    ), new_scratch_path(spark, "classifier")
    split_expr = f"""CASE WHEN array_contains({sql.string_array(vocabulary.labels)}, reviewed_label)
                      THEN if(right(image_hash, 1) IN ('0', '1', '2', '3'), 'holdout', 'train')
                      ELSE 'unreviewed' END"""
    images_df = with_columns(
        read_table(spark, sf_dir, "image_vectors"), subset=split_expr
    )
    save_classifier(
        spark,
        model_path,
        *learning.train_classifier(images_df.where("subset = 'train'"), vocabulary),
    )
    model = load_classifier(spark, model_path, EMBEDDING_DIM)
    return learning.classify(
        images_df.selectExpr("image_hash", "subset", "embedding"), *model
    )
