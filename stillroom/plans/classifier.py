"""Classifier persistence: each model is a small Parquet table with one row per label."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from stillroom.operators.vocabulary import Vocabulary
from stillroom.schemas import DOUBLE, LONG, TEXT, columns
from stillroom.settings import ScoringRule
from stillroom.sources.parquet import write_manifest

_MODEL_SCHEMA = columns(
    position=LONG, label=TEXT, centre=ArrayType(DOUBLE), scale=DOUBLE
)


def save_classifier(
    spark: SparkSession, path: str, centroids: Vocabulary, rule: ScoringRule
) -> None:
    """Save the output of ``train_classifier``, overwriting any existing model."""
    values = [
        range(len(centroids)),
        centroids.labels,
        centroids.vectors.tolist(),
        [rule.scale] * len(centroids),
    ]
    write_manifest(
        spark.createDataFrame(
            pa.table(values, schema=to_arrow_schema(_MODEL_SCHEMA)), _MODEL_SCHEMA
        ).coalesce(1),
        path,
    )


def load_classifier(
    spark: SparkSession, path: str, width: int
) -> tuple[Vocabulary, ScoringRule]:
    """Load a saved model as the vocabulary and scoring rule expected by ``classify`` and ``tag_images``."""
    rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    centroids = Vocabulary.of(
        [row.label for row in rows],
        np.reshape([row.centre for row in rows], (-1, width)),
    )
    return centroids, ScoringRule(scale=rows[0].scale) if rows else ScoringRule()
