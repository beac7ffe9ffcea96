"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last returns rows from its input and preserves the schema, including extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stillroom.core.runtime import save, materialize_result, new_scratch_path
from stillroom.llm import decontamination, minhash, mixing, quality, queries
from stillroom.llm.corpus import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the ``labels`` table and drop documents that score below 0.5.

    Null and empty texts are scored normally, and duplicate rows are kept or dropped together. If there are no
    labels, all documents are kept.
    """
    return quality.drop_low_quality(docs, queries.train_quality_model(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are kept without being clustered. Rows with the same id and text are reduced to one.
    """
    return minhash.drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages from the ``benchmark`` table.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated independently on their own text.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, 1, ... Each document appears 0 to 3 times with its original id.

    A null source forms its own group, and null texts count as zero words. Duplicate rows are sampled individually.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new ``stillroom-tokens-*`` folder in ``spark.checkpoint.dir`` and return their summary.

    Every row is written, including each copy of an upsampled document. A null text produces only the
    end-of-document token id, and rows with a null id are ordered last.
    """
    return queries.write_and_summarize_tokens(docs, new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("mixing", resample_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@materialize_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = save(stage(docs.sparkSession, docs, sf_dir))
    return docs
