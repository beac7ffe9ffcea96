"""Queries that run each operator on a folder's tables (``corpus.TABLE_SCHEMAS``), with one summary row per input row."""

import os

from pyspark.sql import DataFrame, SparkSession

from stillroom.core import storage
from stillroom.core.relational import with_columns
from stillroom.core.runtime import new_scratch_path
from stillroom.llm import (
    decontamination,
    embedding_dedup,
    language,
    licenses,
    minhash,
    mixing,
    pii,
    quality,
    repeats,
)
from stillroom.llm.corpus import ROW_KEY, read_table
from stillroom.llm.pii_candidates import STRICT_PATTERNS
from stillroom.llm.token_files import read_token_files, write_token_files
from stillroom.llm.tokenization import TokenEncoder

# Every occurrence of these phrases is counted, regardless of which other rules match.
TRACKED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Documents held out from training so that model accuracy can be evaluated on them. Documents with a null
# doc_id are always held out.
QUALITY_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 3 = 1, true)"
LANGUAGE_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 4 = 2, true)"

TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1


def pii_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strict span counts by kind, a digest of those spans, and all spans as ``kind:start:end``."""
    docs_with_spans = pii.detect_pii(
        read_table(spark, folder, "documents"), pii.default_span_model()
    )
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return with_columns(
        docs_with_spans, base="filter(spans, span -> span.strict)"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{pattern.kind}'))) AS n_{pattern.kind}"
            for pattern in STRICT_PATTERNS
        ),
        f"sha2({span_list_template.format('base')}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def train_quality_model(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Train a quality model on ``docs`` using the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return quality.fit_quality_model(
        docs, labels.where(f"NOT {QUALITY_HOLDOUT_CONDITION}")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label (score >= 0.5) and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored_docs = quality.score_quality(docs, train_quality_model(docs, folder))
    return scored_docs.selectExpr(
        "doc_id",
        f"{QUALITY_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return minhash.group_near_duplicates(read_table(spark, folder, "documents")).drop(
        *ROW_KEY
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, prediction probability and holdout flag."""
    docs = read_table(spark, folder, "documents")
    predictions = language.identify_language(
        docs,
        language.fit_language_model(docs.where(f"NOT {LANGUAGE_HOLDOUT_CONDITION}")),
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``TRACKED_PHRASES`` match positions, all notice labels, and the highest confidence."""
    rules = licenses.build_pinned_rules(TRACKED_PHRASES) + licenses.load_default_rules()
    docs_with_notices = licenses.find_licenses(
        read_table(spark, folder, "documents"), rules
    )
    label_list_template = "array_join(sort_array(array_distinct({}.label)), ',')"
    return with_columns(
        docs_with_notices, base="filter(notices, notice -> notice.pinned)"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first) AS first_word",
        "array_max(base.first) AS last_word",
        f"{label_list_template.format('base')} AS base_labels",
        f"{label_list_template.format('notices')} AS labels",
        "coalesce(array_max(notices.confidence), 0) AS score",
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and group, linking vectors with the same label and cosine similarity >= 0.98."""
    return embedding_dedup.group_similar_vectors(
        read_table(spark, folder, "embeddings")
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in 13-grams shared with the benchmark, and a digest of matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def write_and_summarize_tokens(
    docs: DataFrame, output_path: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each document's offset, token count and checksum.

    ``TOKENIZER_FILE`` is loaded from ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = storage.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        docs,
        output_path,
        TokenEncoder.from_file(tokenizer_path, EOD_TOKEN_ID, by_word=True),
    )
    tokenized_docs = read_token_files(docs.sparkSession, output_path)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to the shared scratch folder and return each document's offset, token count and checksum."""
    return write_and_summarize_tokens(
        read_table(spark, folder, "documents"), new_scratch_path(spark, "tokens")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removed byte count and a digest of the remaining text."""
    return repeats.deduplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
