"""Streaming jobs that process the output of encoders, caption workers and tagging workers.

By default there is no watermark, so late rows are always accepted and state is retained indefinitely. If the
maximum input delay is known, pass it as ``lateness`` (e.g. ``"7 days"``) to set a watermark and evict older state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from stillroom.core.relational import with_columns, first_per_key, aggregate_by
from stillroom.operators.vocabulary import Vocabulary
from stillroom.operators.zero_shot import top_labels
from stillroom.schemas import BOOLEAN, DOUBLE, LONG, TAG_LIST, TEXT, TIME, columns
from stillroom.settings import ScoringRule
from stillroom.sources.changes import MergeOnReadTable
from stillroom.streaming.deliveries import (
    append_to_table,
    for_each_batch,
    use_rocksdb_state_store,
)

# Output table schemas.
TAGGED_VECTORS_SCHEMA = columns(
    image_hash=TEXT,
    encoded_at=TIME,
    usable=BOOLEAN,
    tags=TAG_LIST,
    scores=ArrayType(DOUBLE),
)
OUTPUT_PAIRS_SCHEMA = columns(
    caption_output_id=LONG,
    tag_output_id=LONG,
    image_id=TEXT,
    caption=TEXT,
    model_backend=TEXT,
    tags=TEXT,
    ready_at=TIME,
)
THROUGHPUT_SCHEMA = columns(
    model_backend=TEXT,
    hour_start=TIME,
    output_count=LONG,
    failed_count=LONG,
    max_batch_ms=LONG,
)

_THROUGHPUT_TABLE = MergeOnReadTable(
    THROUGHPUT_SCHEMA,
    partial(first_per_key, keys="model_backend, hour_start", order="batch DESC"),
)
_TIME_BUCKET_MULTIPLIER = 8
_OUTPUT_COLUMNS = ("output_id", "image_id", "finished_at")


def stream_tag_vectors(
    vectors: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    checkpoint: str,
    rule: ScoringRule = ScoringRule(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each embedding's zero-shot tags and scores to a table. The query is stateless and needs no shuffle."""
    tagged = top_labels(
        vectors.selectExpr("image_hash", "encoded_at", "embedding"), vocabulary, rule
    )
    results = tagged.selectExpr(
        "* EXCEPT (scored)", "scored.label AS tags", "scored.score AS scores"
    )
    return append_to_table(results, path, checkpoint, interval)


def stream_merge_outputs(
    captions: DataFrame,
    tags: DataFrame,
    path: str,
    checkpoint: str,
    within_minutes: int = 60,
    lateness: str | None = None,
    state_partitions: int | None = None,
    interval: str | None = None,
    slices: int = 2,
) -> StreamingQuery:
    """Append each pair of caption and tag outputs for the same image that finished at most ``within_minutes`` apart.

    The join key includes a time bucket several times wider than that limit, and each caption is replicated to
    every bucket its time range overlaps. To mitigate skew, each side is salted with one of ``slices`` values and
    replicated across the other side's salts. This spreads a burst of outputs for one image over ``slices`` squared
    join keys, at the cost of ``slices`` times the state. ``slices`` is fixed for the lifetime of the checkpoint.
    """
    if slices < 1:
        raise ValueError(f"The number of slices must be positive, not {slices}")
    max_gap_secs = within_minutes * 60
    salt_expr = f"pmod(hash(output_id), {slices})"
    all_salts_expr = f"explode(sequence(0, {slices - 1}))"

    def time_bucket(offset: int) -> str:
        return f"floor((unix_seconds(finished_at) + {offset}) / {_TIME_BUCKET_MULTIPLIER * max(max_gap_secs, 1)})"

    captions = _deduplicate_outputs(
        captions.selectExpr(*_OUTPUT_COLUMNS, "caption", "model_backend"), lateness
    )
    captions = with_columns(
        captions,
        slot=f"explode(sequence({time_bucket(-max_gap_secs)}, {time_bucket(max_gap_secs)}))",
    )
    captions = with_columns(captions, caption_slice=salt_expr, tag_slice=all_salts_expr)
    tags = _deduplicate_outputs(tags.selectExpr(*_OUTPUT_COLUMNS, "tags"), lateness)
    tags = with_columns(
        tags, slot=time_bucket(0), caption_slice=all_salts_expr, tag_slice=salt_expr
    )
    join_condition = f"""c.image_id = t.image_id AND c.slot = t.slot
        AND c.caption_slice = t.caption_slice AND c.tag_slice = t.tag_slice
        AND t.finished_at >= c.finished_at - INTERVAL {max_gap_secs} SECONDS
        AND t.finished_at <= c.finished_at + INTERVAL {max_gap_secs} SECONDS"""
    pairs = (
        captions.alias("c")
        .join(tags.alias("t"), F.expr(join_condition))
        .selectExpr(
            "c.output_id AS caption_output_id",
            "t.output_id AS tag_output_id",
            "c.image_id",
            "caption",
            "model_backend",
            "tags",
            "greatest(c.finished_at, t.finished_at) AS ready_at",
        )
    )
    with use_rocksdb_state_store(captions.sparkSession, state_partitions):
        return append_to_table(pairs, path, checkpoint, interval)


def stream_caption_throughput(
    captions: DataFrame,
    path: str,
    checkpoint: str,
    lateness: str | None = None,
    state_partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of output count, failure count and maximum batch duration per backend and UTC hour."""
    outputs = captions.selectExpr(
        "output_id",
        "finished_at",
        "model_backend",
        "batch_ms",
        "caption IS NULL AS failed",
    )
    hourly_metrics = aggregate_by(
        _deduplicate_outputs(outputs, lateness),
        ["model_backend", "window(finished_at, '1 hour') AS hour"],
        "count(*) AS output_count",
        "count_if(failed) AS failed_count",
        "max(batch_ms) AS max_batch_ms",
    ).selectExpr(
        "model_backend", "hour.start AS hour_start", "* EXCEPT (model_backend, hour)"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _THROUGHPUT_TABLE.merge(batch_df, path)

    with use_rocksdb_state_store(captions.sparkSession, state_partitions):
        return for_each_batch(
            hourly_metrics, upsert_batch, checkpoint, interval, mode="update"
        )


def read_throughput(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``stream_caption_throughput``."""
    return _THROUGHPUT_TABLE.read(spark, path)


def _deduplicate_outputs(outputs: DataFrame, lateness: str | None) -> DataFrame:
    watermarked = (
        outputs.withWatermark("finished_at", lateness) if lateness else outputs
    )
    return watermarked.dropDuplicates(["output_id", "finished_at"])
