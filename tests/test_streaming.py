"""Tests for streaming jobs covering restarts, replays, late data and duplicates."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from stillroom import schemas
from stillroom.operators.vocabulary import Vocabulary
from stillroom.plans import publish
from stillroom.streaming import manifests, workers
from stillroom.streaming.deliveries import read_parquet_stream
from tests.helpers import collect_by_key, collect_rows

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


class StreamSource:
    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def deliver(self, *rows: dict):
        """Write a Parquet file with an mtime one year before the previous file's, and return the stream."""
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(self.schema)), path
        )
        os.utime(path, (0, (NOON - timedelta(days=365 * file_index)).timestamp()))
        return self.stream()

    def stream(self):
        return read_parquet_stream(self.spark, str(self.folder), self.schema)


@pytest.fixture
def paths(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "out"), str(tmp_path / "checkpoint")


def delete_last_commit(checkpoint: str) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = Path(checkpoint, "commits")
    for path in commits_dir.glob(
        f"*{max(int(path.name) for path in commits_dir.glob('[0-9]*'))}*"
    ):
        path.unlink()


def make_manifest_row(
    run_id: str,
    path: str,
    image_hash: str | None,
    offset_hours: int = 0,
    caption: str | None = None,
) -> dict:
    row = {
        "run_id": run_id,
        "source_path": path,
        "image_hash": image_hash,
        "caption": caption,
    }
    return row | {
        "status": "ok" if image_hash else "error",
        "written_at": NOON + offset_hours * HOUR,
    }


def output(
    output_id: int, finished_at: datetime, image_id: str = "i", **fields
) -> dict:
    return {
        "output_id": output_id,
        "image_id": image_id,
        "finished_at": finished_at,
        "model_backend": "m",
        **fields,
    }


def test_late_row_replaces_published_duplicate(spark, tmp_path, paths):
    source = StreamSource(spark, tmp_path / "in", schemas.TAGGED_MANIFEST)
    first_batch = [
        make_manifest_row("1", "b", "h"),
        make_manifest_row("1", "e", None),
        make_manifest_row("2", "b", "h"),
    ]
    manifests.stream_version_runs(
        source.deliver(*first_batch), *paths
    ).awaitTermination()
    other_run_files = set(Path(paths[0], "dataset", "run_id=2").iterdir())
    manifests.stream_version_runs(
        source.deliver(make_manifest_row("1", "a", "h"), *first_batch[:2]), *paths
    ).awaitTermination()
    delete_last_commit(paths[1])
    manifests.stream_version_runs(source.stream(), *paths).awaitTermination()

    published_df = publish.read_version(spark, paths[0], schema=None).select(
        "run_id", "source_path", "copies"
    )
    assert sorted(published_df.collect()) == [
        ("1", "a", 2),
        ("1", "e", 1),
        ("2", "b", 1),
    ]
    counts_df = publish.read_lineage(spark, paths[0]).select(
        "run_id", "total_images", "ok_count"
    )
    assert sorted(counts_df.collect()) == [("1", 2, 1), ("2", 1, 1)]
    assert set(Path(paths[0], "dataset", "run_id=2").iterdir()) == other_run_files


def test_small_batch_rewrites_one_bucket_of_large_run(spark, tmp_path, paths):
    source = StreamSource(spark, tmp_path / "in", schemas.TAGGED_MANIFEST)
    file_listings = []
    for rows in (
        [make_manifest_row("1", f"p{i}", f"h{i}") for i in range(400)],
        [make_manifest_row("1", "a", "h7")],
    ):
        manifests.stream_version_runs(
            source.deliver(*rows), *paths, buckets=16
        ).awaitTermination()
        file_listings.append(set(Path(paths[0], "dataset").rglob("part-*")))
    assert len(file_listings[0]) == 16 and len(file_listings[0] - file_listings[1]) == 1
    rows = collect_by_key(
        publish.read_version(spark, paths[0], schema=None), "image_hash"
    )
    assert (len(rows), rows["h7"]["source_path"], rows["h7"]["copies"]) == (400, "a", 2)
    assert publish.read_lineage(spark, paths[0]).first().total_images == 400


def test_late_row_updates_first_seen_but_not_latest_values(spark, tmp_path, paths):
    source = StreamSource(spark, tmp_path / "in", schemas.TAGGED_MANIFEST)
    for rows in (
        [make_manifest_row("2", "b", "h", 5), make_manifest_row("2", "c", "g")],
        [make_manifest_row("1", "a", "h", -900, "old")],
    ):
        manifests.stream_latest_snapshot(
            source.deliver(*rows), *paths
        ).awaitTermination()
    delete_last_commit(paths[1])
    manifests.stream_latest_snapshot(source.stream(), *paths).awaitTermination()
    rows = collect_by_key(manifests.read_live_snapshot(spark, paths[0]), "image_hash")
    assert set(rows) == {"g", "h"}
    assert (rows["h"]["first_seen_at"], rows["h"]["last_seen_at"]) == (
        NOON - 900 * HOUR,
        NOON + 5 * HOUR,
    )
    assert rows["h"]["caption"] is None


def test_vectors_are_tagged_exactly_once(spark, tmp_path, paths):
    source = StreamSource(spark, tmp_path / "in", schemas.IMAGE_VECTORS)
    vocabulary = Vocabulary.of("xy", [[1, 0], [0, 1]])
    for image_hash, embedding in (("a", [0, 2]), ("b", [1])):
        stream = source.deliver({"image_hash": image_hash, "embedding": embedding})
        workers.stream_tag_vectors(stream, vocabulary, *paths).awaitTermination()
    delete_last_commit(paths[1])
    workers.stream_tag_vectors(source.stream(), vocabulary, *paths).awaitTermination()
    rows = spark.read.parquet(paths[0]).drop("encoded_at").collect()
    assert sorted(rows) == [("a", True, ["y"], [1.0]), ("b", False, [], [])]


@pytest.mark.parametrize("lateness", [None, "90 days"])
def test_outputs_join_within_time_bound_in_any_arrival_order(
    spark, tmp_path, paths, lateness
):
    caption_source = StreamSource(spark, tmp_path / "captions", schemas.CAPTION_OUTPUTS)
    tag_source = StreamSource(spark, tmp_path / "tags", schemas.TAG_OUTPUTS)
    late_event_time = NOON - 500 * HOUR
    batches = [
        (
            [output(1, NOON)],
            [
                output(1, NOON - HOUR),
                output(2, NOON - HOUR - TICK),
                output(5, late_event_time, "j"),
            ],
        ),
        (
            [output(1, NOON), output(2, late_event_time, "j")],
            [output(3, NOON + HOUR), output(4, NOON + HOUR + TICK)] * 2,
        ),
    ]
    for new_captions, new_tags in batches:
        streams = caption_source.deliver(*new_captions), tag_source.deliver(*new_tags)
        workers.stream_merge_outputs(
            *streams, *paths, lateness=lateness
        ).awaitTermination()
    pairs = collect_rows(
        spark.read.parquet(paths[0]).select(
            "caption_output_id", "tag_output_id", "ready_at"
        )
    )
    assert sorted(tuple(pair.values()) for pair in pairs) == [
        (1, 1, NOON),
        (1, 3, NOON + HOUR),
        (2, 5, late_event_time),
    ]


def test_skewed_join_key_is_distributed_across_tasks(spark, tmp_path, paths):
    skewed_rows = [output(output_id, NOON) for output_id in range(40)]
    caption_stream = StreamSource(
        spark, tmp_path / "captions", schemas.CAPTION_OUTPUTS
    ).deliver(*skewed_rows)
    tag_stream = StreamSource(spark, tmp_path / "tags", schemas.TAG_OUTPUTS).deliver(
        *skewed_rows
    )
    workers.stream_merge_outputs(
        caption_stream, tag_stream, *paths, slices=4
    ).awaitTermination()
    pairs = (
        spark.read.parquet(paths[0])
        .select("caption_output_id", "tag_output_id", "_metadata.file_name")
        .collect()
    )
    assert sorted(pair[:2] for pair in pairs) == [
        (caption_id, tag_id) for caption_id in range(40) for tag_id in range(40)
    ]
    assert max(Counter(pair.file_name for pair in pairs).values()) < 0.6 * len(pairs)


@pytest.mark.parametrize("lateness", [None, "90 days"])
def test_throughput_counts_late_rows_and_ignores_duplicates(
    spark, tmp_path, paths, lateness
):
    source = StreamSource(spark, tmp_path / "in", schemas.CAPTION_OUTPUTS)
    first_batch = [output(1, NOON, caption="", batch_ms=7), output(2, NOON + 99 * HOUR)]
    for rows in (
        first_batch,
        [*first_batch, output(3, NOON + HOUR - TICK, batch_ms=5)],
    ):
        workers.stream_caption_throughput(
            source.deliver(*rows), *paths, lateness=lateness
        ).awaitTermination()
    hourly_stats = sorted(
        tuple(row.values())
        for row in collect_rows(workers.read_throughput(spark, paths[0]))
    )
    assert hourly_stats == [("m", NOON, 2, 1, 7), ("m", NOON + 99 * HOUR, 1, 1, None)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
