"""Tests for dataset versioning, lineage, and in-place table upserts."""

import hashlib
import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stillroom import schemas
from stillroom.core import storage
from stillroom.operators.manifests import enforce_schema
from stillroom.plans import legacy, maintenance, publish
from stillroom.sources import changes, parquet
from stillroom.sources.tables import read_table
from tests.helpers import collect_by_key, collect_rows


def make_manifest_df(spark, *rows: tuple):
    schema = "run_id string, source_path string, image_hash string, status string"
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_publishes_manifest_file_as_versioned_run(spark, tmp_path):
    source = str(tmp_path / "manifest")
    root = str(tmp_path / "out")
    rows = [
        ("x", "b", "h", "ok"),
        (None, "a", "h", "ok"),
        (None, "c", None, "error"),
        (None, "d", None, None),
    ]
    make_manifest_df(spark, *rows).selectExpr(
        "*", "'kept' AS `odd.name`", "array('t') AS tags"
    ).write.parquet(source)
    for _ in range(2):
        publish.version_dataset(spark, source, root, "007", settings='{"a":1}')
    publish.version_dataset(
        spark, make_manifest_df(spark, ("7", "a", None, "error")), root
    )

    published = collect_by_key(publish.read_version(spark, root, "007", schema=None))
    assert set(published) == {"a", "c", "d"} and set(schemas.REQUIRED.names) < set(
        published["a"]
    )
    assert (
        published["a"]["run_id"],
        published["a"]["odd.name"],
        published["a"]["tags"],
    ) == ("007", "kept", '["t"]')
    (published_at,) = {row["versioned_at"] for row in published.values()}
    lineage = json.loads((tmp_path / "out" / "lineage" / "007.json").read_text())
    assert list(lineage) == schemas.LINEAGE.names and lineage["timestamp"].endswith(
        "+00:00"
    )
    assert (
        timedelta(0)
        <= datetime.fromisoformat(lineage["timestamp"]) - published_at
        < timedelta(minutes=5)
    )
    assert (lineage["input_manifest"], lineage["ok_count"], lineage["error_count"]) == (
        source,
        1,
        2,
    )
    assert lineage["config_hash"] == hashlib.md5(b'{"a": 1}').hexdigest()

    publish.require_success(spark, root, "007")
    for run_id, status in (("7", "FAILED"), ("8", "INCOMPLETE")):
        with pytest.raises(RuntimeError, match=status):
            publish.require_success(spark, root, run_id)
    with pytest.raises(ValueError, match="no rows"):
        publish.version_dataset(spark, make_manifest_df(spark), root, "007")
    assert (
        publish.read_version(spark, root).count() == 4
        and publish.read_version(spark, root, "8").count() == 0
    )


def test_write_manifest_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "holiday.jpg").write_bytes(b"precious")
    with pytest.raises(FileExistsError, match="holiday.jpg"):
        parquet.write_manifest(make_manifest_df(spark), str(tmp_path))
    assert (tmp_path / "holiday.jpg").exists()


def test_write_partitions_supports_append(spark, tmp_path):
    df = make_manifest_df(spark, ("r", "a", "h", "ok"))
    for _ in range(2):
        parquet.write_partitions(df, str(tmp_path), replace="nothing")
    assert parquet.read_partitions(spark, str(tmp_path), df.schema).count() == 2


def test_enforce_schema_nulls_invalid_casts_and_is_idempotent(spark):
    enforced_df = enforce_schema(
        spark.sql(
            "SELECT 'wide' AS processed_width, '12' AS processed_height, 7 AS run_id"
        )
    )
    assert enforced_df.select(
        "processed_width", "processed_height", "run_id"
    ).first() == (None, 12, "7")
    assert collect_rows(
        enforce_schema(enforced_df).drop("versioned_at")
    ) == collect_rows(enforced_df.drop("versioned_at"))


def test_repair_quarantines_orphan_rows_and_drops_none_on_rerun(
    spark, odd_tables, tmp_path
):
    repaired_df = maintenance.repair_dataset(
        read_table(spark, odd_tables, "dataset_rows"), str(tmp_path / "once")
    )
    quarantined = collect_rows(
        spark.read.parquet(str(tmp_path / "once" / "quarantine"))
    )
    assert quarantined and {row["run_id"] for row in quarantined} == {None}
    assert set(repaired_df.columns) == {*schemas.DATASET.names, "adopted"}
    assert (
        maintenance.repair_dataset(repaired_df, str(tmp_path / "twice")).count()
        == repaired_df.count()
    )


def test_migration_preserves_raw_text_of_malformed_json(spark, tmp_path):
    # The second row's JSON is intentionally truncated.
    df = spark.sql(
        """SELECT * FROM VALUES ('r', 'a', '["x"]', '{"x": 1}'), ('r', 'b', '["x', '{}')
                        AS rows (run_id, source_path, tags, tag_scores)"""
    )
    migrated = collect_by_key(maintenance.migrate_tag_columns(df, str(tmp_path)))
    assert (migrated["a"]["tag_scores"], migrated["a"]["tags_text"]) == (
        [("x", 1.0)],
        None,
    )
    assert (
        migrated["b"]["tags"],
        migrated["b"]["tags_text"],
        migrated["b"]["damaged"],
    ) == (None, '["x', True)


def test_sidecar_files_are_plain_json_with_all_fields(spark, small_tables, tmp_path):
    maintenance.export_sidecar(
        read_table(spark, small_tables, "dataset_rows"), str(tmp_path)
    )
    lines = [
        line
        for path in (tmp_path / "run=007").glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert lines
    for record in map(json.loads, lines):
        assert (
            list(record) == schemas.SIDECAR.names
            and record["run_id"] == "007"
            and isinstance(record["tags"], list)
        )
        timestamp = datetime.fromisoformat(record["timestamp"]).astimezone(UTC)
        assert record["timestamp"] == timestamp.isoformat(timespec="microseconds")


def make_observations_df(
    spark, start: int, end: int, epoch_seconds: int, prefix: str = "at"
):
    field_exprs = (
        f"'{prefix} {epoch_seconds}' AS {field}"
        for field in maintenance.SNAPSHOT_FIELDS
    )
    return spark.range(start, end).selectExpr(
        "string(id) AS image_hash",
        "'ok' AS status",
        f"timestamp_seconds({epoch_seconds}) AS seen",
        *field_exprs,
    )


def read_snapshot_captions(spark, table_path: str) -> dict[int, str]:
    return {
        int(key): row["caption"]
        for key, row in collect_by_key(
            maintenance.read_snapshot(spark, table_path), "image_hash"
        ).items()
    }


def test_interrupted_upsert_is_atomic_and_retryable(spark, tmp_path, monkeypatch):
    def interrupt_write(path, content):
        raise KeyboardInterrupt

    table_path = str(tmp_path / "table")
    maintenance.upsert_snapshot(
        make_observations_df(spark, 0, 40, 1), table_path, "seen"
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_file", interrupt_write)
        maintenance.upsert_snapshot(
            make_observations_df(spark, 30, 99, 2), table_path, "seen"
        )
    assert read_snapshot_captions(spark, table_path) == dict.fromkeys(range(40), "at 1")
    maintenance.upsert_snapshot(
        make_observations_df(spark, 30, 99, 2), table_path, "seen"
    )
    assert read_snapshot_captions(spark, table_path) == {
        i: "at 1" if i < 30 else "at 2" for i in range(99)
    }


def test_small_upserts_are_written_incrementally_and_compacted(spark, tmp_path):
    table_path = str(tmp_path)
    maintenance.upsert_snapshot(
        make_observations_df(spark, 0, 5000, 1), table_path, "seen"
    )
    base_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}
    maintenance.upsert_snapshot(
        make_observations_df(spark, 0, 3, 2), table_path, "seen"
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("part-*")) - set(base_mtimes)
        )
        == 3
    )
    for _ in range(changes.COMPACTION_FAN_IN - 1):
        maintenance.upsert_snapshot(
            make_observations_df(spark, 2, 4, 2, "again"), table_path, "seen"
        )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in base_mtimes.items())
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in maintenance.read_snapshot(spark, table_path).inputFiles()
            }
        )
        == 2
    )
    assert read_snapshot_captions(spark, table_path) == dict(
        enumerate(["at 2"] * 3 + ["again 2"] + ["at 1"] * 4996)
    )


def test_append_mode_lineage_counts_only_latest_write(spark, tmp_path):
    root = tmp_path / "out[1]"
    for count in (300, 200):
        df = make_manifest_df(
            spark,
            *(
                (run_id, f"p{i}", f"h{i}", "ok")
                for run_id in "abc"
                for i in range(count)
            ),
        )
        published_df = publish.version_dataset(
            spark, df, str(root), mode="append", files=8
        )
    assert (
        published_df.count() == 1500
        and len(list((root / "dataset" / "run_id=b").glob("part-*"))) == 16
    )
    assert [
        record.total_images
        for record in publish.read_lineage(spark, str(root)).collect()
    ] == [200] * 3
    with pytest.raises(ValueError, match="mode"):
        publish.version_dataset(spark, df, str(root), mode="merge")


def test_legacy_import_handles_mixed_file_schemas(spark, tmp_path):
    files = {
        "run_id=007/a": {
            "original_width": [3],
            "timestamp": ["2025-03-03T01:33:00.250000+00:00"],
        },
        "run_id=007/b": {
            "original_width": [1.5],
            "timestamp": ["2025-03-03T01:33:00"],
            "error": ["unreadable"],
        },
        "run_id=__HIVE_DEFAULT_PARTITION__/c": {
            "timestamp": ["2025-03-03T02:33:00+01:00"] * 2
        },
    }
    for name, columns in files.items():
        (tmp_path / "old" / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "old" / name)
    imported_df = legacy.import_legacy_dataset(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    )
    timestamp = datetime(2025, 3, 3, 1, 33, tzinfo=UTC)
    assert set(imported_df.schema) == set(schemas.DATASET) and imported_df.count() == 3
    assert {
        tuple(row.values())
        for row in collect_rows(
            imported_df.select("run_id", "original_width", "error", "versioned_at")
        )
    } == {
        ("007", 3.0, None, timestamp.replace(microsecond=250_000)),
        ("007", 1.5, "unreadable", timestamp),
        (None, None, None, timestamp),
    }
