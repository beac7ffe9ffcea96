"""Tests that approximate reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from stillroom.operators import monitoring
from stillroom.queries import audits, captions
from tests.helpers import collect_by_key, collect_rows, read_table_rows


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_images(spark, folder):
    rows_by_run = defaultdict(list)
    seen_hashes = set()
    for row in read_table_rows(folder, "tagged_manifests"):
        rows_by_run[row["run_id"]].append(row)
    estimates = collect_by_key(audits.approx_distinct_images(spark, folder), "run_id")
    assert set(estimates) == set(rows_by_run)
    for run_at, run_id in sorted(
        (max(row["written_at"] for row in rows), run_id)
        for run_id, rows in rows_by_run.items()
    ):
        hashes = {row["image_hash"] for row in rows_by_run[run_id]} - {None}
        seen_hashes |= hashes
        assert estimates[run_id]["run_at"] == run_at
        assert estimates[run_id]["distinct_images"] == pytest.approx(
            len(hashes), rel=0.03
        )
        assert estimates[run_id]["distinct_so_far"] == pytest.approx(
            len(seen_hashes), rel=0.03
        )


def test_duration_percentiles(spark, folder):
    rows_by_key = {
        (row["run_id"], row["source_path"]): row
        for row in read_table_rows(folder, "tagged_manifests")
    }
    estimates = collect_by_key(
        audits.approx_duration_percentiles(spark, folder), "run_id"
    )
    assert set(estimates) == {run_id for run_id, _ in rows_by_key}
    for run_id, estimate in estimates.items():
        rows = [
            row
            for row in rows_by_key.values()
            if (row["run_id"], row["status"]) == (run_id, "ok")
        ]
        durations = [row["processing_duration_ms"] for row in rows]
        durations = [
            ms for ms in durations if ms is not None and math.isfinite(ms) and ms >= 0
        ]
        assert (estimate["timed_images"], estimate["max_ms"]) == (
            len(durations),
            max(durations, default=None),
        )
        for percentile in (50, 95, 99):
            value = estimate[f"p{percentile}_ms"]
            assert value in (durations or [None])
            assert sum(ms < value for ms in durations) <= (
                percentile + 0.2
            ) / 100 * len(durations)
            assert sum(ms <= value for ms in durations) >= (
                percentile - 0.2
            ) / 100 * len(durations)


def test_frequent_captions(spark, folder):
    rows = read_table_rows(folder, "tagged_manifests")
    valid_rows = [
        row for row in rows if row["status"] == "ok" and row["caption"] is not None
    ]
    totals = Counter(row["model_name"] for row in valid_rows)
    counts = Counter((r["model_name"], r["caption"]) for r in valid_rows)
    report = collect_rows(captions.approx_frequent_captions(spark, folder))
    estimates = {(row["model_name"], row["caption"]): row for row in report}
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row["model_rows"] == totals[key[0]]
        assert (
            counts[key]
            >= 0.005 * row["model_rows"]
            >= 5 * abs(row["estimated_count"] - counts[key])
        )


def test_frequent_captions_when_cardinality_exceeds_sketch_capacity(spark):
    caption_expr = """CASE WHEN id % 100 = 0 THEN '' WHEN id % 3 = 0 THEN 'é\U0001f600'
                      WHEN id % 300 = 1 THEN 'rare' ELSE string(id) END"""
    df = spark.range(300_000).selectExpr(
        "'ok' AS status", "'m' AS model_name", f"{caption_expr} AS caption"
    )
    estimates = {
        row.caption: row.estimated_count
        for row in monitoring.approx_frequent_captions(df).collect()
    }
    assert estimates == pytest.approx({"": 3000, "é\U0001f600": 99_000}, abs=300)
