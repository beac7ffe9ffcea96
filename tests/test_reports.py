"""Tests for audits and reports using small inputs with hand-computed expected results."""

import math
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from stillroom import schemas
from stillroom.operators import history, learning, manifests
from stillroom.operators.vocabulary import Vocabulary
from tests.helpers import assert_same_rows, collect_rows


def march_date(day: int) -> datetime:
    return datetime(2025, 3, day, tzinfo=UTC)


@pytest.fixture
def table(spark):
    def make_df(schema, column_names: str, *rows: tuple):
        records = [dict(zip(column_names.split(), row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema))
        )

    return make_df


def assert_rows(df, *expected: tuple) -> None:
    assert_same_rows([tuple(row.values()) for row in collect_rows(df)], list(expected))


def test_diff_runs_classifies_changes(table):
    dataset_df = table(
        schemas.DATASET,
        "run_id versioned_at source_path status image_hash caption",
        *(
            ("z", march_date(2), path, "ok", "h", "c")
            for path in ("same", "gone", "failed", "edited", "reworded")
        ),
        ("a", march_date(1), "only in a first attempt", "ok", "h", "c"),
        *2 * [("a", march_date(3), "same", "ok", "h", "c")],
        ("a", march_date(3), "failed", "error", None, None),
        ("a", march_date(3), "edited", "ok", "g", "d"),
        ("a", march_date(3), "reworded", "ok", "h", None),
        ("a", march_date(3), "new", "ok", "n", "c"),
        (None, march_date(4), "stray", "error", None, None),
    )
    assert_rows(
        history.diff_runs(dataset_df),
        ("a", "gone", "z", "removed", "h", None),
        ("a", "failed", "z", "status", "h", None),
        ("a", "edited", "z", "content", "h", "g"),
        ("a", "reworded", "z", "caption", "h", "h"),
        ("a", "new", "z", "added", None, "n"),
    )


def test_reverted_caption_starts_new_validity_period(table):
    dataset_df = table(
        schemas.DATASET,
        "image_hash versioned_at source_path status caption model_name",
        ("h", march_date(1), "a", "ok", "cat", "m1"),
        ("h", march_date(1), "b", "ok", "a copy's caption", "m1"),
        ("h", march_date(2), "a", "ok", "cat", "m2"),
        ("h", march_date(3), "a", "OK", "not ok", "m2"),
        ("h", march_date(4), "a", "ok", "Cat", "m3"),
        ("h", march_date(5), "a", "ok", None, "m3"),
        ("h", march_date(6), "a", "ok", "cat", "m4"),
    )
    assert_rows(
        history.caption_history(dataset_df),
        ("h", 1, "cat", "m1", march_date(1), march_date(4), 2),
        ("h", 2, "Cat", "m3", march_date(4), march_date(6), 1),
        ("h", 3, "cat", "m4", march_date(6), None, 1),
    )


def test_failing_files_reports_only_ongoing_consecutive_failures(table):
    statuses = {
        "worse": ["error", "ok", "error", None],
        "mended": ["error", "error", "ok"],
        "once": ["ok", "error"],
    }
    rows = [
        (path, f"r{n}", march_date(n), status, status)
        for path in statuses
        for n, status in enumerate(statuses[path], 1)
    ]
    attempts_df = table(
        schemas.TAGGED_MANIFEST,
        "source_path run_id written_at status error",
        *rows,
        *rows,
    )
    assert_rows(
        history.failing_files(attempts_df),
        ("worse", 4, 3, 2, march_date(3), march_date(2), "r4", None),
    )


def test_counts_violations_per_data_quality_rule(table):
    # The JSON is intentionally malformed.
    manifest_df = table(
        schemas.TAGGED_MANIFEST,
        "run_id status image_id image_hash caption tags tag_scores",
        ("r", "ok", "1", "h", " ", '["a"]', '{"a": 7, "a": 1}'),
        ("r", "ok", "1", "h", "", "[1]", '{"a": 1.5}'),
        ("r", "ok", None, "h", None, '["a', '{"a": "high"}'),
        ("e", "ok ", None, None, None, "[]", "{}"),
    )
    report_df = manifests.check_manifests(manifest_df)
    assert report_df.count() == 18
    assert_rows(
        report_df.where("NOT passed").drop("passed"),
        *(
            ("r", rule, 1)
            for rule in ("repeated_id", "bad_scores", "score_range", "null_id")
        ),
        *(("r", rule, 2) for rule in ("repeated_hash", "bad_tags", "empty_caption")),
        *(("e", rule, 1) for rule in ("unknown_status", "no_ok_rows")),
    )


def test_tuned_thresholds_separate_positive_and_negative_examples(table):
    def make_embedding(probability: float) -> list[float]:
        """Return an embedding with the given probability for the first of two orthogonal labels."""
        angle = (
            math.acos(math.log(probability / (1 - probability)) / 100 / math.sqrt(2))
            - math.pi / 4
        )
        return [math.cos(angle), math.sin(angle)]

    reviews = [
        (make_embedding(0.905), "a"),
        (make_embedding(0.605), "a"),
        (make_embedding(0.405), "b"),
        (make_embedding(0.05), "b"),
    ]
    images_df = table(
        schemas.IMAGE_VECTORS,
        "embedding reviewed_label",
        *reviews,
        (make_embedding(0.5), "unknown"),
    )
    thresholds_df = learning.tune_thresholds(images_df, Vocabulary.of("ab", np.eye(2)))
    assert_rows(thresholds_df, (0, "a", 2, 41, 1.0, 0.8), (1, "b", 2, 40, 1.0, 0.8))
