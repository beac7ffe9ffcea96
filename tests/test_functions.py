"""Tests that compare the column expressions with plain Python equivalents."""

import hashlib
import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from stillroom.functions import json_text, runs, scores, sql
from stillroom.settings import ScoringRule
from tests import odd_tables


def evaluate_expression(spark, expression: str, **columns: list) -> list:
    df = spark.createDataFrame(pa.table(columns or {"x": [0]}))
    return df.selectExpr(f"{expression} AS y").toArrow()["y"].to_pylist()


def parse_strict_json(text: str | None):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def generate_mutations(seeds: list, count: int = 3000) -> list:
    """Return the seed inputs plus ``count`` random mutations of them for fuzz testing."""
    rng, texts = random.Random(1), list(seeds)
    for _ in range(count):
        text = rng.choice([seed for seed in seeds if seed and "ud83d" not in seed])
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(["", *'[]{}",:\\ \n0-.eE1atn'])
            + text[pos + rng.randrange(2) :]
        )
    return texts


def test_scores_are_filtered_before_rounding(spark):
    cosines = [[0.30, 0.25, 0.22, 0.20], [0.0] * 4]
    probabilities = evaluate_expression(spark, scores.softmax("c", 100), c=cosines)
    assert probabilities[0] == pytest.approx([0.9929, 0.0067, 0.0003, 0], abs=5e-5)

    def select_tags(rule: ScoringRule) -> list:
        results = evaluate_expression(
            spark, scores.scored_tags("c", list("abcd"), rule), c=cosines
        )
        return [[tuple(pair.values()) for pair in result] for result in results]

    assert select_tags(ScoringRule(top_k=2)) == [
        [("a", 0.9929)],
        [("a", 0.25), ("b", 0.25)],
    ]
    assert select_tags(ScoringRule(top_k=1, threshold=0.25))[1] == [("a", 0.25)]
    assert select_tags(ScoringRule(threshold=0.0067))[0] == [("a", 0.9929)]
    assert select_tags(ScoringRule(threshold=0.999)) == [[], []]
    assert select_tags(ScoringRule(scale=1e6))[0] == [("a", 1.0)]


def test_sanitized_run_ids_are_filename_safe(spark):
    sanitized_ids = evaluate_expression(
        spark,
        runs.sanitize_run_id("r"),
        r=["manual__2024-01-01T10:30:00+00:00", "é" * 70],
    )
    assert sanitized_ids == ["manual__2024-01-01T10_30_00_00_00", "é" * 64]


def test_sql_literals_round_trip_special_characters(spark):
    values = [
        "it's",
        'a"b',
        "back\\slash\\",
        "${env:HOME}",
        "line\nbreak",
        "%_\\%",
        "{x}",
        "\U0001f600",
        "",
        None,
    ]
    assert evaluate_expression(spark, sql.string_array(values)) == [values]


def test_parse_string_array_matches_python_json(spark):
    texts = generate_mutations(odd_tables.TAGS) + [
        json.dumps(["a\\n" * 50_000] * 3),
        json.dumps(["x"] * 50_000),
    ]
    parsed = map(parse_strict_json, texts)
    expected = [
        v if isinstance(v, list) and all(isinstance(tag, str) for tag in v) else None
        for v in parsed
    ]
    assert (
        evaluate_expression(spark, json_text.parse_string_array("t"), t=texts)
        == expected
    )


def test_parse_number_object_matches_python_json(spark):
    texts = generate_mutations(odd_tables.SCORES)
    expected = [
        (
            list(v.items())
            if isinstance(v, dict) and all(type(x) in (int, float) for x in v.values())
            else None
        )
        for v in map(parse_strict_json, texts)
    ]
    assert (
        evaluate_expression(spark, json_text.parse_number_object("t"), t=texts)
        == expected
    )


def test_parse_object_fields_matches_python_json(spark):
    texts = generate_mutations(
        [
            *odd_tables.JSON_BODIES,
            '{"x": [{"ok_count": 1}], "ok_count": {"y": 2}, "end_mark": 1}',
        ]
    )
    record_expr = json_text.parse_object_fields("t", "ok_count")
    count_expr = json_text.as_integer(f"{record_expr}.ok_count")
    actual = evaluate_expression(
        spark, f"if({record_expr} IS NULL, NULL, array({count_expr}))", t=texts
    )
    expected = [
        (
            [v["ok_count"] if type(v.get("ok_count")) is int else None]
            if isinstance(v, dict)
            else None
        )
        for v in map(parse_strict_json, texts)
    ]
    assert [(text, a) for text, a, b in zip(texts, actual, expected) if a != b] == []


def test_timestamp_parsing_requires_utc_offset(spark):
    valid_texts = [
        "2025-03-09T12:00:00Z",
        "2025-03-09T13:30+01:30",
        "20250309T070000-05",
        "2025-03-09 12:00:00,0000001+0000",
    ]
    invalid_texts = [
        "2025-03-09T12:00:00",
        "2025-03-09",
        "2025-13-09T12:00:00Z",
        "2025-03-09T12:00:00 UTC",
        "",
        None,
    ]
    timestamps = evaluate_expression(
        spark,
        json_text.as_timestamp("CAST(t AS variant)"),
        t=valid_texts + invalid_texts,
    )
    assert timestamps == [datetime(2025, 3, 9, 12, tzinfo=UTC)] * len(valid_texts) + [
        None
    ] * len(invalid_texts)
