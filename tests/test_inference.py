"""Tests for pluggable models. The pretrained presets run against mocked libraries."""

import importlib.util
import sys
import time
from dataclasses import replace
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.errors import PythonException
from stillroom.operators.codecs import decode_images
from stillroom.queries import captions, tags, vectors
from stillroom.sources.tables import read_table
from tests.helpers import collect_by_key, collect_rows, read_table_rows
from tests.pictures import make_files_df, build_packed_png, encode_png

RED, BLUE = (np.full((4, 4, 3), bgr, np.uint8) for bgr in [(0, 0, 250), (250, 0, 0)])


@pytest.fixture
def manifest(spark, tmp_path):
    for name, content in {
        "red": encode_png(RED),
        "blue": encode_png(BLUE),
        "junk": b"junk",
    }.items():
        (tmp_path / name).write_bytes(content)
    files = {
        "red": "red",
        "copy": "red",
        "blue": "blue",
        "junk": "junk",
        "gone": "gone",
    }
    rows = [
        (source, "ok", str(tmp_path / file), 600, 200) for source, file in files.items()
    ]
    rows += [
        ("failed", "error", "never sent", 1, 1),
        ("unknown", None, str(tmp_path / "red"), 1, 1),
    ]
    rows += [("pathless", "ok", None, None, None)]
    schema = "source_path string, status string, processed_path string, processed_width int, processed_height int"
    return spark.createDataFrame(rows, schema)


def make_manifest_df(files_df):
    dimension_exprs = ("9 AS processed_width", "9 AS processed_height")
    return files_df.selectExpr(
        "path AS source_path",
        "path AS processed_path",
        "'ok' AS status",
        *dimension_exprs,
    )


def make_two_colour_files_df(spark):
    palette = np.array([[250, 9, 9], [9, 9, 250]], np.uint8)
    indices = np.tri(60, 61, dtype=int)
    contents = {
        "packed": build_packed_png(indices, 1, PLTE=palette.tobytes()),
        "plain": encode_png(palette[indices][..., ::-1]),
    }
    return make_files_df(spark, contents)


def with_input_size_logging(model, log_path):
    def load():
        predict = model.load()

        def predict_with_logging(images):
            with log_path.open("a") as log_file:
                log_file.writelines(f"{image.nbytes}\n" for image in images)
            return predict(images)

        return predict_with_logging

    return replace(model, load=load)


@pytest.fixture
def transformers(monkeypatch):
    mock_torch = MagicMock(float16="half", float32="single")
    mock_transformers = MagicMock()
    mock_torch.inference_mode.return_value = lambda func: func
    monkeypatch.setitem(sys.modules, "torch", mock_torch)
    monkeypatch.setitem(sys.modules, "transformers", mock_transformers)
    return mock_transformers


def test_captioning_and_embedding_agree_on_decodable_files(spark, small_tables):
    embedding_rows = collect_by_key(
        vectors.embed_stored_files(spark, small_tables), "path"
    )
    assert set(embedding_rows) == {
        row["path"] for row in read_table_rows(small_tables, "stored_files")
    }
    decodable_paths = {
        path for path, row in embedding_rows.items() if row["error"] is None
    }
    assert [
        np.linalg.norm(embedding_rows[path]["embedding"]) for path in decodable_paths
    ] == pytest.approx([1] * len(decodable_paths))
    caption_rows = collect_rows(captions.caption_images(spark, small_tables))
    assert decodable_paths and len(caption_rows) == len(
        read_table_rows(small_tables, "prep_manifests")
    )
    for row in caption_rows:
        assert (row["caption"] is not None) == (
            row["status"] == "ok" and row["processed_path"] in decodable_paths
        )


@pytest.mark.skipif(
    importlib.util.find_spec("torch") is not None, reason="would download the weights"
)
@pytest.mark.parametrize(
    "query",
    [
        captions.caption_blip,
        captions.caption_blip2,
        captions.caption_git,
        vectors.embed_with_clip,
    ],
)
def test_pretrained_jobs_raise_on_missing_dependencies_without_fallback(
    spark, small_tables, query
):
    with pytest.raises(PythonException, match="No module named 'torch'"):
        query(spark, small_tables).collect()
