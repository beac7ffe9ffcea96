"""Tests for the CLI, covering individual stages and the end-to-end pipeline."""

import json

import pytest

from stillroom.__main__ import main, parse_settings
from stillroom.plans import publish
from stillroom.settings import RunSettings
from tests.pictures import encode_png, make_test_image


@pytest.fixture
def run(spark, tmp_path):
    settings = {
        "captioner": "mock",
        "tagger": "mock",
        "labels": ["x"],
        "pixels": {"target_size": [30, 10]},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    (tmp_path / "raw").mkdir()

    def run_job(job: str, source: str, output: str, *extra_args: str) -> None:
        main(
            [
                job,
                f"{tmp_path}/{source}",
                f"{tmp_path}/{output}",
                *extra_args,
                "--settings",
                f"{tmp_path}/settings.json",
            ]
        )

    return run_job


def test_each_stage_reads_upstream_manifest(spark, tmp_path, run):
    (tmp_path / "raw" / "a.png").write_bytes(encode_png(make_test_image(5, 5)))
    run("preprocess", "raw", "processed", "r1")
    run("caption", "processed/manifest.parquet", "captioned")
    run("tag", "captioned", "tagged")
    run("publish", "tagged", "versioned", "r1")
    (row,) = publish.read_version(spark, f"{tmp_path}/versioned").collect()
    assert (row.run_id, row.original_width, row.tags) == (
        "r1",
        5,
        '["x","wide","low_res"]',
    )


def test_run_without_valid_images_is_published_but_fails(tmp_path, run):
    (tmp_path / "raw" / "empty.png").write_bytes(b"")
    with pytest.raises(RuntimeError, match="FAILED"):
        run("curate", "raw", "out", "r1")
    assert (
        json.loads((tmp_path / "out" / "lineage" / "r1.json").read_text())[
            "error_count"
        ]
        == 1
    )


def test_settings_propagate_to_presets_and_fingerprint():
    assert parse_settings("{}") == RunSettings()
    short_settings, long_settings = (
        parse_settings(json.dumps({"captioner": {"preset": "git", "tokens": n}}))
        for n in (20, 80)
    )
    assert (
        short_settings.captioner.backend == "git"
        and short_settings.to_json() != long_settings.to_json()
    )
    with pytest.raises(TypeError, match="sharpen"):
        parse_settings('{"pixels": {"sharpen": true}}')
