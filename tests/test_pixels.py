"""Tests that compare image transforms with reference implementations on edge-case shapes and the sample table."""

import sys
from functools import partial
from unittest.mock import MagicMock

import numpy as np
import pytest
from stillroom.operators import pixels
from stillroom.queries import images
from stillroom.settings import PixelSettings
from tests.helpers import collect_by_key, read_table_rows
from tests.pictures import (
    SHAPES,
    make_images_df,
    row_to_image,
    make_test_image,
    reference_denoise,
    reference_equalize,
    reference_resize,
)

TEST_IMAGES = [make_test_image(*shape, seed=seed) for seed, shape in enumerate(SHAPES)]
SOLID_COLOUR_IMAGE = np.full((9, 12, 3), (30, 120, 220), np.uint8)


def run_image_transform(spark, transform, input_images) -> list[np.ndarray]:
    rows = collect_by_key(transform(make_images_df(spark, input_images)))
    transformed = [row_to_image(rows.pop(str(i))) for i in range(len(input_images))]
    assert [(row["width"], row["height"], row["pixels"]) for row in rows.values()] == [
        (None, None, None)
    ] * 4
    return transformed


def absolute_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    assert a.shape == b.shape
    return np.abs(a.astype(float) - b)


@pytest.mark.parametrize(
    ("job", "slow", "extra"),
    [
        (
            pixels.denoise_images,
            reference_denoise,
            [make_test_image(35, 34), make_test_image(3, 131), make_test_image(130, 2)],
        ),
        (
            pixels.equalize_images,
            reference_equalize,
            [make_test_image(32, 24), make_test_image(136, 150, noise=0)],
        ),
        (
            partial(pixels.resize_images, size=(70, 5)),
            partial(reference_resize, width=70, height=5),
            [make_test_image(3, 200)],
        ),
    ],
    ids=["denoise", "equalize", "resize"],
)
def test_filter_matches_reference_implementation(spark, job, slow, extra):
    input_images = TEST_IMAGES + extra + TEST_IMAGES[-1:]
    for result, image in zip(
        run_image_transform(spark, job, input_images), input_images
    ):
        assert absolute_difference(result, slow(image)).mean() < 0.05


@pytest.mark.parametrize(
    ("query", "slow"),
    [
        (images.denoise_images, reference_denoise),
        (images.equalize_images, reference_equalize),
    ],
)
def test_filter_matches_reference_on_sample_table(spark, small_tables, query, slow):
    rows = collect_by_key(query(spark, small_tables))
    for source_row in read_table_rows(small_tables, "decoded_images"):
        row = rows[source_row["source_path"]]
        image = pixels.to_image_array(*map(source_row.get, pixels.IMAGE_COLUMNS))
        if image is None:
            assert row["pixels"] is row["mean_value"] is None
        else:
            assert row["mean_value"] == pytest.approx(row_to_image(row).mean())
            assert (
                image.size > 3000
                or absolute_difference(row_to_image(row), slow(image)).mean() < 0.1
            )


def test_resize_matches_reference_on_sample_table(spark, small_tables):
    rows = collect_by_key(images.resize_images(spark, small_tables))
    for source_row in read_table_rows(small_tables, "decoded_images"):
        row = rows[source_row["source_path"]]
        image = pixels.to_image_array(*map(source_row.get, pixels.IMAGE_COLUMNS))
        if image is None:
            assert row["diagonal"] is row["width"] is None
            continue
        expected = reference_resize(image, 512, 512)
        diagonal = np.frombuffer(row["diagonal"], np.uint8).reshape(512, 3)
        assert (row["width"], row["height"]) == (512, 512)
        assert (
            absolute_difference(diagonal, expected[range(512), range(512)]).max() <= 1
        )
        assert row["mean_value"] == pytest.approx(expected.mean(), abs=0.01)


def test_denoising_reduces_noise_and_keeps_solid_colour_uniform(spark):
    clean = make_test_image(40, 40, noise=0)
    noisy = make_test_image(40, 40, noise=10)
    denoised, denoised_solid = run_image_transform(
        spark, pixels.denoise_images, [noisy, SOLID_COLOUR_IMAGE]
    )
    assert (
        absolute_difference(denoised, clean).mean()
        < 0.6 * absolute_difference(noisy, clean).mean()
    )
    assert len(np.unique(denoised_solid.reshape(-1, 3), axis=0)) == 1


def test_opencv_denoiser_is_used_only_when_enabled(monkeypatch):
    monkeypatch.setitem(sys.modules, "cv2", mock_cv2 := MagicMock())
    for use_opencv in (False, True):
        pixels.build_cleaning_steps(
            PixelSettings(denoise_strength=4, denoise_with_opencv=use_opencv)
        )[0](SOLID_COLOUR_IMAGE)
    (call,) = mock_cv2.fastNlMeansDenoisingColored.call_args_list
    assert call.kwargs == {
        "h": 4,
        "hColor": 4,
        "templateWindowSize": 7,
        "searchWindowSize": 21,
    }


def test_missing_target_size_and_unknown_colour_space_are_no_ops(spark):
    for transform in (
        lambda df: pixels.resize_images(df, None),
        lambda df: pixels.convert_colorspace(df, "BGR"),
    ):
        assert all(
            map(
                np.array_equal,
                run_image_transform(spark, transform, TEST_IMAGES),
                TEST_IMAGES,
            )
        )


def test_large_outputs_preserve_order_across_batches(spark):
    input_images = [np.full((2, 2, 3), intensity, np.uint8) for intensity in range(20)]
    resized = run_image_transform(
        spark, lambda df: pixels.resize_images(df.coalesce(1)), input_images
    )
    for intensity, image in enumerate(resized):
        assert np.array_equal(image, np.full((512, 512, 3), intensity))
