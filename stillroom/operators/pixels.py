"""Transforms and quality metrics for image DataFrames.

An image DataFrame has ``width``, ``height`` and ``pixels`` (row-major, top to bottom, BGR). Every transform here
runs in a single pass without a shuffle and preserves all rows and other columns. Rows whose buffer length doesn't
match their dimensions get nulls.
"""

import hashlib
import time
from collections import OrderedDict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from stillroom import schemas
from stillroom.core.batches import map_rows
from stillroom.core.relational import with_columns, aggregate_by
from stillroom.functions import sql
from stillroom.imaging import color, filters, jvm
from stillroom.settings import PixelSettings

ImageTransform = Callable[[np.ndarray], np.ndarray]

IMAGE_COLUMNS = ("width", "height", "pixels")

# Output columns a transform can return. Requesting only summary columns avoids sending pixels back to the JVM.
OUTPUTS = {
    "width": (schemas.INT, lambda image: image.shape[1]),
    "height": (schemas.INT, lambda image: image.shape[0]),
    "pixels": (schemas.BINARY, lambda image: image.tobytes()),
    "tensor": (
        schemas.VECTOR,
        lambda image: image.ravel().astype(np.float32, copy=False),
    ),
    "pixel_sha256": (
        schemas.TEXT,
        lambda image: hashlib.sha256(image.tobytes()).hexdigest(),
    ),
    "mean_value": (
        schemas.DOUBLE,
        lambda image: int(image.sum(axis=0, dtype=np.uint32).sum()) / image.size,
    ),
    "diagonal": (schemas.BINARY, lambda image: image.diagonal().T.tobytes()),
    "laplacian_variance": (schemas.DOUBLE, filters.laplacian_variance),
}

# Laplacian variance thresholds.
BLURRY_THRESHOLD = 50
SHARP_THRESHOLD = 100
FULL_QUALITY_VARIANCE = 1000

# ImageNet channel statistics, in RGB order.
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)

_REMEMBERED_RESULTS = 32
_REMEMBERED_PICTURE_BYTES = 1 << 20


def to_image_array(
    width: int | None, height: int | None, pixels: bytes | None, channels: int = 3
) -> np.ndarray | None:
    """Return the pixels as an array, or ``None`` unless the dimensions are positive and match the buffer length."""
    if (
        not pixels
        or not width
        or not height
        or width < 0
        or len(pixels) != channels * width * height
    ):
        return None
    return np.frombuffer(pixels, np.uint8).reshape(height, width, channels)


def transform_images(
    images: DataFrame,
    steps: Sequence[ImageTransform],
    outputs: Sequence[str] = IMAGE_COLUMNS,
    duration_col: str | None = None,
) -> DataFrame:
    """Apply all steps in one pass and replace the image columns with the requested ``OUTPUTS``.

    Each task keeps an LRU cache of results, so frequently repeated images, such as placeholders, are
    rarely reprocessed. ``duration_col`` names an output column for per-row processing time in milliseconds.
    """

    def transform_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        cache = OrderedDict()
        for width, height, pixels in rows:
            start_time = time.perf_counter()
            if (image := to_image_array(width, height, pixels)) is None:
                yield (None,) * (len(outputs) + 1)
                continue
            key = width, hashlib.blake2b(pixels).digest()
            if (result := cache.get(key)) is not None:
                cache.move_to_end(key)
            else:
                for step in steps:
                    image = step(image)
                result = [OUTPUTS[name][1](image) for name in outputs]
                if image.nbytes <= _REMEMBERED_PICTURE_BYTES:
                    cache[key] = result
                if len(cache) > _REMEMBERED_RESULTS:
                    cache.popitem(last=False)
            yield *result, 1000 * (time.perf_counter() - start_time)

    output_types = {name: OUTPUTS[name][0] for name in outputs} | {
        duration_col or "_ms": schemas.DOUBLE
    }
    return map_rows(
        images,
        transform_rows,
        IMAGE_COLUMNS,
        schemas.columns(**output_types),
        drops=IMAGE_COLUMNS,
    ).drop("_ms")


def clean_images(
    images: DataFrame,
    settings: PixelSettings,
    outputs: Sequence[str],
    duration_col: str,
) -> DataFrame:
    """Apply all cleaning steps enabled in ``settings``, without a shuffle."""
    if not settings.denoise_strength or settings.denoise_with_opencv:
        return transform_images(
            images, build_cleaning_steps(settings), outputs, duration_col
        )
    cleaned = transform_images(
        _apply_denoising(images, settings.denoise_strength),
        build_cleaning_steps(settings),
        outputs,
        duration_col,
    )
    return with_columns(
        cleaned, **{duration_col: f"{duration_col} + _denoise_ms"}
    ).drop("_denoise_ms")


def build_cleaning_steps(settings: PixelSettings) -> list[ImageTransform]:
    """Return the enabled steps that run in Python. Channel order is unchanged, as files always store true colours."""
    denoise = partial(filters.denoise_with_opencv, strength=settings.denoise_strength)
    steps = [
        (settings.denoise_strength and settings.denoise_with_opencv, denoise),
        (
            settings.sharpen_kernel,
            partial(filters.sharpen, kernel=settings.sharpen_kernel),
        ),
        (
            settings.equalize_clip,
            partial(
                filters.equalize,
                clip=settings.equalize_clip,
                grid=settings.equalize_grid,
            ),
        ),
        (settings.target_size, partial(filters.resize, size=settings.target_size)),
        (
            settings.colorspace == "GRAY",
            partial(color.to_colorspace, colorspace="GRAY"),
        ),
    ]
    return [step for enabled, step in steps if enabled]


def denoise_images(
    images: DataFrame, strength: float = 10.0, outputs: Sequence[str] = IMAGE_COLUMNS
) -> DataFrame:
    """Remove sensor noise using colour non-local means with 7x7 patches and a 21x21 search window."""
    return transform_images(
        _apply_denoising(images, strength).drop("_denoise_ms"), [], outputs
    )


def _apply_denoising(images: DataFrame, strength: float) -> DataFrame:
    jvm.register_denoiser(images.sparkSession)
    is_valid = "width > 0 AND height > 0 AND length(pixels) = 3D * width * height"
    denoised = with_columns(
        images,
        _clean=f"{jvm.DENOISE_UDF}(if({is_valid}, pixels, NULL), width, height, {sql.double(strength)})",
    )
    return with_columns(denoised, pixels="_clean.pixels", _denoise_ms="_clean.ms").drop(
        "_clean"
    )


def sharpen_images(
    images: DataFrame, kernel: int = 3, outputs: Sequence[str] = IMAGE_COLUMNS
) -> DataFrame:
    """Sharpen with an unsharp mask."""
    return transform_images(images, [partial(filters.sharpen, kernel=kernel)], outputs)


def equalize_images(
    images: DataFrame,
    clip: float = 2.0,
    grid: tuple[int, int] = (8, 8),
    outputs: Sequence[str] = IMAGE_COLUMNS,
) -> DataFrame:
    """Enhance local contrast with adaptive histogram equalisation (CLAHE) on the lightness channel."""
    return transform_images(
        images, [partial(filters.equalize, clip=clip, grid=grid)], outputs
    )


def resize_images(
    images: DataFrame,
    size: tuple[int, int] | None = (512, 512),
    outputs: Sequence[str] = IMAGE_COLUMNS,
) -> DataFrame:
    """Resize to exactly (width, height), ignoring aspect ratio. Resizing is skipped if ``size`` is ``None``."""
    return transform_images(
        images, [partial(filters.resize, size=size)] if size else [], outputs
    )


def convert_colorspace(
    images: DataFrame, colorspaces: Sequence[str] = ("RGB",)
) -> DataFrame:
    """Return one row per image and colour space. Names other than ``RGB`` and ``GRAY`` leave pixels unchanged."""

    def convert_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for width, height, pixels, colorspace in rows:
            if (image := to_image_array(width, height, pixels)) is None:
                yield None, None, None, None
            else:
                converted = color.to_colorspace(image, colorspace)
                yield width, height, converted.shape[2], converted.tobytes()

    names = [colorspaces] if isinstance(colorspaces, str) else colorspaces
    exploded = with_columns(images, colorspace=f"explode({sql.string_array(names)})")
    output_schema = schemas.columns(
        width=schemas.INT,
        height=schemas.INT,
        channels=schemas.INT,
        pixels=schemas.BINARY,
    )
    return map_rows(
        exploded, convert_rows, (*IMAGE_COLUMNS, "colorspace"), output_schema
    )


def normalize_pixels(
    images: DataFrame,
    mean: Sequence[float] = CHANNEL_MEAN,
    std: Sequence[float] = CHANNEL_STD,
) -> DataFrame:
    """Replace ``pixels`` with a flat float ``tensor`` in RGB order, computed as (byte / 255 - mean) / std."""
    steps = [lambda image: (image[..., ::-1] / 255 - mean) / std]
    return transform_images(images, steps, ("width", "height", "tensor"))


def image_sharpness(images: DataFrame, keep_image: bool = False) -> DataFrame:
    """Compute each image's ``laplacian_variance``, a ``quality_score`` from 0 to 1 and a ``blurry`` flag."""
    return with_columns(
        transform_images(
            images, [], [*(IMAGE_COLUMNS if keep_image else ()), "laplacian_variance"]
        ),
        quality_score=f"if(laplacian_variance > {FULL_QUALITY_VARIANCE}, 1D, laplacian_variance / {FULL_QUALITY_VARIANCE})",
        blurry=f"laplacian_variance < {BLURRY_THRESHOLD}",
    )


def quality_by_run(images: DataFrame) -> DataFrame:
    """Compute total, scored and blurry image counts and the mean quality score for each run."""
    return aggregate_by(
        image_sharpness(images.selectExpr("run_id", *IMAGE_COLUMNS)),
        ["run_id"],
        "count(*) AS total_images",
        "count(quality_score) AS scored_images",
        "count_if(blurry) AS blurry_images",
        "avg(quality_score) AS avg_quality",
    )


def apply_sharpness_check(images: DataFrame) -> DataFrame:
    """Reject blurry images, sharpen borderline ones and pass sharp ones through. Adds ``status`` and ``sharpened``."""

    def check_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for width, height, pixels in rows:
            if (image := to_image_array(width, height, pixels)) is None:
                yield "error", False, None, None
            elif (variance := filters.laplacian_variance(image)) < BLURRY_THRESHOLD:
                yield "rejected_blurry", False, variance, None
            elif variance > SHARP_THRESHOLD:
                yield "ok", False, variance, pixels
            else:
                yield "ok", True, variance, filters.sharpen(image).tobytes()

    output_schema = schemas.columns(
        status=schemas.TEXT,
        sharpened=schemas.BOOLEAN,
        laplacian_variance=schemas.DOUBLE,
        pixels=schemas.BINARY,
    )
    return map_rows(images, check_rows, IMAGE_COLUMNS, output_schema)
