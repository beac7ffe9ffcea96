"""Decode image files into image DataFrames and encode them back, without a shuffle."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stillroom import schemas
from stillroom.core.batches import map_rows, timed
from stillroom.core.relational import with_columns
from stillroom.core.runtime import ship_package
from stillroom.functions import sql
from stillroom.functions.runs import content_hash
from stillroom.imaging import color, exif, jvm, webp
from stillroom.operators.pixels import IMAGE_COLUMNS, to_image_array
from stillroom.settings import check_output_format

# Detect the format from magic bytes. The PNG reader stops before the IEND chunk, so check for it here.
_JDK_FORMAT = """
    CASE WHEN startswith(content, X'FFD8FF') THEN 'JPEG'
         WHEN startswith(content, X'89504E47') AND contains(content, X'49454E44AE426082') THEN 'PNG'
         WHEN startswith(content, X'424D') THEN 'BMP'
         WHEN startswith(content, X'49492A00') OR startswith(content, X'4D4D002A') THEN 'TIFF' END"""
_IS_WEBP = (
    "startswith(content, binary('RIFF')) AND substr(content, 9, 4) = binary('WEBP')"
)

_MAX_SIDE = {"JPEG": 65500, "PNG": 2**31 - 1, "WEBP": webp.MAX_DIMENSION}
_PNG_COMPRESSION = 6
_WEBP_PIXELS_PER_BYTE = 8
_INSPECTION_SCHEMA = schemas.columns(orientation=schemas.INT, webp=jvm.DECODED_SCHEMA)
_ENCODED_SCHEMA = schemas.columns(content=schemas.BINARY, _ms=schemas.DOUBLE)


def decode_images(
    files: DataFrame,
    duration_col: str | None = None,
    upright: bool = False,
    palette_col: str | None = None,
) -> DataFrame:
    """Replace ``content`` with ``width``, ``height``, ``pixels`` and ``lossless`` (all null for unreadable files).

    The format is detected from the content, not the file name. Greyscale is replicated across channels, palettes
    are expanded, and alpha and colour profiles are dropped. An intact image that doesn't fit in memory fails the job
    and reports its path. With ``upright``, the Exif ``orientation`` is applied to each image and added as a column.

    ``palette_col`` names an output column for palettes. Where it is non-null, ``pixels`` holds packed indices for
    ``color.from_palette``, which are 3 to 24 times smaller to transfer to Python. Reoriented images have no palette.
    """
    jvm.register_codecs(files.sparkSession)
    ship_package(files.sparkSession)
    udf_input = F.expr("content" if upright else f"if({_IS_WEBP}, content, NULL)")
    inspected = files.withColumn(
        "_seen", F.arrow_udf(_make_inspect_udf(upright), _INSPECTION_SCHEMA)(udf_input)
    )
    path_expr = next(
        (
            name
            for name in ("path", "processed_path", "source_path")
            if name in files.columns
        ),
        "'in a row'",
    )
    jdk_decode_expr = f"{jvm.DECODE_UDF}(content, {_JDK_FORMAT}, {path_expr}, {bool(palette_col)}, _seen.orientation)"
    fields = {name: f"_image.{name}" for name in (*IMAGE_COLUMNS, "lossless")}
    if upright:
        fields["orientation"] = "if(_image IS NULL, NULL, _seen.orientation)"
    if palette_col:
        fields[palette_col] = "_image.palette"
    if duration_col:
        fields[duration_col] = "_image.ms"
    decoded = with_columns(inspected, _image=f"coalesce({jdk_decode_expr}, _seen.webp)")
    return with_columns(decoded, **fields).drop("content", "_seen", "_image")


def with_pixel_counts(files: DataFrame) -> DataFrame:
    """Add the ``pixel_count`` declared in each file's header, as an estimate of processing cost."""
    jvm.register_codecs(files.sparkSession)
    webp_estimate = f"if({_IS_WEBP}, {_WEBP_PIXELS_PER_BYTE}L * length(content), 0)"
    return with_columns(
        files,
        pixel_count=f"{jvm.MEASURE_UDF}(content, {_JDK_FORMAT}) + {webp_estimate}",
    )


def encode_images(
    images: DataFrame,
    output_format: str = "JPEG",
    quality: int = 90,
    duration_col: str | None = None,
) -> DataFrame:
    """Encode each image, replacing ``pixels`` with ``content``, ``file_size_bytes`` and ``image_hash``.

    Files always store true colours: pixels are interpreted as BGR unless a ``colorspace`` column specifies ``RGB``
    or ``GRAY``. Rows whose buffer length doesn't match their dimensions get nulls. Valid images that exceed the
    format's size limit keep their dimensions and get an ``encode_error`` instead of content.
    """
    check_output_format(output_format, quality)
    colorspace_expr = (
        "coalesce(colorspace, 'BGR')" if "colorspace" in images.columns else "'BGR'"
    )
    is_valid = f"width > 0 AND height > 0 AND length(pixels) = if({colorspace_expr} = 'GRAY', 1D, 3D) * width * height"
    within_size_limit = f"greatest(width, height) <= {_MAX_SIDE[output_format]}"
    validated = with_columns(
        images,
        width=f"if({is_valid}, width, NULL)",
        height=f"if({is_valid}, height, NULL)",
        pixels=f"if({is_valid} AND {within_size_limit}, pixels, NULL)",
        encode_error=f"if({is_valid} AND NOT {within_size_limit}, 'too large for {output_format}', NULL)",
        _space=colorspace_expr,
    )
    if output_format == "WEBP":
        encoded = map_rows(
            validated,
            _encode_webp,
            (*IMAGE_COLUMNS, "_space"),
            _ENCODED_SCHEMA,
            drops=["pixels"],
        )
    else:
        jvm.register_codecs(images.sparkSession)
        level = sql.double(
            quality / 100 if output_format == "JPEG" else 1 - _PNG_COMPRESSION / 9
        )
        encoded = with_columns(
            validated,
            _file=f"{jvm.ENCODE_UDF}(pixels, width, height, _space, '{output_format}', {level})",
        )
        encoded = with_columns(encoded, content="_file.content", _ms="_file.ms")
    metadata_exprs = {
        "file_size_bytes": "bigint(length(content))",
        "image_hash": content_hash("content"),
    }
    if duration_col:
        metadata_exprs[duration_col] = "_ms"
    return with_columns(encoded, **metadata_exprs).drop(
        "pixels", "_space", "_file", "_ms"
    )


def _make_inspect_udf(upright: bool) -> Callable:
    """Build a UDF that reads the Exif orientation and decodes WEBP files, so both share one Python worker."""
    arrow_type = to_arrow_type(_INSPECTION_SCHEMA)

    def inspect_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield each image as soon as it is decoded, since a batch of files may decompress to gigabytes."""
        for batch in batches:
            results = []
            for scalar in batch:
                content = scalar.as_py() or b""
                orientation = (
                    exif.read_orientation(content)
                    if upright
                    else exif.DEFAULT_ORIENTATION
                )
                results.append(
                    (orientation, image := _decode_webp(content, orientation))
                )
                if image:
                    yield pa.array(results, arrow_type)
                    results = []
            if results:
                yield pa.array(results, arrow_type)

    return inspect_batches


def _decode_webp(content: bytes, orientation: int) -> tuple | None:
    is_webp = content.startswith(b"RIFF") and content.startswith(b"WEBP", 8)
    image, elapsed_ms = timed(webp.decode, content) if is_webp else (None, None)
    if image is None:
        return None
    oriented = exif.apply_orientation(image, orientation)
    return (
        oriented.shape[1],
        oriented.shape[0],
        oriented.tobytes(),
        webp.is_lossless(content),
        elapsed_ms,
        None,
    )


def _encode_webp(rows: Iterator[tuple]) -> Iterator[tuple]:
    for width, height, pixels, colorspace in rows:
        image = to_image_array(width, height, pixels, 1 if colorspace == "GRAY" else 3)
        if image is None:
            yield None, None
        else:
            yield timed(
                webp.encode,
                color.to_colorspace(image, "RGB") if colorspace == "RGB" else image,
            )
