"""Test images, image file builders, and naive reference implementations of the filters."""

import math
import struct
import zlib

import numpy as np
import pyarrow as pa

SHAPES = [(1, 1), (1, 9), (7, 1), (2, 3), (8, 8), (16, 11), (13, 37)]

RGB_TO_XYZ = np.array(
    [
        [0.412453, 0.357580, 0.180423],
        [0.212671, 0.715160, 0.072169],
        [0.019334, 0.119193, 0.950227],
    ]
)
D65_WHITE_POINT = np.array([0.950456, 1, 1.088754])


def make_test_image(
    height: int, width: int, noise: float = 6, seed: int = 0
) -> np.ndarray:
    y, x = np.mgrid[:height, :width]
    gradient = np.stack(
        [40 + 3 * x + 20 * seed, 200 - 4 * y, 128 + 90 * np.sin((x + y) / 6 + seed)],
        axis=-1,
    )
    return (
        (gradient + np.random.default_rng(seed).normal(0, noise, gradient.shape))
        .clip(0, 255)
        .astype(np.uint8)
    )


def make_images_df(spark, images: list[np.ndarray]):
    """Build a DataFrame of the images keyed by index (0, 1, ...), followed by invalid image rows."""
    rows = [(image.shape[1], image.shape[0], image.tobytes()) for image in images]
    rows += [(None, None, None), (-1, -1, b"abc"), (2, 2, b"short"), (0, 0, b"")]
    table = pa.table(
        [map(str, range(len(rows))), *zip(*rows)],
        ["source_path", "width", "height", "pixels"],
    )
    return spark.createDataFrame(
        table, "source_path string, width int, height int, pixels binary"
    )


def make_files_df(spark, files: dict[str, bytes]):
    return spark.createDataFrame(
        pa.table({"path": list(files), "content": list(files.values())})
    )


def row_to_image(row: dict) -> np.ndarray:
    return np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], -1
    )


def build_png(
    samples: np.ndarray,
    colour_type: int = 2,
    bit_depth: int = 8,
    width: int | None = None,
    **chunks: bytes
) -> bytes:
    """Build a PNG file from samples that are already in PNG storage order."""
    header = struct.pack(
        ">IIBBBBB",
        width or samples.shape[1],
        len(samples),
        bit_depth,
        colour_type,
        0,
        0,
        0,
    )
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in samples))
    return build_png_from_chunks(
        chunk_type.encode() + body
        for chunk_type, body in {"IHDR": header, **chunks, "IDAT": data}.items()
    )


def build_png_from_chunks(chunks) -> bytes:
    """Build a PNG file from chunks, each given as its type followed by its data. IEND is appended."""
    all_chunks = (*chunks, b"IEND")
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in all_chunks
    )


def encode_png(picture: np.ndarray) -> bytes:
    return build_png(picture[..., ::-1])


def build_packed_png(
    indices: np.ndarray, bit_depth: int, colour_type: int = 3, **chunks: bytes
) -> bytes:
    """Build a palette or greyscale PNG file with ``bit_depth`` bits per index."""
    bits = np.unpackbits(indices.astype(np.uint8)[..., None], axis=2)[
        ..., -bit_depth:
    ].reshape(len(indices), -1)
    return build_png(
        np.packbits(bits, axis=1), colour_type, bit_depth, indices.shape[1], **chunks
    )


def encode_bmp(picture: np.ndarray) -> bytes:
    height, width = picture.shape[:2]
    data = b"".join(row.tobytes() + bytes(-3 * width % 4) for row in picture[::-1])
    return (
        b"BM"
        + struct.pack(
            "<IIIIiiHH6I", 54 + len(data), 0, 54, 40, width, height, 1, 24, *[0] * 6
        )
        + data
    )


def build_blank_group4_tiff(size: int) -> bytes:
    """Build a Group 4 TIFF of a white square. Each row repeats the previous one, so it compresses to one bit."""
    data = b"\xff" * (size // 8) + b"\x00\x10\x01"
    tags = {
        256: size,
        257: size,
        258: 1,
        259: 4,
        262: 0,
        273: 8 + 2 + 8 * 12 + 4,
        278: size,
        279: len(data),
    }
    ifd_entries = b"".join(
        struct.pack("<HHII", tag, 3, 1, value) for tag, value in tags.items()
    )
    return b"II*\0" + struct.pack("<IH", 8, len(tags)) + ifd_entries + bytes(4) + data


def encode_cmyk_tiff(cmyk: np.ndarray) -> bytes:
    """Encode an array of CMYK pixels as a TIFF file."""
    (height, width), offset = cmyk.shape[:2], 8 + 2 + 9 * 12 + 4
    tags = [
        (256, 1, width),
        (257, 1, height),
        (258, 4, offset),
        (259, 1, 1),
        (262, 1, 5),
        (273, 1, offset + 8),
    ]
    tags += [(277, 1, 4), (278, 1, height), (279, 1, cmyk.size)]
    ifd_entries = b"".join(
        struct.pack("<HHII", tag, 3, count, value) for tag, count, value in tags
    )
    return (
        b"II*\0"
        + struct.pack("<IH", 8, len(tags))
        + ifd_entries
        + struct.pack("<I4H", 0, 8, 8, 8, 8)
        + cmyk.tobytes()
    )


def build_exif(orientation: int, order: str = "<") -> bytes:
    return (b"II" if order == "<" else b"MM") + struct.pack(
        order + "HIHHHIHHI", 42, 8, 1, 274, 3, 1, orientation, 0, 0
    )


def insert_jpeg_segment(jpeg: bytes, marker: int, payload: bytes) -> bytes:
    offset = 4 + int.from_bytes(jpeg[4:6])
    return (
        jpeg[:offset]
        + struct.pack(">BBH", 0xFF, marker, len(payload) + 2)
        + payload
        + jpeg[offset:]
    )


def encode_tiff(picture: np.ndarray) -> bytes:
    (height, width), data = picture.shape[:2], picture[..., ::-1].tobytes()
    offset = 8 + 2 + 9 * 12 + 4
    tags = [
        (256, 1, width),
        (257, 1, height),
        (258, 3, offset),
        (259, 1, 1),
        (262, 1, 2),
        (273, 1, offset + 6),
    ]
    tags += [(277, 1, 3), (278, 1, height), (279, 1, len(data))]
    ifd_entries = b"".join(
        struct.pack("<HHII", tag, 3, count, value) for tag, count, value in tags
    )
    return (
        b"II*\0"
        + struct.pack("<IH", 8, len(tags))
        + ifd_entries
        + struct.pack("<I3H", 0, 8, 8, 8)
        + data
    )


def reflect_index(index: int, size: int) -> int:
    while size > 1 and not 0 <= index < size:
        index = -index if index < 0 else 2 * size - 2 - index
    return index if size > 1 else 0


def extract_window(image: np.ndarray, rows: range, columns: range) -> np.ndarray:
    return image[
        np.ix_(
            [reflect_index(y, len(image)) for y in rows],
            [reflect_index(x, image.shape[1]) for x in columns],
        )
    ]


def bgr_to_lab(bgr: np.ndarray, gamma: bool) -> list[int]:
    rgb = [v / 255 for v in bgr[::-1].tolist()]
    if gamma:
        rgb = [v / 12.92 if v <= 0.04045 else ((v + 0.055) / 1.055) ** 2.4 for v in rgb]
    x, y, z = (
        t ** (1 / 3) if t > 216 / 24389 else (24389 / 27 * t + 16) / 116
        for t in RGB_TO_XYZ @ rgb / D65_WHITE_POINT
    )
    return [
        round((116 * y - 16) * 2.55),
        round(500 * (x - y) + 128),
        round(200 * (y - z) + 128),
    ]


def lab_to_bgr(lab: np.ndarray, gamma: bool) -> list[int]:
    y = (lab[0] / 2.55 + 16) / 116
    cube_roots = y + (lab[1] - 128) / 500, y, y - (lab[2] - 128) / 200
    rgb = np.linalg.solve(
        RGB_TO_XYZ,
        D65_WHITE_POINT
        * [t**3 if t > 6 / 29 else (116 * t - 16) * 27 / 24389 for t in cube_roots],
    ).clip(0, 1)
    if gamma:
        rgb = [
            12.92 * v if v <= 0.0031308 else 1.055 * v ** (1 / 2.4) - 0.055 for v in rgb
        ]
    return [round(255 * v) for v in rgb[::-1]]


def reference_denoise(picture: np.ndarray) -> np.ndarray:
    lab = np.apply_along_axis(bgr_to_lab, 2, picture, False)
    result = lab.copy()
    for y, x in np.ndindex(lab.shape[:2]):
        search_window = extract_window(
            lab, range(y - 13, y + 14), range(x - 13, x + 14)
        )
        for channels in ([0], [1, 2]):
            patches = np.lib.stride_tricks.sliding_window_view(
                search_window[..., channels], (7, 7), axis=(0, 1)
            )
            weights = np.exp(
                -((patches - patches[10, 10]) ** 2).mean(axis=(2, 3, 4)) / 100
            )
            result[y, x, channels] = np.rint(
                np.tensordot(weights, patches[..., 3, 3]) / weights.sum()
            )
    return np.apply_along_axis(lab_to_bgr, 2, result, False)


def reference_equalize(picture: np.ndarray) -> np.ndarray:
    lab = np.apply_along_axis(bgr_to_lab, 2, picture, True)
    height, width = lab.shape[:2]
    tile_h, tile_w = (
        (height // 8, width // 8)
        if height % 8 == width % 8 == 0
        else (height // 8 + 1, width // 8 + 1)
    )
    luts = {}
    for row, column in np.ndindex(8, 8):
        tile = extract_window(
            lab[..., 0],
            range(row * tile_h, (row + 1) * tile_h),
            range(column * tile_w, (column + 1) * tile_w),
        )
        histogram = np.bincount(tile.ravel(), minlength=256).clip(
            0, max(1, tile.size // 128)
        )
        excess_per_bin, remainder = divmod(tile.size - histogram.sum(), 256)
        histogram += excess_per_bin
        for i in range(remainder):
            histogram[i * (256 // remainder)] += 1
        luts[row, column] = np.rint(255 * histogram.cumsum() / tile.size)
    for y, x in np.ndindex(height, width):
        row, column = min(max(y / tile_h - 0.5, 0), 7), min(max(x / tile_w - 0.5, 0), 7)
        weights = {
            (r, c): max(0, 1 - abs(r - row)) * max(0, 1 - abs(c - column))
            for r, c in luts
        }
        lab[y, x, 0] = round(
            sum(
                weight * luts[tile][lab[y, x, 0]]
                for tile, weight in weights.items()
                if weight
            )
        )
    return np.apply_along_axis(lab_to_bgr, 2, lab, True)


def reference_resize(picture: np.ndarray, width: int, height: int) -> np.ndarray:
    def resample_and_transpose(values: np.ndarray, output_size: int) -> np.ndarray:
        rows = []
        for i in range(output_size):
            centre = (i + 0.5) * len(values) / output_size - 0.5
            taps = np.arange(math.floor(centre) - 3, math.floor(centre) + 5)
            weights = np.sinc(taps - centre) * np.sinc((taps - centre) / 4)
            rows.append(
                np.tensordot(
                    weights / weights.sum(), values[taps.clip(0, len(values) - 1)], 1
                )
            )
        return np.array(rows).swapaxes(0, 1)

    return np.rint(
        resample_and_transpose(resample_and_transpose(picture, height), width)
    ).clip(0, 255)
