"""Colour space conversions between 8-bit BGR, greyscale and 8-bit CIE Lab."""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Linear RGB (sRGB primaries) to XYZ matrix, and the D65 white point.
_XYZ_FROM_RGB = np.array(
    [
        [0.412453, 0.357580, 0.180423],
        [0.212671, 0.715160, 0.072169],
        [0.019334, 0.119193, 0.950227],
    ]
)
_WHITE_POINT = np.array([0.950456, 1.0, 1.088754])

# Maps the cube roots of X, Y and Z to 8-bit L, a and b.
_LAB_FROM_ROOTS = np.array([[0, 116 * 2.55, 0], [500, -500, 0], [0, 200, -200]])
_LAB_OFFSET = np.array([-16 * 2.55, 128, 128])
_LAB_DELTA = 6 / 29
_CHUNK_BYTES = 1 << 15

_XYZ_FROM_BGR = _XYZ_FROM_RGB[:, ::-1] / _WHITE_POINT[:, None]
_BGR_FROM_XYZ = np.linalg.inv(_XYZ_FROM_BGR)
_ROOTS_FROM_LAB = np.linalg.inv(_LAB_FROM_ROOTS)
_LEVELS = np.arange(256) / 255
_SRGB_TO_LINEAR = np.where(
    _LEVELS <= 0.04045, _LEVELS / 12.92, ((_LEVELS + 0.055) / 1.055) ** 2.4
)


def to_uint8(values: np.ndarray) -> np.ndarray:
    """Round half to even and clip to 0..255."""
    return np.rint(values).clip(0, 255).astype(np.uint8)


def to_colorspace(picture: np.ndarray, colorspace: str) -> np.ndarray:
    """Convert a BGR image to ``RGB`` or to ``GRAY`` (one luma channel). Any other name returns it unchanged."""
    if colorspace == "GRAY":
        return (
            (picture @ np.array([[114], [587], [299]], np.int32) + 500) // 1000
        ).astype(np.uint8)
    return (
        np.stack([picture[..., 2], picture[..., 1], picture[..., 0]], axis=-1)
        if colorspace == "RGB"
        else picture
    )


def from_palette(
    indices: bytes, width: int, height: int, colours: np.ndarray
) -> np.ndarray:
    """Decode bit-packed indices into a palette of 2, 4, 16 or 256 colours. Input rows are padded to whole bytes."""
    byte_to_pixels = colours.take(_build_unpack_table(len(colours)), axis=0).reshape(
        256, -1
    )
    rows = byte_to_pixels.take(np.frombuffer(indices, np.uint8), axis=0).reshape(
        height, -1, 3
    )
    return np.ascontiguousarray(rows[:, :width])


@dataclass(slots=True, eq=False)
class PalettePicture:
    """A palette image in the packed format that ``from_palette`` reads, 3 to 24 times smaller than when decoded."""

    indices: bytes
    width: int
    height: int
    colours: np.ndarray

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of the decoded image array."""
        return self.height, self.width, 3

    @property
    def nbytes(self) -> int:
        """The size of the packed pixels in bytes."""
        return len(self.indices)

    def channel_sums(self, top: int, bottom: int, left: int, right: int) -> np.ndarray:
        """Return the exact per-channel sums over a rectangle, computed from its palette index histogram."""
        bit_depth = len(self.colours).bit_length() - 1
        byte_slice, mask = _byte_slice_and_mask(left * bit_depth, right * bit_depth)
        block = np.frombuffer(self.indices, np.uint8).reshape(self.height, -1)[
            top:bottom, byte_slice
        ]
        counts = _count_palette_indices(
            (block if mask is None else block & mask).ravel(), len(self.colours)
        )
        # Subtract the masked pixels, which were counted as index 0.
        counts[0] -= block.size * 8 // bit_depth - (bottom - top) * (right - left)
        return counts @ self.colours


@functools.lru_cache(maxsize=1024)
def _byte_slice_and_mask(start: int, stop: int) -> tuple[slice, np.ndarray | None]:
    """Return the byte slice covering a bit range and a mask that clears bits outside it (``None`` if byte-aligned)."""
    left_pad, right_pad = start % 8, -stop % 8
    mask = (
        np.packbits(
            np.repeat([False, True, False], [left_pad, stop - start, right_pad])
        )
        if left_pad or right_pad
        else None
    )
    return slice(start // 8, (stop + right_pad) // 8), mask


def _count_palette_indices(packed: np.ndarray, colours: int) -> np.ndarray:
    if colours == 2:
        set_bits = int(
            np.bitwise_count(
                np.frombuffer(packed.tobytes() + bytes(-packed.size % 8), np.uint64)
            ).sum()
        )
        return np.array([8 * packed.size - set_bits, set_bits])
    byte_counts = np.bincount(packed, minlength=256)
    indices = _build_unpack_table(colours)
    return np.bincount(indices.ravel(), byte_counts.repeat(indices.shape[1])).astype(
        np.int64
    )


@functools.cache
def _build_unpack_table(colours: int) -> np.ndarray:
    bit_depth = colours.bit_length() - 1
    return (
        np.arange(256)[:, None] >> np.arange(8 - bit_depth, -1, -bit_depth)
    ) % colours


def _chunked_by_rows(
    convert: Callable[[np.ndarray, bool], np.ndarray],
) -> Callable[[np.ndarray, bool], np.ndarray]:
    """Decorate a conversion to run on chunks of rows, since a whole photograph in float64 would take gigabytes."""

    @functools.wraps(convert)
    def wrapper(picture: np.ndarray, srgb: bool) -> np.ndarray:
        return np.vstack(
            [
                convert(chunk, srgb)
                for chunk in np.array_split(picture, picture.size // _CHUNK_BYTES + 1)
            ]
        )

    return wrapper


@_chunked_by_rows
def to_lab(picture: np.ndarray, srgb: bool) -> np.ndarray:
    """Convert a BGR image to 8-bit Lab. The input is sRGB-encoded if ``srgb`` is true, otherwise linear."""
    xyz = (_SRGB_TO_LINEAR if srgb else _LEVELS)[picture] @ _XYZ_FROM_BGR.T
    roots = np.where(
        xyz > _LAB_DELTA**3, np.cbrt(xyz), xyz / (3 * _LAB_DELTA**2) + 4 / 29
    )
    return to_uint8(roots @ _LAB_FROM_ROOTS.T + _LAB_OFFSET)


@_chunked_by_rows
def from_lab(lab: np.ndarray, srgb: bool) -> np.ndarray:
    """Convert 8-bit Lab to BGR. This is the inverse of ``to_lab``."""
    roots = (lab - _LAB_OFFSET) @ _ROOTS_FROM_LAB.T
    xyz = np.where(
        roots > _LAB_DELTA,
        roots * roots * roots,
        (roots - 4 / 29) * (3 * _LAB_DELTA**2),
    )
    bgr = (xyz @ _BGR_FROM_XYZ.T).clip(0, 1)
    if srgb:
        bgr = np.where(bgr <= 0.0031308, 12.92 * bgr, 1.055 * bgr ** (1 / 2.4) - 0.055)
    return to_uint8(255 * bgr)
