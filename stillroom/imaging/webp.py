"""WebP support, the one format the JDK lacks: a minimal lossless encoder (RFC 9649) and a libwebp-based decoder."""

import ctypes
import ctypes.util
import functools
import heapq
import struct

import numpy as np

MAX_DIMENSION = 16383

# The order in which the format stores the lengths of its code-length code.
_CODE_LENGTH_ORDER = (17, 18, 0, 1, 2, 3, 4, 5, 16, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15)
_BLOCK_BITS = 9
_PREDICT_FROM_ABOVE = 2
_LONGEST_CODE = 15


def encode(picture: np.ndarray) -> bytes:
    """Encode an image as lossless WebP using subtract-green, top-pixel prediction and Huffman-coded residuals."""
    height, width = picture.shape[:2]
    planes = np.broadcast_to(picture, (height, width, 3))[..., [1, 2, 0, 0]]
    planes[..., 1:3] -= planes[..., :1]
    planes[..., 3] = 0
    residuals = np.diff(planes, axis=0, prepend=np.uint8(0))
    residuals[0] = np.diff(planes[0], axis=0, prepend=np.uint8(0))

    # Each field is (value, number of bits).
    fields = [(0x2F, 8), (width - 1, 14), (height - 1, 14), (0, 4)]
    fields += [(1, 1), (2, 2)]  # Subtract-green transform
    fields += (
        [(1, 1), (0, 2), (_BLOCK_BITS - 2, 3), (0, 1)]
        + _single_symbol_code(_PREDICT_FROM_ABOVE)
        + 4 * _single_symbol_code(0)
    )
    fields += [(0, 3)]  # No more transforms, no colour cache, one prefix code group
    encoded_channels = []
    for symbols, alphabet_size in zip(residuals.reshape(-1, 4).T, (280, 256, 256, 256)):
        header_fields, codes = _build_huffman_code(
            np.bincount(symbols, minlength=alphabet_size)
        )
        fields += header_fields
        encoded_channels.append(codes[symbols])
    fields += _single_symbol_code(
        0
    )  # No backward references, so the distance code is unused

    values, lengths = np.concatenate(
        [np.array(fields, "<u2"), np.hstack(encoded_channels).reshape(-1, 2)]
    ).T
    bits = np.unpackbits(values.copy().view(np.uint8), bitorder="little").reshape(
        -1, 16
    )
    stream = np.packbits(
        bits[np.arange(16) < lengths[:, None]], bitorder="little"
    ).tobytes()
    chunk = (
        b"WEBPVP8L" + struct.pack("<I", len(stream)) + stream + bytes(len(stream) % 2)
    )
    return b"RIFF" + struct.pack("<I", len(chunk)) + chunk


def _single_symbol_code(symbol: int) -> list[tuple[int, int]]:
    return [(0b101, 3), (symbol, 8)]


def _build_huffman_code(counts: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Build a canonical Huffman code and return its header fields and each symbol's (code, length)."""
    codes = np.zeros((len(counts), 2), "<u2")
    if np.count_nonzero(counts) == 1:
        return _single_symbol_code(int(counts.argmax())), codes
    while max(lengths := _code_lengths(counts)) > _LONGEST_CODE:
        counts = (counts + 1) // 2
    next_code = 0
    for length, symbol in sorted(
        (length, symbol) for symbol, length in enumerate(lengths) if length
    ):
        codes[symbol] = (
            _reverse_bits(next_code >> (_LONGEST_CODE - length), length),
            length,
        )
        next_code += 1 << (_LONGEST_CODE - length)
    code_length_header = [
        (0, 1),
        (len(_CODE_LENGTH_ORDER) - 4, 4),
        *((4 * (n < 16), 3) for n in _CODE_LENGTH_ORDER),
        (0, 1),
    ]
    return (
        code_length_header + [(_reverse_bits(length, 4), 4) for length in lengths],
        codes,
    )


def _code_lengths(counts: np.ndarray) -> list[int]:
    lengths = [0] * len(counts)
    heap = sorted(
        (count, [symbol]) for symbol, count in enumerate(counts.tolist()) if count
    )
    while len(heap) > 1:
        (left_count, left_symbols), (right_count, right_symbols) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for symbol in left_symbols + right_symbols:
            lengths[symbol] += 1
        heapq.heappush(heap, (left_count + right_count, left_symbols + right_symbols))
    return lengths


@functools.cache
def _reverse_bits(code: int, length: int) -> int:
    return int(f"{code:0{length}b}"[::-1], 2)


def decode(content: bytes) -> np.ndarray | None:
    """Decode a WebP file to a BGR image, or return ``None`` if it is corrupt.

    A file shorter than its declared size is corrupt. Any other file requires libwebp, and raises if it is missing.
    """
    if len(content) < 8 + int.from_bytes(content[4:8], "little"):
        return None
    if not can_decode():
        raise RuntimeError("Reading WEBP files needs libwebp on every executor")
    library = _load_libwebp()
    width = ctypes.c_int()
    height = ctypes.c_int()
    size = ctypes.c_size_t(len(content))
    if not library.WebPGetInfo(
        content, size, ctypes.byref(width), ctypes.byref(height)
    ):
        return None
    image = np.empty((height.value, width.value, 3), np.uint8)
    output_args = (
        ctypes.c_void_p(image.ctypes.data),
        ctypes.c_size_t(image.size),
        3 * width.value,
    )
    return image if library.WebPDecodeBGRInto(content, size, *output_args) else None


def is_lossless(content: bytes) -> bool:
    """Return whether the file's image chunk is lossless (VP8L)."""
    offset = 12
    while offset < len(content) and content[offset : offset + 4] not in (
        b"VP8 ",
        b"VP8L",
    ):
        size = int.from_bytes(content[offset + 4 : offset + 8], "little")
        offset += 8 + size + size % 2
    return content[offset : offset + 4] == b"VP8L"


def can_decode() -> bool:
    """Return whether libwebp is installed on this machine."""
    return _load_libwebp() is not None


@functools.cache
def _load_libwebp() -> ctypes.CDLL | None:
    name = ctypes.util.find_library("webp")
    if name is None:
        return None
    library = ctypes.CDLL(name)
    library.WebPDecodeBGRInto.restype = ctypes.c_void_p
    return library
