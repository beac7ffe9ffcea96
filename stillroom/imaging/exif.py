"""Read and apply the Exif orientation of an image."""

import struct

import numpy as np

DEFAULT_ORIENTATION = 1

_ORIENTATION_TAG, _SHORT = 0x0112, 3
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_EXIF_HEADER = b"Exif\0\0"


def read_orientation(content: bytes | None) -> int:
    """Return the Exif orientation (1 to 8), or ``DEFAULT_ORIENTATION`` if it is missing, corrupt or out of range."""
    try:
        metadata = _extract_tiff_metadata(content or b"")
        byte_order = _BYTE_ORDERS[metadata[:4]]
        (ifd_offset,) = struct.unpack_from(byte_order + "I", metadata, 4)
        for entry in range(*struct.unpack_from(byte_order + "H", metadata, ifd_offset)):
            tag, field_type, _, value = struct.unpack_from(
                byte_order + "HHIH", metadata, ifd_offset + 2 + 12 * entry
            )
            if (tag, field_type) == (_ORIENTATION_TAG, _SHORT) and 1 <= value <= 8:
                return value
    except (KeyError, struct.error):
        pass
    return DEFAULT_ORIENTATION


def apply_orientation(picture: np.ndarray, orientation: int) -> np.ndarray:
    """Orient the image upright. Orientations 5 to 8 transpose it, then apply the same flips as 1 to 4."""
    unflipped = picture.swapaxes(0, 1) if orientation > 4 else picture
    return np.flip(unflipped, [(), (1,), (0, 1), (0,)][(orientation - 1) % 4])


def _extract_tiff_metadata(content: bytes) -> bytes:
    """Extract the TIFF-format Exif block from a JPEG, PNG or WEBP file. TIFF files are returned unchanged."""
    if content.startswith(b"\xff\xd8"):
        offset = 2
        while (segment := struct.unpack_from(">HH", content, offset))[0] != 0xFFDA:
            marker, size = segment
            if marker == 0xFFE1 and content.startswith(_EXIF_HEADER, offset + 4):
                return content[offset + 10 : offset + 2 + size]
            offset += 1 if marker == 0xFFFF else 2 + size
    elif content.startswith(b"\x89PNG"):
        offset = 8
        while (chunk := struct.unpack_from(">I4s", content, offset))[1] != b"eXIf":
            offset += 12 + chunk[0]
        return content[offset + 8 : offset + 8 + chunk[0]]
    elif content.startswith(b"RIFF"):
        offset = 12
        while (chunk := struct.unpack_from("<4sI", content, offset))[0] != b"EXIF":
            offset += 8 + chunk[1] + chunk[1] % 2
        return content[offset + 8 : offset + 8 + chunk[1]].removeprefix(_EXIF_HEADER)
    return content
