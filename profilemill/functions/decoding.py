"""Decode image bytes into pixel arrays.

Non-interlaced 8-bit PNG requires only zlib. All other formats, notably JPEG, use Pillow if it is installed.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

try:
    from PIL import Image
except ImportError:
    Image = None

# PNG file signature, and the mode and samples per pixel for each PNG colour type.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {
    0: ("grey", 1),
    2: ("rgb", 3),
    3: ("palette", 1),
    4: ("grey_alpha", 2),
    6: ("rgba", 4),
}

if Image:
    # Disable Pillow's size check, which would reject valid large images. Callers set their own limit.
    Image.MAX_IMAGE_PIXELS = None


class PictureTooLarge(Exception):
    """Raised when an image exceeds the caller's pixel limit."""


@dataclass(frozen=True, eq=False)
class Picture:
    """A decoded image. `pixels` is a (height, width, channels) uint8 array with palette indices resolved."""

    mode: str
    pixels: np.ndarray

    @property
    def rgb(self) -> np.ndarray:
        """Return RGB pixels, replicating greyscale across channels and dropping alpha without blending."""
        return (
            self.pixels[..., :3]
            if self.pixels.shape[2] >= 3
            else self.pixels[..., [0, 0, 0]]
        )


def can_decode_jpeg() -> bool:
    return Image is not None


def decode_picture(payload: bytes, max_pixels: int | None = None) -> Picture | None:
    """Decode `payload`, returning None if it is truncated, corrupt or not a supported image.

    To guard against decompression bombs, images over `max_pixels` raise `PictureTooLarge` before decompression.
    """
    if not payload.startswith(PNG_SIGNATURE):
        return _decode_with_pillow(payload, max_pixels)
    try:
        return _decode_png(payload, max_pixels)
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
        return None


def _check_size(width: int, height: int, max_pixels: int | None) -> None:
    if max_pixels and width * height > max_pixels:
        raise PictureTooLarge(f"{width} x {height} pixels")


def _decode_with_pillow(payload: bytes, max_pixels: int | None) -> Picture | None:
    if Image is None:
        return None
    try:
        image = Image.open(io.BytesIO(payload))
        _check_size(*image.size, max_pixels)
        return Picture("rgb", np.asarray(image.convert("RGB")))
    except (OSError, ValueError, SyntaxError):
        return None


def _decode_png(payload: bytes, max_pixels: int | None) -> Picture | None:
    (first_chunk_type, header), *chunks = _iter_png_chunks(payload)
    width, height, depth, colour_type, compression, filter_method, interlaced = (
        struct.unpack(">IIBBBBB", header)
    )
    if (
        first_chunk_type != b"IHDR"
        or compression
        or filter_method
        or not width * height
    ):
        raise ValueError("bad header")
    _check_size(width, height, max_pixels)
    if depth != 8 or interlaced:
        return _decode_with_pillow(payload, max_pixels)
    mode, channels = COLOUR_TYPES[colour_type]
    scanline_bytes = 1 + width * channels
    decompressor = zlib.decompressobj()
    compressed = b"".join(
        content for chunk_type, content in chunks if chunk_type == b"IDAT"
    )
    scanlines = np.frombuffer(
        decompressor.decompress(compressed, height * scanline_bytes + 1), np.uint8
    )
    if not decompressor.eof:
        raise ValueError("the pixel data is cut or too long")
    pixels = _unfilter(scanlines.reshape(height, scanline_bytes), channels)
    if mode == "palette":
        pixels = np.frombuffer(dict(chunks)[b"PLTE"], np.uint8).reshape(-1, 3)[
            pixels[..., 0]
        ]
    return Picture(mode, pixels)


def _iter_png_chunks(payload: bytes) -> Iterator[tuple[bytes, bytes]]:
    start, chunk_type = len(PNG_SIGNATURE), b""
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", payload, start)
        end = start + 8 + length
        if struct.unpack_from(">I", payload, end)[0] != zlib.crc32(
            payload[start + 4 : end]
        ):
            raise ValueError("bad checksum")
        if chunk_type[:1].isupper() and chunk_type not in (
            b"IHDR",
            b"PLTE",
            b"IDAT",
            b"IEND",
        ):
            raise ValueError("unknown critical chunk")
        yield chunk_type, payload[start + 8 : end]
        start = end + 4


def _unfilter(scanlines: np.ndarray, channels: int) -> np.ndarray:
    """Reverse the PNG filter given by each scanline's first byte: 0 None, 1 Sub, 2 Up, 3 Average, 4 Paeth."""
    filters = scanlines[:, 0]
    if filters.max() > 4:
        raise ValueError("unknown filter")
    pixels = scanlines[:, 1:].reshape(len(scanlines), -1, channels).copy()
    if filters.max() > 2:
        pixels[filters == 0] = np.diff(
            pixels[filters == 0], axis=1, prepend=np.uint8(0)
        )
        return _unfilter_by_diagonals(pixels, np.maximum(filters, 1))
    pixels[filters == 1] = pixels[filters == 1].cumsum(axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters[1:] == 2).tolist():
        pixels[y + 1] += pixels[y]
    return pixels


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a predictor lookup table for filters 1 to 4, indexed by the left and upper neighbors.

    Both neighbor values and the prediction are relative to the upper-left pixel.
    """
    left, up = np.mgrid[-255:256, -255:256]
    paeth = np.choose(np.argmin(np.abs([up, left, left + up]), axis=0), [left, up, 0])
    return np.stack([left, up, (left + up) // 2, paeth]).astype(np.uint8)


def _unfilter_by_diagonals(residuals: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reconstruct each anti-diagonal in one vectorized step, since it depends only on the previous two."""
    height, width, channels = residuals.shape
    padded = np.pad(residuals, ((1, 0), (1, 0), (0, 0)))
    flat = padded.reshape(-1, channels)
    table = _build_predictor_table()
    base_indices = np.ravel_multi_index((filters - 1, 255, 255), table.shape)[:, None]
    stride = np.intp(table.shape[2])
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = top * width + diagonal, (bottom - 1) * width + diagonal + 1
        up_left, up, left, current = (
            flat[start + offset : stop + offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        current += up_left + table.take(
            base_indices[top:bottom] + left * stride + up - up_left * (stride + 1)
        )
    return padded[1:, 1:]
