"""Geometric transforms and pixel scaling for a single image.

Functions operate on planes: float32 arrays in channels-first (CHW) layout, on which NumPy runs fastest.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# ImageNet channel means in BGR order.
BGR_MEANS = (103.939, 116.779, 123.68)

_BAND_SIZE = 32
_ZOOM_BAND_SIZE = 8
_STRIP_PIXELS = 13_000


def to_planes(pixels: np.ndarray) -> np.ndarray:
    """Convert HWC pixels to float32 CHW planes."""
    return pixels.transpose(2, 0, 1).astype(np.float32, order="C")


def flatten(planes: np.ndarray) -> np.ndarray:
    """Flatten planes in HWC order, the layout used by tensor columns."""
    return np.stack(planes, axis=-1).ravel()


def scale_unit(planes: np.ndarray) -> np.ndarray:
    """Scale pixel values from [0, 255] to [-1, 1]."""
    return planes / np.float32(127.5) - np.float32(1)


def scale_mean(planes: np.ndarray) -> np.ndarray:
    """Convert RGB to BGR and subtract the ImageNet channel means."""
    return planes[::-1] - np.array(BGR_MEANS, np.float32)[:, None, None]


SCALINGS = {"unit": scale_unit, "mean": scale_mean}


class _Taps(NamedTuple):
    """A resampling matrix for one axis. It is sparse, so only the bands along its diagonal are stored."""

    length: int
    starts: list[int]
    weights: np.ndarray


def _compute_taps(
    positions: np.ndarray,
    size: int,
    kernel: Callable[[np.ndarray], np.ndarray],
    reach: float,
) -> _Taps:
    bands = np.append(
        positions, np.full(-len(positions) % _BAND_SIZE, positions[-1])
    ).reshape(-1, _BAND_SIZE)
    lower_bounds = np.floor(bands.min(axis=1) - reach) + 1
    span = min(size, int((bands.max(axis=1) + reach - lower_bounds).max()) + 1)
    starts = lower_bounds.clip(0, size - span)
    offsets = (bands - starts[:, None]).astype(np.float32)
    weights = kernel(
        np.abs(np.arange(span, dtype=np.float32)[:, None] - offsets[:, None, :])
    )
    return _Taps(
        len(positions),
        starts.astype(int).tolist(),
        weights / weights.sum(axis=1, keepdims=True),
    )


def _resample_columns(planes: np.ndarray, taps: _Taps) -> np.ndarray:
    rows = planes.reshape(-1, planes.shape[2])
    result = np.empty((len(rows), len(taps.starts), _BAND_SIZE), np.float32)
    for band, (start, weights) in enumerate(zip(taps.starts, taps.weights)):
        np.matmul(rows[:, start : start + len(weights)], weights, out=result[:, band])
    return result.reshape(*planes.shape[:2], -1)[..., : taps.length]


def _resample_rows(planes: np.ndarray, taps: _Taps) -> np.ndarray:
    result = np.empty(
        (len(planes), len(taps.starts), _BAND_SIZE, planes.shape[2]), np.float32
    )
    for band, (start, weights) in enumerate(zip(taps.starts, taps.weights)):
        np.matmul(
            weights.T, planes[:, start : start + len(weights)], out=result[:, band]
        )
    return result.reshape(len(planes), -1, planes.shape[2])[:, : taps.length]


@lru_cache(maxsize=1024)
def _bicubic_taps(size: int, new_size: int) -> _Taps:
    step = size / new_size
    filter_scale = max(step, 1.0)

    def keys_cubic_kernel(distance: np.ndarray) -> np.ndarray:
        x = np.minimum(distance / filter_scale, 2)
        return np.where(
            x < 1, (1.5 * x - 2.5) * x * x + 1, -0.5 * (x - 1) * (x - 2) ** 2
        )

    return _compute_taps(
        (np.arange(new_size) + 0.5) * step - 0.5,
        size,
        keys_cubic_kernel,
        reach=2 * filter_scale,
    )


def _quantize_to_bytes(planes: np.ndarray) -> np.ndarray:
    planes += 0.5
    return np.floor(planes, out=planes).clip(0, 255, out=planes)


def resize(planes: np.ndarray, size: int) -> np.ndarray:
    """Resize to a square with bicubic interpolation: width, then height, quantizing to 8 bits after each pass."""
    horizontal_pass = _quantize_to_bytes(
        _resample_columns(planes, _bicubic_taps(planes.shape[2], size))
    )
    return _quantize_to_bytes(
        _resample_rows(horizontal_pass, _bicubic_taps(planes.shape[1], size))
    )


def _offsets_from_centre(size: int) -> np.ndarray:
    return np.arange(size) - (size - 1) / 2


def _fold(phase: np.ndarray, size: int) -> np.ndarray:
    """Reflect positions into the image bounds and return their distance from the start of the axis.

    `phase` is measured in reflection periods (`2 * size` pixels) and is modified in place.
    """
    phase -= np.rint(phase)
    np.abs(phase, out=phase)
    phase *= 2 * size
    return phase


def zoom(planes: np.ndarray, factor: float) -> np.ndarray:
    """Resample bilinearly at `factor` times each pixel's offset from the centre, reflecting at the edges."""
    channels, height, width = planes.shape
    indices, weights = _zoom_bands(width, factor)
    columns = planes.swapaxes(1, 2).take(indices, axis=1, mode="clip")
    horizontal_pass = np.empty(
        (channels, height, len(weights), _ZOOM_BAND_SIZE), np.float32
    )
    np.matmul(
        columns.swapaxes(2, 3),
        weights.swapaxes(1, 2),
        out=horizontal_pass.swapaxes(1, 2),
    )
    indices, weights = _zoom_bands(height, factor)
    rows = horizontal_pass.reshape(channels, height, -1)[..., :width].take(
        indices, axis=1, mode="clip"
    )
    return (weights @ rows).reshape(channels, -1, width)[:, :height]


@lru_cache(maxsize=1)
def _zoom_bands(size: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indices and interpolation weights for each band of output rows or columns."""
    positions = (
        _fold(factor * _offsets_from_centre(size) / (2 * size) + 0.25, size) - 0.5
    )
    bands = np.append(
        positions, np.full(-size % _ZOOM_BAND_SIZE, positions[-1])
    ).reshape(-1, _ZOOM_BAND_SIZE)
    starts = np.floor(bands.min(axis=1, keepdims=True))
    offsets = (bands - starts).astype(np.float32)
    span = np.arange(int(offsets.max()) + 2, dtype=np.float32)
    return (starts + span).astype(np.intp), np.maximum(
        1 - np.abs(offsets[..., None] - span), 0
    )


class Rotator:
    """Rotates one 8-bit RGB image by any number of angles, using bilinear interpolation and reflected edges.

    The four quadrants of a square image, or the two halves of a non-square one, share the same sampling grid
    up to 90-degree rotations. Each pixel is therefore stored with its counterparts in the other tiles, so
    coordinates and weights only need to be computed for one tile.
    """

    def __init__(self, planes: np.ndarray):
        self.height, self.width = planes.shape[1:]
        self._quarters = range(0, 4, 1 if self.height == self.width else 2)
        padded = np.pad(planes.astype(np.uint8), ((0, 0), (1, 1), (1, 1)), mode="edge")
        packed_pixels = np.stack([*padded, padded[0]], axis=-1).view(np.uint32)[..., 0]
        rotations = np.stack(
            [
                np.rot90(packed_pixels, quarter_turns)
                for quarter_turns in self._quarters
            ],
            axis=-1,
        )
        self._pixels = (
            np.ascontiguousarray(rotations)
            .view(np.uint8)
            .reshape(-1, len(self._quarters), 4)
        )
        self._corners = np.array([[0], [1], [self.width + 2], [self.width + 3]])

    def turn(
        self, degrees: float, flip_x: bool = False, flip_y: bool = False
    ) -> np.ndarray:
        """Apply the requested flips, then rotate the image counter-clockwise about its centre."""
        height = self.height
        width = self.width
        num_tiles = len(self._quarters)
        tile_height = (height + 1) // 2 if num_tiles == 4 else height
        tile_width = (width + 1) // 2
        cos = math.cos(math.radians(degrees))
        sin = math.sin(math.radians(degrees))
        dx = _offsets_from_centre(width)[:tile_width, None]
        dy = _offsets_from_centre(height)[:tile_height]
        scale_x = (-0.5 if flip_x else 0.5) / width
        scale_y = (-0.5 if flip_y else 0.5) / height
        # float32 coordinates are accurate to 0.0001 pixels for images up to this size.
        dtype = np.float32 if max(height, width) <= 256 else np.float64
        x = _fold(dtype(cos * scale_x * dx + 0.25) + dtype(-sin * scale_x * dy), width)
        y = _fold(dtype(sin * scale_y * dx + 0.25) + dtype(cos * scale_y * dy), height)
        samples = self._sample(x.ravel(), y.ravel()).reshape(
            num_tiles, 3, tile_width, tile_height
        )

        # Keep columns contiguous in memory to match the access pattern of `zoom`.
        column_major = np.empty((3, width, height), np.float32)
        direction = 1 if flip_x != flip_y else -1
        for quarter_turns, tile in zip(self._quarters, samples):
            np.rot90(column_major, direction * quarter_turns, (1, 2))[
                :, :tile_width, :tile_height
            ] = tile
        return column_major.swapaxes(1, 2)

    def _sample(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        x += 0.5
        y += 0.5
        column, row = np.floor(x), np.floor(y)
        flat_indices = (row * (self.width + 2) + column).astype(np.intp)
        weights = (
            _interpolation_weights(y - row)[:, None]
            * _interpolation_weights(x - column)
        ).reshape(4, -1)
        samples = np.empty((len(self._quarters), 3, len(flat_indices)), np.float32)
        step = _STRIP_PIXELS // len(self._quarters)
        for strip in (
            slice(start, start + step) for start in range(0, len(flat_indices), step)
        ):
            corners = self._pixels.take(
                flat_indices[strip] + self._corners, axis=0, mode="clip"
            )
            corners = corners[..., :3].transpose(0, 2, 3, 1).copy().astype(np.float32)
            np.einsum(
                "kp,kqcp->qcp", weights[:, strip], corners, out=samples[..., strip]
            )
        return samples


def _interpolation_weights(fraction: np.ndarray) -> np.ndarray:
    return np.array([1 - fraction, fraction], np.float32)
