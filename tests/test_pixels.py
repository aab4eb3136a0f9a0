"""Unit tests for the image helpers, run without Spark. All images, including the corrupted ones, are synthetic."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profilemill.functions import pixels
from profilemill.functions.decoding import decode_picture
from tests.support import pictures as slow
from tests.support.pictures import (
    PNG_SIGNATURE,
    encode_png_chunk,
    encode_png,
    make_noise_image,
)

IMAGE_SHAPES = [
    (1, 1),
    (1, 50),
    (33, 2),
    (48, 48),
    (112, 448),
    (224, 224),
    (256, 255),
    (520, 301),
]


def to_channels_last(planes):
    return pixels.flatten(planes).reshape(*planes.shape[1:], 3)


def build_raw_png(width, height, colour_type, scanlines, extra_chunks=b""):
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    )
    return (
        PNG_SIGNATURE
        + header
        + extra_chunks
        + encode_png_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_png_chunk(b"IEND", b"")
    )


@settings(deadline=None, database=None)
@given(
    st.tuples(
        st.integers(1, 9), st.integers(1, 9), st.integers(1, 4), st.integers(0, 99)
    ),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
    st.sampled_from([3, 255]),
)
def test_png_round_trip(shape_and_seed, filters, mask):
    original = make_noise_image(*shape_and_seed) & mask
    assert np.array_equal(
        decode_picture(encode_png(original, filters)).pixels, original
    )


def test_decoding_has_no_default_pixel_limit():
    assert decode_picture(
        build_raw_png(11_600, 11_600, 0, bytes(11_600 * 11_601))
    ).pixels.shape == (11_600, 11_600, 1)


def test_detects_truncation_or_corruption_at_every_byte():
    payload = encode_png(make_noise_image(4, 4))
    for offset in range(len(payload)):
        assert decode_picture(payload[:offset]) is None
        assert (
            decode_picture(
                payload[:offset] + bytes([payload[offset] ^ 1]) + payload[offset + 1 :]
            )
            is None
        )


@pytest.mark.parametrize(
    "payload",
    [
        pytest.param(build_raw_png(1, 2, 0, b"\0\1"), id="too few lines"),
        pytest.param(build_raw_png(1, 1, 0, b"\0\1\0\1"), id="too many lines"),
        pytest.param(build_raw_png(1, 1, 0, b"\5\1"), id="unknown filter"),
        pytest.param(build_raw_png(1, 1, 5, b"\0\1"), id="unknown colour type"),
        pytest.param(build_raw_png(0, 1, 0, b"\0"), id="no width"),
        pytest.param(build_raw_png(1 << 31, 1 << 31, 6, b"\0"), id="absurd size"),
        pytest.param(build_raw_png(1, 1, 3, b"\0\0"), id="no palette"),
        pytest.param(
            build_raw_png(1, 1, 3, b"\0\1", encode_png_chunk(b"PLTE", b"abc")),
            id="index beyond the palette",
        ),
        pytest.param(
            build_raw_png(1, 1, 0, b"\0\1", encode_png_chunk(b"WHAT", b"")),
            id="unknown critical chunk",
        ),
        pytest.param(PNG_SIGNATURE + encode_png_chunk(b"IEND", b""), id="no header"),
    ],
)
def test_invalid_png_with_valid_checksums_is_unreadable(payload):
    assert decode_picture(payload) is None


@pytest.mark.parametrize("shape", IMAGE_SHAPES)
def test_resize_matches_bicubic_reference(shape):
    image = make_noise_image(*shape)
    errors = np.abs(
        to_channels_last(pixels.resize(pixels.to_planes(image), 224))
        - slow.resize(image)
    )
    assert errors.max() <= 2 and errors.mean() < 0.01


def test_resize_preserves_constant_images_and_images_at_target_size():
    assert (pixels.resize(np.full((3, 13, 500), 255, np.float32), 224) == 255).all()
    planes = pixels.to_planes(make_noise_image(50, 50))
    assert np.array_equal(pixels.resize(planes, 50), planes)


@pytest.mark.parametrize("shape", IMAGE_SHAPES)
@pytest.mark.parametrize(
    ("angle", "flip_x", "flip_y"),
    [(0, False, False), (-71.3, True, False), (38.2, False, True)],
)
def test_rotation_matches_bilinear_reference(shape, angle, flip_x, flip_y):
    image = make_noise_image(*shape)
    rotated = pixels.Rotator(pixels.to_planes(image)).turn(angle, flip_x, flip_y)
    assert (
        np.abs(
            to_channels_last(rotated)
            - slow.rotate(slow.flip(image, flip_x, flip_y), angle)
        ).max()
        < 0.02
    )


@pytest.mark.parametrize(
    ("shape", "positions"),
    [((224, 224), 112 * 112), ((47, 47), 24 * 24), ((20, 31), 20 * 16)],
)
@pytest.mark.parametrize(
    "flips", [(False, False), (False, True), (True, False), (True, True)]
)
def test_rotation_computes_coordinates_for_only_part_of_image(
    shape, positions, flips, monkeypatch
):
    image = make_noise_image(*shape)
    sample_counts = []
    rotator = pixels.Rotator(pixels.to_planes(image))
    original_sample = rotator._sample
    monkeypatch.setattr(
        rotator,
        "_sample",
        lambda x, y: sample_counts.append(len(x)) or original_sample(x, y),
    )
    assert (
        np.abs(
            to_channels_last(rotator.turn(37, *flips))
            - slow.rotate(slow.flip(image, *flips), 37)
        ).max()
        < 0.02
    )
    assert sum(sample_counts) == positions


def test_positive_angle_rotates_counter_clockwise():
    image = make_noise_image(5, 5)
    assert np.allclose(
        to_channels_last(pixels.Rotator(pixels.to_planes(image)).turn(90)),
        np.rot90(image),
        atol=0.01,
    )


@pytest.mark.parametrize("shape", IMAGE_SHAPES)
@pytest.mark.parametrize("factor", [0.9, 0.987, 1.0, 1.1])
def test_zoom_matches_bilinear_reference(shape, factor):
    image = make_noise_image(*shape)
    assert (
        np.abs(
            to_channels_last(pixels.zoom(pixels.to_planes(image), factor))
            - slow.zoom(image, factor)
        ).max()
        < 0.01
    )


def test_unit_and_mean_scaling():
    assert pixels.scale_unit(np.array([0, 127.5, 255], np.float32)).tolist() == [
        -1,
        0,
        1,
    ]
    one_pixel = pixels.to_planes(np.array([[[10, 20, 30]]]))
    assert pixels.scale_mean(one_pixel).ravel() == pytest.approx(
        [-73.939, -96.779, -113.68]
    )
