"""A PNG codec and double-precision reference implementations of the image transforms."""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_COLOUR_MODES = {0: "grey", 2: "rgb", 3: "palette", 4: "grey_alpha", 6: "rgba"}


def make_noise_image(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def encode_png_chunk(chunk_type, content):
    return (
        struct.pack(">I", len(content))
        + chunk_type
        + content
        + struct.pack(">I", zlib.crc32(chunk_type + content))
    )


def _predict_filter_byte(filter_type, scanline, prev_scanline, i, channels):
    left, upper_left = (
        (scanline[i - channels], prev_scanline[i - channels])
        if i >= channels
        else (0, 0)
    )
    if filter_type == 4:
        return min(
            (left, prev_scanline[i], upper_left),
            key=lambda value: abs(left + prev_scanline[i] - upper_left - value),
        )
    return (0, left, prev_scanline[i], (left + prev_scanline[i]) // 2)[filter_type]


def encode_png(pixels, filters=(0, 1, 2, 3, 4), palette=None):
    """Encode a PNG, cycling through `filters` by scanline. If `palette` is given, `pixels` holds palette indices."""
    height, width, channels = pixels.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    filtered, prev_scanline = bytearray(), bytes(width * channels)
    for y in range(height):
        filter_type, scanline = filters[y % len(filters)], pixels[y].tobytes()
        filtered.append(filter_type)
        filtered.extend(
            (
                scanline[i]
                - _predict_filter_byte(
                    filter_type, scanline, prev_scanline, i, channels
                )
            )
            % 256
            for i in range(len(scanline))
        )
        prev_scanline = scanline
    compressed = zlib.compress(filtered)
    return b"".join(
        [
            PNG_SIGNATURE,
            encode_png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            (
                encode_png_chunk(b"PLTE", palette.tobytes())
                if palette is not None
                else b""
            ),
            encode_png_chunk(b"tEXt", b"Comment\0made up for a test"),
            encode_png_chunk(b"IDAT", compressed[:5]),
            encode_png_chunk(b"IDAT", compressed[5:]),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def decode_png(payload):
    """Return the colour mode and pixels of a PNG, or None if the payload is truncated or not a PNG."""
    if not (
        payload
        and payload.startswith(PNG_SIGNATURE)
        and payload.endswith(encode_png_chunk(b"IEND", b""))
    ):
        return None
    chunks, offset = {}, 8
    while offset < len(payload):
        length, chunk_type = struct.unpack_from(">I4s", payload, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + payload[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    filtered = (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    )
    channels = (len(filtered[0]) - 1) // width
    scanlines = [[0] * width * channels]
    for filter_type, *scanline in filtered:
        for i in range(len(scanline)):
            scanline[i] = (
                scanline[i]
                + _predict_filter_byte(
                    filter_type, scanline, scanlines[-1], i, channels
                )
            ) % 256
        scanlines.append(scanline)
    pixels = np.array(scanlines[1:], np.uint8).reshape(height, width, channels)
    if colour_type == 3:
        pixels = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[..., 0]]
    return PNG_COLOUR_MODES[colour_type], pixels


def to_rgb(pixels):
    return (
        pixels[..., :3]
        if pixels.shape[2] > 2
        else np.repeat(pixels[..., :1], 3, axis=2)
    )


def resize(rgb, size=224):
    def compute_bicubic_weights(length):
        step = length / size
        x = np.abs(
            np.arange(length) + 0.5 - (np.arange(size)[:, None] + 0.5) * step
        ) / max(step, 1)
        kernel = np.select(
            [x <= 1, x < 2],
            [1.5 * x**3 - 2.5 * x**2 + 1, -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2],
        )
        return kernel / kernel.sum(axis=1, keepdims=True)

    horizontal_pass = np.floor(compute_bicubic_weights(rgb.shape[1]) @ rgb + 0.5).clip(
        0, 255
    )
    return np.floor(
        np.tensordot(compute_bicubic_weights(rgb.shape[0]), horizontal_pass, 1) + 0.5
    ).clip(0, 255)


def _sample(image, inverse_map):
    """Resample bilinearly. `inverse_map` maps each pixel's offset from the centre (x + iy) to its source offset."""
    height, width, _ = image.shape
    centre = complex(width - 1, height - 1) / 2
    source = (
        inverse_map(np.arange(width) + 1j * np.arange(height)[:, None] - centre)
        + centre
    )

    def reflect_index(index, size):
        return np.array([*range(size), *reversed(range(size))])[
            index.astype(int) % (2 * size)
        ]

    return sum(
        ((1 - abs(source.real - x)) * (1 - abs(source.imag - y)))[..., None]
        * image[reflect_index(y, height), reflect_index(x, width)]
        for x in (np.floor(source.real), np.floor(source.real) + 1)
        for y in (np.floor(source.imag), np.floor(source.imag) + 1)
    )


def flip(image, flip_x, flip_y):
    return np.flip(
        image, [axis for axis, enabled in ((1, flip_x), (0, flip_y)) if enabled]
    )


def rotate(image, degrees):
    return _sample(image, lambda offset: offset * np.exp(1j * np.radians(degrees)))


def zoom(image, factor):
    return _sample(image, lambda offset: offset * factor)


def scale(image, scaling):
    return (
        image / 127.5 - 1
        if scaling == "unit"
        else image[..., ::-1] - np.array([103.939, 116.779, 123.68])
    )
