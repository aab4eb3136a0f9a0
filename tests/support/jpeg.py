"""A minimal JPEG encoder, so the tests do not depend on an imaging library."""

import struct

import numpy as np

_QUANTIZATION_STEP = 4
_TO_YCBCR = np.array(
    [[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]]
)
_DCT = (
    np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8)
    / np.sqrt([8] + [4] * 7)[:, None]
)
_ZIGZAG = sorted(
    range(64), key=lambda i: (i // 8 + i % 8, i // 8 if (i // 8 + i % 8) % 2 else i % 8)
)


def _segment(marker: int, content: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(content) + 2) + content


def encode_jpeg(rgb: np.ndarray) -> bytes:
    """Encode a baseline JPEG with no subsampling, one uniform quantization table and 8-bit identity Huffman codes."""
    height, width, _ = rgb.shape
    samples = np.pad(
        rgb, ((0, -height % 8), (0, -width % 8), (0, 0)), mode="edge"
    ) @ _TO_YCBCR.T - (128, 0, 0)
    blocks = samples.reshape(len(samples) // 8, 8, -1, 8, 3).transpose(0, 2, 4, 1, 3)
    coeffs = (
        np.rint(_DCT @ blocks @ _DCT.T / _QUANTIZATION_STEP)
        .astype(np.int64)
        .reshape(-1, 3, 64)[..., _ZIGZAG]
    )
    coeffs[..., 0] = np.diff(coeffs[..., 0], axis=0, prepend=0)

    codes = []
    for block in coeffs.reshape(-1, 64).tolist():
        zero_run = 0
        for index, coeff in enumerate(block):
            if index and not coeff:
                zero_run += 1
                continue
            size = abs(coeff).bit_length()
            amplitude = (
                f"{coeff if coeff > 0 else coeff + (1 << size) - 1:0{size}b}"
                if size
                else ""
            )
            codes.append(
                "11110000" * (zero_run // 16)
                + f"{zero_run % 16:04b}{size:04b}{amplitude}"
            )
            zero_run = 0
        codes.append("00000000" if zero_run else "")
    bits = "".join(codes)
    bits += "1" * (-len(bits) % 8)

    def encode_huffman_table(table_class: int, num_symbols: int) -> bytes:
        return bytes(
            [table_class << 4, *[0] * 7, num_symbols, *[0] * 8, *range(num_symbols)]
        )

    return b"".join(
        [
            b"\xff\xd8",
            _segment(0xDB, bytes([0, *[_QUANTIZATION_STEP] * 64])),
            _segment(
                0xC0,
                struct.pack(">BHHB", 8, height, width, 3)
                + bytes([1, 17, 0, 2, 17, 0, 3, 17, 0]),
            ),
            _segment(0xC4, encode_huffman_table(0, 12) + encode_huffman_table(1, 255)),
            _segment(0xDA, bytes([3, 1, 0, 2, 0, 3, 0, 0, 63, 0])),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\x00"),
            b"\xff\xd9",
        ]
    )
