"""Tests for the picture decoding, preprocessing and augmentation queries."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from profilemill.operators.pictures import MAX_PIXELS_SETTING, from_image_source
from profilemill.plans import pictures
from profilemill.sources.picture_hosts import read_image_folder
from tests.support import pictures as slow
from tests.support.jpeg import encode_jpeg
from tests.support.rows import sort_rows, collect_by_key, collect_sorted_tuples


@pytest.fixture
def per_picture(spark, odd_dir, truth):
    """Return a query runner that expects one row per readable picture and pairs each row with its RGB pixels."""

    def run_query(query):
        rows = collect_by_key(query(spark, odd_dir), "url")
        assert rows.keys() == truth.rgb.keys()
        return [(row, truth.rgb[url]) for url, row in rows.items()]

    return run_query


def assert_close(values, expected, tolerance):
    assert len(values) == expected.size
    assert np.abs(np.array(values) - expected.ravel()).max() <= tolerance


def test_decoding_flags_unreadable_files(spark, odd_dir, truth):
    failed = [
        (url, *[None] * 5, truth.error(url))
        for url in truth.files
        if url not in truth.decoded
    ]
    decoded = [
        (url, mode, *pixels.shape, pixels.tobytes(), None)
        for url, (mode, pixels) in truth.decoded.items()
    ]
    assert collect_sorted_tuples(
        pictures.decode_picture_files(spark, odd_dir)
    ) == sort_rows(failed + decoded)


def test_rgb_conversion(per_picture):
    for row, rgb in per_picture(pictures.pictures_to_rgb):
        assert (row["height"], row["width"], 3, row["pixels"]) == (
            *rgb.shape,
            rgb.tobytes(),
        )


def test_resizing(per_picture):
    for row, rgb in per_picture(pictures.resize_pictures):
        assert (row["source_height"], row["source_width"], 3) == rgb.shape
        errors = np.abs(
            np.frombuffer(row["pixels"], np.uint8) - slow.resize(rgb).ravel()
        )
        assert errors.max() <= 2 and errors.mean() < 0.02


def stored(df, path):
    """Write a DataFrame to Parquet with no writer options and return its codecs and compressed size in bytes."""
    df.write.parquet(str(path))
    footers = [pq.read_metadata(file) for file in path.glob("*.parquet")]
    chunks = [
        chunk
        for footer in footers
        for row_group in footer.to_dict()["row_groups"]
        for chunk in row_group["columns"]
    ]
    return {chunk["compression"] for chunk in chunks}, sum(
        chunk["total_compressed_size"] for chunk in chunks
    )


def test_resized_pictures_use_zstd_unless_session_sets_codec(spark, odd_dir, tmp_path):
    default_session = spark.newSession()
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    default_codecs, default_size = stored(
        pictures.resize_pictures(default_session, odd_dir), tmp_path / "compact"
    )
    snappy_codecs, snappy_size = stored(
        pictures.resize_pictures(snappy_session, odd_dir), tmp_path / "named"
    )
    assert (default_codecs, snappy_codecs) == ({"ZSTD"}, {"SNAPPY"})
    assert default_size < snappy_size
    assert pq.read_table(tmp_path / "compact").sort_by("url") == pq.read_table(
        tmp_path / "named"
    ).sort_by("url")
    assert stored(default_session.range(3), tmp_path / "other")[0] == {"SNAPPY"}


def test_resizing_respects_session_pixel_limit(spark, odd_dir, truth):
    session = spark.newSession()
    pixel_counts = {url: rgb.size // 3 for url, rgb in truth.rgb.items()}
    max_pixels = max(pixel_counts.values()) - 1
    session.conf.set(MAX_PIXELS_SETTING, max_pixels)
    expected_urls = {url for url, count in pixel_counts.items() if count <= max_pixels}
    assert (
        expected_urls
        and collect_by_key(pictures.resize_pictures(session, odd_dir), "url").keys()
        == expected_urls
    )


def test_tensor_conversion(per_picture):
    for row, rgb in per_picture(pictures.pictures_to_tensors):
        assert (row["shape"], row["tensor"]) == (list(rgb.shape), rgb.ravel().tolist())


@pytest.mark.parametrize(
    ("query", "scaling"),
    [
        (pictures.normalize_pictures_unit, "unit"),
        (pictures.normalize_pictures_mean, "mean"),
    ],
)
def test_tensor_normalization(per_picture, query, scaling):
    for row, rgb in per_picture(query):
        assert_close(row["tensor"], slow.scale(rgb, scaling), 2e-5)


def test_flip_matches_reported_flags(per_picture):
    for row, rgb in per_picture(pictures.augment_flip):
        assert row["pixels"] == slow.flip(rgb, row["flip_x"], row["flip_y"]).tobytes()


def test_rotation_matches_reported_angle(per_picture):
    for row, rgb in per_picture(pictures.augment_rotate):
        assert_close(row["tensor"], slow.rotate(rgb, row["angle"]), 0.02)


def test_zoom_matches_reported_factor(per_picture):
    for row, rgb in per_picture(pictures.augment_zoom):
        assert_close(row["tensor"], slow.zoom(rgb, row["factor"]), 0.02)


def test_broken_links(spark, odd_dir, truth):
    profile_counts = Counter(row["picture"] for row in truth.profiles.values())
    message_counts = Counter(row["picture"] for row in truth.messages)
    expected = [
        (
            url,
            truth.error(url),
            truth.files.get(url, {}).get("http_status"),
            profile_counts[url],
            message_counts[url],
        )
        for url in (profile_counts + message_counts).keys() - {None}
        if truth.error(url)
    ]
    assert collect_sorted_tuples(
        pictures.broken_picture_links(spark, odd_dir)
    ) == sort_rows(expected)


def test_reads_image_folder_as_rgb(folder, tmp_path):
    originals = {
        "r g%b+.png": slow.make_noise_image(4, 6),
        "rgba.png": slow.make_noise_image(3, 2, 4),
        "grey.png": slow.make_noise_image(2, 5, 1),
    }
    for name, pixels in originals.items():
        (tmp_path / name).write_bytes(slow.encode_png(pixels))
    invalid_files = {
        "page.jpg": b"<html>Not found</html>",
        "empty.jpg": b"",
        "cut.png": slow.encode_png(slow.make_noise_image(2, 2))[:-12],
    }
    for name, content in invalid_files.items():
        (tmp_path / name).write_bytes(content)

    decoded_df = from_image_source(read_image_folder(folder)).withColumn(
        "path", F.substring_index("path", "/", -1)
    )
    expected = [
        (name, *pixels.shape[:2], slow.to_rgb(pixels).tobytes(), None)
        for name, pixels in originals.items()
    ]
    expected += [(name, None, None, None, "unreadable") for name in invalid_files]
    assert collect_sorted_tuples(decoded_df) == sort_rows(expected)


def test_reads_jpeg_files_recursively(folder, tmp_path):
    original = slow.make_noise_image(20, 30)
    (tmp_path / "deep/deeper").mkdir(parents=True)
    for name, end in (
        ("a+ whole.jpg", None),
        ("deep/cut.jpg", -40),
        ("deep/deeper/empty.jpg", 0),
    ):
        (tmp_path / name).write_bytes(encode_jpeg(original)[:end])
    valid_row, *invalid_rows = collect_sorted_tuples(
        from_image_source(read_image_folder(folder))
    )
    assert (
        valid_row[:3] == (f"file:{tmp_path}/a+ whole.jpg", 20, 30)
        and [row[-1] for row in invalid_rows] == ["unreadable"] * 2
    )
    assert (
        np.abs(
            np.frombuffer(valid_row[3], np.uint8) - original.ravel().astype(int)
        ).mean()
        < 2.5
    )
