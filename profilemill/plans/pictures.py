"""Queries that download, decode, preprocess and augment pictures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilemill.operators import pictures
from profilemill.operators.links import find_broken_links, find_download_failures
from profilemill.runtime import with_default_codec, create_work_folder
from profilemill.sources.locations import VersionedOutput
from profilemill.sources.tables import Tables


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).payloads()


def fetch_profile_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each stored profile's picture as bytes. Failed downloads are included in the result."""
    tables = Tables(spark, data_dir)
    profiles = tables.read("stored_profiles").select("id", "picture")
    fetched = pictures.fetch_pictures(profiles, tables.picture_host(), "id")
    return fetched.select("id", "picture", "http_status", "n_bytes", "payload", "error")


def broken_picture_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that would fail in training or scoring, with counts of the affected profiles and messages."""
    tables = Tables(spark, data_dir)
    return find_broken_links(
        tables.read("stored_profiles"),
        tables.read("profile_messages"),
        tables.picture_host(),
    )


def download_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the cause of every failed download in the API poller and the scoring stream."""
    tables = Tables(spark, data_dir)
    failures = find_download_failures(
        tables.read("api_responses"),
        tables.read("profile_messages"),
        tables.picture_host(),
    )
    return (
        VersionedOutput(create_work_folder(spark))
        .publish_table(failures)
        .drop("failure", "failure_text")
    )


def decode_picture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each picture file into pixels, recording the error for unreadable files."""
    return pictures.decode_pictures(_read_payloads(spark, data_dir))


def pictures_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every readable picture to three-channel RGB."""
    return pictures.decode_rgb_pictures(_read_payloads(spark, data_dir))


def resize_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every readable picture to the model's input size.

    Each row holds 150 kB of raw pixels, which Snappy compresses poorly. Unless a Parquet codec is configured, the
    result therefore uses a separate session that writes Zstandard. Query its temporary views via its `sparkSession`.
    """
    return pictures.resized_pictures(
        _read_payloads(with_default_codec(spark, "zstd"), data_dir)
    )


def pictures_to_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every readable picture as a float tensor with its shape."""
    tensors = pictures.picture_tensors(_read_payloads(spark, data_dir))
    return tensors.selectExpr("url", "array(height, width, 3) AS shape", "tensor")


def normalize_pictures_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale pixel values to [-1, 1], matching the preprocessing for training and stream scoring."""
    return pictures.picture_tensors(_read_payloads(spark, data_dir), "unit")


def normalize_pictures_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pictures to BGR and subtract the channel means, matching the preprocessing for batch scoring."""
    return pictures.picture_tensors(_read_payloads(spark, data_dir), "mean")


def augment_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly flip pictures along either axis. Results are reproducible."""
    flipped = pictures.flip_pictures(_read_payloads(spark, data_dir))
    return flipped.select("url", "height", "width", "flip_x", "flip_y", "pixels")


def augment_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly rotate pictures by up to 72 degrees in either direction. Results are reproducible."""
    return pictures.rotate_pictures(_read_payloads(spark, data_dir)).select(
        "url", "height", "width", "angle", "tensor"
    )


def augment_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly zoom pictures in or out by up to 10%. Results are reproducible."""
    return pictures.zoom_pictures(_read_payloads(spark, data_dir)).select(
        "url", "height", "width", "factor", "tensor"
    )
