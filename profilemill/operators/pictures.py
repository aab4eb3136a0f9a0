"""Operators for DataFrames of encoded pictures, with a `payload` column and usually a `url`.

Each operator decodes and processes pictures in a single Python stage, so decoded pixels are never shuffled.
All columns except `payload` are passed through, and partitioning is preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilemill.functions.decoding import Picture, PictureTooLarge, decode_picture
from profilemill.functions.draws import augmentation_draws
from profilemill.functions.model import INPUT_SIZE
from profilemill.functions.pixels import (
    SCALINGS,
    Rotator,
    flatten,
    resize,
    to_planes,
    zoom,
)
from profilemill.operators.skew import lookup_join
from profilemill.runtime import map_batches, choose_partition_count
from profilemill.sources.http import TOO_LARGE
from profilemill.sources.picture_hosts import PictureHost

# Error codes for rows without a picture: the URL is missing, it returned no content, or decoding failed.
NO_URL = "no_url"
NO_CONTENT = "no_content"
UNREADABLE = "unreadable"

# Optional session config. Pictures above this pixel limit are not decoded and get the error `too_large`.
MAX_PIXELS_SETTING = "spark.profilemill.maxPixels"

# Number of pictures per model call.
MODEL_BATCH = 32

# Results can be 1000x larger than their payloads, so the output buffer is flushed by byte size.
_MAX_BUFFERED_RESULT_BYTES = 16 << 20


def fetch_linked_files(
    df: DataFrame, host: PictureHost, url_col: str = "picture"
) -> DataFrame:
    """Fetch each distinct non-null URL in `url_col` once and return the host's responses."""
    return host.fetch(
        df.where(F.isnotnull(url_col)).select(F.col(url_col).alias("url")).distinct()
    )


def fetch_linked_payloads(
    df: DataFrame, host: PictureHost, url_col: str = "picture"
) -> DataFrame:
    """Return `url, payload, failure` for the linked pictures, repartitioned to balance decoding across tasks."""
    return rebalance_files(
        fetch_linked_files(df, host, url_col).select("url", "payload", "failure")
    )


def rebalance_files(files: DataFrame) -> DataFrame:
    """Repartition fetched files by URL.

    The files may all be in one partition of a stored table, and the shuffle is much cheaper than decoding.
    """
    return files.repartition(choose_partition_count(files), "url")


def attach_pictures(
    df: DataFrame, pictures: DataFrame, row_key: str, url_col: str = "picture"
) -> DataFrame:
    """Left join `df` to `pictures` by URL, keeping every row. `pictures` must have `url` and `error` columns."""
    lookup = pictures.withColumn("_found", F.lit(True)).withColumnRenamed(
        "url", url_col
    )
    error = (
        F.when(F.isnull(url_col), NO_URL)
        .when(F.isnull("_found"), NO_CONTENT)
        .otherwise(F.col("error"))
    )
    return (
        lookup_join(df, lookup, [url_col], row_key)
        .withColumn("error", error)
        .drop("_found")
    )


def fetch_pictures(
    df: DataFrame, host: PictureHost, row_key: str, url_col: str = "picture"
) -> DataFrame:
    """Download each row's picture without decoding it, adding `http_status`, `payload`, `n_bytes` and `error`."""
    error = F.when(F.col("failure") == TOO_LARGE, TOO_LARGE).when(
        F.isnull("payload"), NO_CONTENT
    )
    files = fetch_linked_files(df, host, url_col).select(
        "url",
        "http_status",
        "payload",
        F.length("payload").cast("bigint").alias("n_bytes"),
        error.alias("error"),
    )
    return attach_pictures(df, files, row_key, url_col)


def map_pictures(
    files: DataFrame,
    map_fn: Callable[..., Iterable[Sequence]],
    result_ddl: str,
    arg_cols: Sequence[str] = (),
    batch_fn: Callable[[list], Iterable[Sequence]] | None = None,
) -> DataFrame:
    """Apply `map_fn` to each decoded picture, replacing `payload` with the `result_ddl` columns and `error`.

    `map_fn` receives the picture and the row's `arg_cols` values, and yields one tuple per output row.
    Argument columns with a leading underscore are dropped from the output. A file without a readable
    picture produces one row with null results and an error code. If given, `batch_fn` receives the last
    element of up to `MODEL_BATCH` tuples at a time and returns the values that replace each element.
    """
    dropped_cols = [
        "payload",
        "failure",
        *(name for name in arg_cols if name.startswith("_")),
    ]
    passthrough_fields = [
        field for field in files.schema if field.name not in dropped_cols
    ]
    result_schema = StructType.fromDDL(f"{result_ddl}, error string")
    arrow_schema = to_arrow_schema(result_schema)
    nulls = [None] * (len(arrow_schema) - 1)
    max_pixels = int(files.sparkSession.conf.get(MAX_PIXELS_SETTING, "0"))

    def process_rows(batch: pa.RecordBatch) -> Iterator[list]:
        failures = (
            batch["failure"].to_pylist()
            if "failure" in batch.schema.names
            else [None] * len(batch)
        )
        for row_idx, (payload, failure) in enumerate(zip(batch["payload"], failures)):
            picture = (
                TOO_LARGE
                if failure == TOO_LARGE
                else _try_decode_picture(payload.as_py(), max_pixels)
            )
            if isinstance(picture, str):
                yield [row_idx, *nulls, picture]
            else:
                args = [batch[name][row_idx].as_py() for name in arg_cols]
                yield from (
                    [row_idx, *result, None] for result in map_fn(picture, *args)
                )

    def apply_batch_fn(results: Iterator[list]) -> Iterator[list]:
        _prime_allocator()
        while chunk := list(islice(results, MODEL_BATCH)):
            if valid_results := [result for result in chunk if result[-1] is None]:
                for result, values in zip(
                    valid_results, batch_fn([result[-2] for result in valid_results])
                ):
                    result[-2:-1] = values
            yield from chunk

    def build_output_batch(batch: pa.RecordBatch, buffer: list[list]) -> pa.RecordBatch:
        row_indices, *outputs = zip(*buffer)
        passthrough = {
            field.name: batch[field.name].take(pa.array(row_indices))
            for field in passthrough_fields
        }
        return pa.record_batch(
            passthrough
            | {
                f.name: pa.array(values, f.type)
                for f, values in zip(arrow_schema, outputs)
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for result in (
                apply_batch_fn(process_rows(batch)) if batch_fn else process_rows(batch)
            ):
                buffer.append(result)
                buffered_bytes += sum(
                    memoryview(val).nbytes
                    for val in result
                    if isinstance(val, bytes | np.ndarray)
                )
                if buffered_bytes >= _MAX_BUFFERED_RESULT_BYTES:
                    yield build_output_batch(batch, buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    return map_batches(
        files, process_partition, StructType(passthrough_fields + result_schema.fields)
    )


def _prime_allocator() -> None:
    """Allocate and free a large block so that glibc reuses memory between batches, avoiding repeated page faults."""
    np.empty(31 << 20, np.uint8)


@lru_cache(maxsize=1)
def _try_decode_picture(payload: bytes | None, max_pixels: int) -> Picture | str:
    try:
        return (
            NO_CONTENT
            if payload is None
            else decode_picture(payload, max_pixels) or UNREADABLE
        )
    except PictureTooLarge:
        return TOO_LARGE


def filter_readable(pictures: DataFrame) -> DataFrame:
    """Keep rows without an error and drop the `error` column."""
    return pictures.where("error IS NULL").drop("error")


def get_picture_sizes(files: DataFrame) -> DataFrame:
    """Return `height, width, error`. Each picture is fully decoded, so a non-null size means it is readable."""
    return map_pictures(
        files, lambda picture: [picture.pixels.shape[:2]], "height int, width int"
    )


def decode_pictures(files: DataFrame) -> DataFrame:
    """Decode pictures to `mode, height, width, channels, pixels, error`, with one byte per sample in HWC order."""

    def to_row(picture: Picture):
        yield picture.mode, *picture.pixels.shape, picture.pixels.tobytes()

    return map_pictures(
        files, to_row, "mode string, height int, width int, channels int, pixels binary"
    )


def decode_rgb_pictures(files: DataFrame) -> DataFrame:
    """Decode readable pictures to three-channel RGB, returning `height, width, pixels`."""

    def to_row(picture: Picture):
        yield *picture.pixels.shape[:2], picture.rgb.tobytes()

    return filter_readable(
        map_pictures(files, to_row, "height int, width int, pixels binary")
    )


def resized_pictures(files: DataFrame, size: int = INPUT_SIZE) -> DataFrame:
    """Resize readable pictures to RGB squares (bicubic), returning `source_height, source_width, pixels`."""

    def to_row(picture: Picture):
        resized = resize(to_planes(picture.rgb), size).astype(np.uint8)
        yield *picture.pixels.shape[:2], flatten(resized).tobytes()

    return filter_readable(
        map_pictures(
            files, to_row, "source_height int, source_width int, pixels binary"
        )
    )


def picture_tensors(files: DataFrame, scaling: str | None = None) -> DataFrame:
    """Return `height, width, tensor` for readable pictures, as RGB in 0-255 or with `unit` or `mean` scaling."""
    scale_fn = SCALINGS[scaling] if scaling else np.asarray

    def to_row(picture: Picture):
        yield *picture.pixels.shape[:2], flatten(scale_fn(to_planes(picture.rgb)))

    return filter_readable(
        map_pictures(files, to_row, "height int, width int, tensor array<float>")
    )


def _augment_pictures(
    files: DataFrame,
    param_cols: Sequence[str],
    augment_fn: Callable[..., object],
    result_ddl: str,
    seed: int,
    epoch: int,
) -> DataFrame:
    random_params = augmentation_draws(seed, F.lit(epoch), F.col("url"))

    def to_row(picture: Picture, *params):
        yield *picture.pixels.shape[:2], augment_fn(picture.rgb, *params)

    with_params = files.withColumns({name: random_params[name] for name in param_cols})
    return filter_readable(
        map_pictures(
            with_params, to_row, f"height int, width int, {result_ddl}", param_cols
        )
    )


def flip_pictures(files: DataFrame, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Randomly flip RGB pictures, seeded per `url`. Returns `flip_x, flip_y, height, width, pixels`."""

    def apply_flip(rgb: np.ndarray, flip_x: bool, flip_y: bool) -> bytes:
        return rgb[:: -1 if flip_y else 1, :: -1 if flip_x else 1].tobytes()

    return _augment_pictures(
        files, ["flip_x", "flip_y"], apply_flip, "pixels binary", seed, epoch
    )


def rotate_pictures(files: DataFrame, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Randomly rotate RGB pictures counter-clockwise, seeded per `url`. Returns `angle, height, width, tensor`."""

    def apply_rotation(rgb: np.ndarray, angle: float) -> np.ndarray:
        return flatten(Rotator(to_planes(rgb)).turn(angle))

    return _augment_pictures(
        files, ["angle"], apply_rotation, "tensor array<float>", seed, epoch
    )


def zoom_pictures(files: DataFrame, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Randomly zoom RGB pictures, seeded per `url`. Returns `factor, height, width, tensor`."""

    def apply_zoom(rgb: np.ndarray, factor: float) -> np.ndarray:
        return flatten(zoom(to_planes(rgb), factor))

    return _augment_pictures(
        files, ["factor"], apply_zoom, "tensor array<float>", seed, epoch
    )


def from_image_source(images: DataFrame) -> DataFrame:
    """Convert Spark image source rows from grayscale or BGR(A) to RGB. Returns `path, height, width, pixels, error`."""

    def to_rgb(data: bytes, num_channels: int) -> bytes | None:
        if num_channels < 1:
            return None
        return (
            np.frombuffer(data, np.uint8)
            .reshape(-1, num_channels)[:, [2, 1, 0] if num_channels > 1 else [0] * 3]
            .tobytes()
        )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pixels = pa.array(
                map(to_rgb, batch["data"].to_pylist(), batch["nChannels"].to_pylist()),
                pa.binary(),
            )
            yield batch.select(["path", "height", "width"]).append_column(
                "pixels", pixels
            )

    projected = images.selectExpr(
        "origin AS path",
        "nullif(height, -1) AS height",
        "nullif(width, -1) AS width",
        "nChannels",
        "data",
    )
    converted = map_batches(
        projected, convert_batches, "path string, height int, width int, pixels binary"
    )
    return converted.withColumn("error", F.when(F.isnull("pixels"), UNREADABLE))
