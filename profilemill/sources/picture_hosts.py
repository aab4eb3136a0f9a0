"""Sources that fetch image content by URL."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.functions.decoding import PNG_SIGNATURE
from profilemill.operators.skew import prefilter_by_key_hashes
from profilemill.runtime import (
    map_batches,
    materialize,
    create_small_dataframe,
    repartition_small_input,
    task_count,
)
from profilemill.sources.http import HttpClient, download
from profilemill.sources.locations import Location, resolve_arrow_path

# Maps the JPEG and PNG file signatures to the end marker that a complete file contains.
_END_MARKERS = {b"\xff\xd8": b"\xff\xd9", PNG_SIGNATURE: b"IEND"}


class PictureHost(Protocol):
    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Return `url, http_status, payload, failure, failure_text` for distinct `url`s, as in `http.FetchResult`.

        URLs unknown to the host may be omitted from the result.
        """


@dataclass(frozen=True)
class StoredPictureHost:
    """Serves images from a table with one row per URL, such as a mirror or a crawl of the image host."""

    files: DataFrame

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        files_df = self.files.selectExpr(
            "url",
            "http_status",
            "payload",
            "string(NULL) failure",
            "failure failure_text",
        )
        return prefilter_by_key_hashes(files_df, urls_df).join(
            urls_df, "url", "left_semi"
        )


@dataclass(frozen=True)
class LivePictureHost:
    """Downloads images from the live host. Results are materialized so later stages do not repeat the requests."""

    client: HttpClient = HttpClient()

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        responses_df = download(
            urls_df.repartition(task_count(urls_df.sparkSession), "url"), self.client
        )
        return materialize(responses_df.drop("requested_at", "elapsed_ms"))


def read_image_folder(folder: Location) -> DataFrame:
    """Decode every file under `folder` with Spark's image data source, which reads JPEG, PNG, GIF and BMP.

    Returns the data source's columns, with `origin` normalized to an unescaped path. Convert them with
    `operators.pictures.from_image_source`.
    """
    spark = folder.spark
    images_df = spark.read.load(folder.path, format="image", recursiveFileLookup=True)
    # The image source skips empty files and pads truncated ones. Report both the way it reports other invalid files.
    files_df = spark.read.load(
        folder.path, format="binaryFile", recursiveFileLookup=True
    )
    is_truncated = F.lit(False)
    for signature, end_marker in _END_MARKERS.items():
        is_truncated |= F.startswith("content", F.lit(signature)) & ~F.contains(
            "content", F.lit(end_marker)
        )
    invalid_df = materialize(
        files_df.filter(is_truncated)
        .select(_normalize_origin(F.col("_metadata.file_path")))
        .union(_find_empty_files(folder))
    )
    decoded_df = (
        images_df.select("image.*")
        .withColumn("origin", _normalize_origin(F.col("origin")))
        .join(invalid_df, "origin", "left_anti")
    )
    return decoded_df.unionByName(
        invalid_df.withColumn("nChannels", F.lit(-1)), allowMissingColumns=True
    )


def _normalize_origin(uri: Column) -> Column:
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:/+", "file:/").alias("origin")


def _find_empty_files(folder: Location) -> DataFrame:
    """Find zero-byte files with a distributed, breadth-first listing of the directory tree."""

    def list_subdirs_and_empty_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["origin"].to_pylist()):
            file_system, path = resolve_arrow_path(uri)
            entries = file_system.get_file_info(FileSelector(path))
            if matches := [
                entry
                for entry in entries
                if not entry.size and entry.base_name[0] not in "_."
            ]:
                child_uris = [f"{uri}/{entry.base_name}" for entry in matches]
                yield pa.record_batch(
                    {
                        "origin": child_uris,
                        "is_file": [entry.is_file for entry in matches],
                    }
                )

    level_df = all_entries_df = create_small_dataframe(
        folder.spark, [(folder.uri, False)], "origin string, is_file boolean"
    )
    while not (dirs_df := level_df.filter("NOT is_file")).isEmpty():
        level_df = materialize(
            map_batches(
                repartition_small_input(dirs_df),
                list_subdirs_and_empty_files,
                level_df.schema,
            )
        )
        all_entries_df = all_entries_df.union(level_df)
    return all_entries_df.filter("is_file").select("origin")
