"""Sources that can be streamed in bounded micro-batches and that detect the loss of unread input."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.runtime import PARSE_TASK_BYTES, repartition_small_input, task_count
from profilemill.sources.locations import Location

# Default micro-batch size, in bytes on disk per task at full parallelism.
BATCH_BYTES_PER_TASK = 32 << 20

_FILE_MARKER_COLUMN = "_opens_file"


class DataLossError(RuntimeError):
    """Input was deleted before being read by a stream that cannot tolerate data loss."""


class DataLossDetector(Protocol):
    def marked(self, df: DataFrame) -> DataFrame:
        """Add the markers that `checked` needs. `df` must be the feed's unfiltered stream."""

    def check_backlog(self) -> None:
        """Raise `DataLossError` if input was deleted while the stream was down."""

    def checked(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch and drop its markers. Raises `DataLossError` if input is missing."""


class Feed(Protocol):
    def read(self) -> DataFrame:
        """Read the feed's current contents as a batch DataFrame."""

    def stream(self, skip_lost: bool = False) -> DataFrame:
        """Stream the feed from its earliest record. With `skip_lost`, missing input is ignored."""

    def loss_watch(self, checkpoint: Location) -> DataLossDetector | None:
        """Return a data loss detector for the stream at `checkpoint`, or None if the source detects loss itself."""


class FileFeed:
    """A Parquet file, or a growing directory of Parquet files.

    Each micro-batch reads whole files: `files_per_batch` if set, otherwise as many as fit in `bytes_per_batch`,
    which by default scales with the cluster. A backlog is split across as many micro-batches as needed.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ):
        self.location = location
        self.schema = schema
        self.files_per_batch = files_per_batch
        self.bytes_per_batch = bytes_per_batch

    def read(self) -> DataFrame:
        return self.location.read_table(self.schema)

    def batch_bytes(self) -> int:
        return self.bytes_per_batch or BATCH_BYTES_PER_TASK * task_count(
            self.location.spark
        )

    def stream(self, skip_lost: bool = False) -> DataFrame:
        reader = self.location.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, ignoreMissingFiles=skip_lost, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes())
        if self.location.is_file():
            # The file source only accepts directories and globs, so match the single file with a glob.
            parent, _, name = self.location.uri.rpartition("/")
            return repartition_small_input(
                reader.parquet(f"{parent}/{{{name}}}"),
                PARSE_TASK_BYTES,
                self.location.size(),
            )
        return reader.parquet(self.location.path)

    def loss_watch(self, checkpoint: Location) -> FileLedger:
        return FileLedger(self, checkpoint / "ledger")

    def announced(self, since: int | None) -> tuple[set[str], int]:
        """Return the files producers reported since a position (none for a plain directory) and the current position."""
        return set(), 0

    def holding_rows(self, files: Collection[str]) -> set[str]:
        """Return the subset of `files` that contain at least one row."""
        if not files:
            return set()
        escaped_paths = [re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path) for path in files]
        return _collect_read_files(
            _add_file_markers(
                self.location.spark.read.schema(self.schema).parquet(*escaped_paths)
            )
        )


class FileLedger:
    """Tracks which files a consumer has read and which it has discovered but not yet read.

    Spark's file source silently skips files that are deleted before their batch is planned or replayed, so the
    first row of each file is marked to show which files a batch actually contains. Processed files are pruned once
    deleted, so the state never outgrows the listing that the file source already performs for every batch.
    """

    def __init__(self, feed: FileFeed, folder: Location):
        self._feed, self._folder = feed, folder
        saved = max(
            filter(None, map(self._load, range(2))),
            key=lambda state: state["edition"],
            default={},
        )
        self._edition = saved.get("edition", 0)
        self._batch = saved.get("batch")
        self._announced = saved.get("announced")
        self._last, self._read, self._awaited = (
            set(saved.get(name, ())) for name in ("last", "read", "awaited")
        )

    def marked(self, df: DataFrame) -> DataFrame:
        return df if _FILE_MARKER_COLUMN in df.columns else _add_file_markers(df)

    def check_backlog(self) -> None:
        # A new consumer starts at the earliest available input, so earlier deletions do not count as data loss.
        self._take_stock()
        self._save()

    def checked(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_files = _collect_read_files(batch_df)
        if batch_id == self._batch:
            _raise_on_missing_files(self._last - batch_files)
        self._batch, self._last = batch_id, batch_files
        self._read |= batch_files
        new_files = self._take_stock() - self._read - self._awaited
        self._awaited |= self._feed.holding_rows(new_files)
        self._read |= new_files - self._awaited
        self._save()
        return batch_df.drop(_FILE_MARKER_COLUMN)

    def _take_stock(self) -> set[str]:
        reported_files, self._announced = self._feed.announced(self._announced)
        existing_files = self._feed.location.table_files()
        self._awaited = (self._awaited | reported_files) - self._read
        _raise_on_missing_files(self._awaited - existing_files)
        self._read &= existing_files
        return existing_files

    def _save(self) -> None:
        """Save the state, alternating between two files so an interrupted write leaves the previous version intact."""
        self._edition += 1
        state = {
            "edition": self._edition,
            "batch": self._batch,
            "announced": self._announced,
        }
        files = {
            "last": sorted(self._last),
            "read": sorted(self._read),
            "awaited": sorted(self._awaited),
        }
        (self._folder / f"{self._edition % 2}.json").write_json(
            state | files, overwrite=True
        )

    def _load(self, slot: int) -> dict | None:
        state_file = self._folder / f"{slot}.json"
        try:
            return state_file.read_json() if state_file.exists() else None
        except ValueError:
            return None


def _add_file_markers(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _FILE_MARKER_COLUMN,
        F.expr("IF(_metadata.row_index = 0, _metadata.file_path, NULL)"),
    )


def _collect_read_files(marked_df: DataFrame) -> set[str]:
    paths = marked_df.select(_FILE_MARKER_COLUMN).dropna().collect()
    return {unquote(path).replace(":///", ":/", 1) for (path,) in paths}


def _raise_on_missing_files(missing_files: set[str]) -> None:
    if missing_files:
        raise DataLossError(
            f"{len(missing_files)} files of unread input have vanished, first of all {min(missing_files)}"
        )
