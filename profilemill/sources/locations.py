"""Files and directories on any file system that Spark supports.

Outputs are never overwritten. Each is written to a hidden staging path and then renamed into place, so readers
never see partial output. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a shared mount, HDFS, S3, GCS or Azure `uri` to a PyArrow file system and path for Python tasks."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


class Location:
    """A path on local disk, HDFS or cloud storage, bound to the Spark session used to access it."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._temporary = False

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size of this path in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this path is not a directory."""
        if not self._file_system.isDirectory(self._hadoop_path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        names = (path.rpartition("/")[2] for path in self._as_texts(paths))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def table_files(self) -> set[str]:
        """Return the `uri` of each file that `read_table` would read."""
        paths = self._as_texts(self.read_table("unused int")._jdf.inputFiles())
        return {unquote(path).replace(":///", ":/", 1) for path in paths}

    def _as_texts(self, java_array) -> list[str]:
        # Concatenate in the JVM so that a listing of any size takes a few Py4J calls instead of three per entry.
        return (
            self._java("scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\n")
            .splitlines()
        )

    def create(self, temporary: bool = False) -> None:
        """Create this directory if needed. A temporary directory must not exist yet and is deleted on JVM exit."""
        if temporary and self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        if temporary:
            self._temporary = True
            self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        """Delete the temporary directory created by this instance without waiting for JVM exit."""
        if not self._temporary:
            raise PermissionError(f"{self} is not a temporary folder of this run")
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def set_modified(self, epoch_millis: int) -> None:
        """Set a file's modification time. Raises `OSError` if the file system ignores the request."""
        self._file_system.setTimes(self._hadoop_path, epoch_millis, -1)
        if (
            self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
            != epoch_millis
        ):
            raise OSError(f"the file system of {self} cannot set modification times")

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        """Write a file. Fails if it already exists, unless `overwrite` is set."""
        stream = self._file_system.create(self._hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any, overwrite: bool = False) -> None:
        self.write_bytes(json.dumps(value, indent=1).encode(), overwrite)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Recursively read all Parquet files at this path."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return (reader.schema(schema) if schema else reader).parquet(self.path)

    def write_table(self, df: DataFrame) -> None:
        """Write a new Parquet table. Fails if the path already exists."""
        # Parquet dictionary encoding of floats is slow enough to dominate a job that writes vectors.
        vector_columns = [name for name, dtype in df.dtypes if dtype == "array<float>"]
        write_options = {
            f"parquet.enable.dictionary#{name}.list.element": False
            for name in vector_columns
        }
        df.write.options(**write_options).parquet(self.path)

    def publish(self, name: str, write_fn: Callable[[Location], None]) -> Location:
        """Call `write_fn` on a hidden staging directory, then rename it to `name`. No-op if `name` exists."""
        target = self / name
        if not target.exists():
            staging = self / f"_staging-{uuid4().hex}"
            write_fn(staging)
            if not self._file_system.rename(staging._hadoop_path, target._hadoop_path):
                raise OSError(f"could not rename {staging} to {target}")
        return target


class VersionedOutput:
    """Numbered versions of one output in a directory. The latest version supersedes the others for all readers."""

    _NAME = re.compile(r"v(\d{9})(?:-(.+))?")

    def __init__(self, folder: Location):
        self.folder = folder

    def _newest(self) -> re.Match[str] | None:
        return next(
            filter(None, map(self._NAME.fullmatch, reversed(self.folder.names()))), None
        )

    def exist(self) -> bool:
        return self._newest() is not None

    def latest(self) -> Location:
        latest_match = self._newest()
        if latest_match is None:
            raise FileNotFoundError(f"nothing has been saved in {self.folder}")
        return self.folder / latest_match[0]

    def latest_label(self) -> str | None:
        """Return the latest version's label, which a stream uses to detect an already applied batch."""
        latest_match = self._newest()
        return latest_match[2] if latest_match else None

    def publish(
        self, write_fn: Callable[[Location], None], label: str | None = None
    ) -> Location:
        """Publish the output of `write_fn` as a new version."""
        latest_match = self._newest()
        next_version = int(latest_match[1]) + 1 if latest_match else 0
        return self.folder.publish(
            f"v{next_version:09d}" + (f"-{label}" if label else ""), write_fn
        )

    def publish_table(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Publish `df` as a new version and read it back from storage."""
        return self.publish(lambda staging: staging.write_table(df), label).read_table(
            df.schema
        )
