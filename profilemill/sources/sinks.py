"""Append-only sinks for batches of rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame

from profilemill.sources.locations import Location


class Sink(Protocol):
    def append(self, df: DataFrame, label: str | None = None) -> object:
        """Append a batch. `label` is an idempotency key that lets a sink skip a batch it has already written."""


def segment_name(label: str | None) -> str:
    """Return a batch's subdirectory name, formatted as a Hive-style partition so any Parquet reader discovers it."""
    return f"segment={label or uuid4().hex}"


class FolderSink:
    """An append-only Parquet table with one subdirectory per batch. A labelled batch is written exactly once."""

    def __init__(self, folder: Location, schema: str | None = None):
        self.folder = folder
        self.schema = schema
        folder.create()

    def append(self, df: DataFrame, label: str | None = None) -> Location:
        """Append a batch and return its location."""
        return self.folder.publish(
            segment_name(label), lambda staging: staging.write_table(df)
        )

    def read(self) -> DataFrame:
        return self.folder.read_table(self.schema)


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first rows of each batch and stores nothing."""

    shown_rows: int = 20
    truncate: bool = True

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if label:
            print(f"Batch {label}")
        df.show(self.shown_rows, self.truncate)


@dataclass(frozen=True)
class ConnectorSink:
    """Appends through any Spark connector, such as Cassandra or JDBC, with at-least-once semantics."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
