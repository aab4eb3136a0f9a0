"""The keyed profile table: a Parquet change log, merged on read into one row per id.

Write cost depends on the batch size, not the table size. Each change records its position in the write
order (see `operators.changes`), so batches may arrive out of order, more than once, or from concurrent jobs.
Writers run tiered compaction, so the number of segments a read opens grows only logarithmically with the
number of batches. `compact` merges all segments, keeping read cost proportional to the number of profiles.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame

from profilemill.operators.changes import (
    CHANGE_SCHEMA,
    MessageOrder,
    current_rows,
    current_rows_sql,
    latest_changes,
    snapshot_changes,
)
from profilemill.operators.skew import may_fit_broadcast, prefilter_by_keys
from profilemill.runtime import materialize, create_small_dataframe
from profilemill.schemas import TABLE_COLUMNS
from profilemill.sources.locations import Location
from profilemill.sources.outside_store import ExternalStore
from profilemill.sources.sinks import FolderSink, segment_name

_COMPACTED_PREFIX = segment_name("compacted-")
_REPLACES_MANIFEST = "_replaces.json"
_TIER_MARKER = "-tier"

# Number of segments in a tier that triggers their compaction into one segment of the next tier.
TIER_SEGMENTS = 64

# Maps a deduplicated batch of changes to its derived changes, also with one row per id and writer.
Derivation = Callable[[DataFrame], DataFrame]


class TableConflict(ValueError):
    """A catalog name or write order conflicts with the existing table."""


class ProfileTable:
    """Opens the table in `folder`, creating it if needed. An existing table is never truncated.

    With a `name` such as `people.profiles`, the namespace and table are also registered in the Spark
    catalog if missing, so that SQL users can query the current rows under that name. A `mirror`
    receives the current state of every profile affected by a write, whichever writer produced it.
    """

    def __init__(
        self,
        folder: Location,
        name: str | None = None,
        mirror: ExternalStore | None = None,
    ):
        self.folder = folder
        self.mirror = mirror
        self._log = FolderSink(folder / "changes", CHANGE_SCHEMA)
        self._catalog_log = self._register(name) if name else None

    def _register(self, name: str) -> str:
        spark = self.folder.spark
        namespace = name.rpartition(".")[0]
        log_table = _quote_identifier(f"{name}_changes")
        if namespace:
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} {_build_location_clause(self.folder / 'namespace')}"
            )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {log_table} ({CHANGE_SCHEMA}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') {_build_location_clause(self._log.folder)}"
        )
        registered_path = (
            spark.sql(f"DESCRIBE EXTENDED {log_table}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        if Location(spark, registered_path).uri != self._log.folder.uri:
            raise TableConflict(
                f"the name {name} belongs to the table at {registered_path}"
            )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_quote_identifier(name)} AS "
            f"SELECT {', '.join(TABLE_COLUMNS)} FROM ({current_rows_sql(log_table)})"
        )
        return log_table

    def settle_order(self, order: MessageOrder | None = None) -> MessageOrder:
        """Return the table's write order. The first writer sets it (default `ARRIVAL`), and others must match it.

        Edits have no offsets, so a table that the editor writes to uses `SEND_TIME` order. If the two were
        mixed, a message could take precedence by offset and then be superseded by an old delete by timestamp.
        """
        order_name = (order or MessageOrder.ARRIVAL).name
        # If two writers race, one may fail to publish. Both then read the order that was committed.
        with suppress(OSError):
            self.folder.publish(
                "_settings",
                lambda staging: (staging / "order.json").write_json(order_name),
            )
        stored_order = MessageOrder[(self.folder / "_settings/order.json").read_json()]
        if order not in (None, stored_order):
            raise TableConflict(
                f"{self.folder} is written in {stored_order.name} order, but this writer needs {order.name}"
            )
        return stored_order

    def read(
        self, wanted: DataFrame | None = None, touched_by: Location | None = None
    ) -> DataFrame:
        """Return one row per id, with the twelve columns of `schemas.PROFILES`.

        `wanted` holds the `id`s of interest. If it is small enough, other ids are filtered out before the shuffle.
        With `touched_by`, a log segment, return the rows for its ids, including deleted ones, with a `deleted` flag.
        """
        changes = self.changes(without=touched_by)
        if wanted is not None:
            changes = prefilter_by_keys(changes, wanted.select("id"))
        if touched_by is None:
            return current_rows(changes).select(*TABLE_COLUMNS)
        return current_rows(changes, touched_by.read_table(CHANGE_SCHEMA)).select(
            *TABLE_COLUMNS, "deleted"
        )

    def changes(self, without: Location | None = None) -> DataFrame:
        """Return the stored changes not superseded by compaction, excluding the segment `without`."""
        excluded = without and without.path.rpartition("/")[2]
        return self._read_segments(
            [
                segment
                for segment in self._live(self._log.folder.names())
                if segment != excluded
            ]
        )

    def write(
        self,
        changes: DataFrame,
        label: str | None = None,
        derive_fn: Derivation | None = None,
    ) -> None:
        """Apply a batch of changes atomically. It is deduplicated first, so a hot key takes up a single row.

        `derive_fn` receives the stored, deduplicated batch. The changes it returns are committed with that batch.
        """
        latest_df = latest_changes(changes)
        segment = (
            self._append_with(derive_fn, latest_df, label)
            if derive_fn
            else self._log.append(latest_df, label)
        )
        self._fold_full_tiers()
        if self._catalog_log:
            self.folder.spark.catalog.refreshTable(self._catalog_log)
        if self.mirror:
            ids_df = segment.read_table(CHANGE_SCHEMA).select("id")
            # Materializing gives accurate size statistics, which only helps if the ids may be few enough to prefilter the log.
            filter_ids_df = materialize(ids_df) if may_fit_broadcast(ids_df) else ids_df
            # Assign the revision before reading the table, so the highest revision reflects all earlier writes.
            revision = time.time_ns()
            self.mirror.deliver(self.read(filter_ids_df, touched_by=segment), revision)

    def load(self, profiles_df: DataFrame, label: str | None = None) -> None:
        """Load a snapshot with one row per id as the initial state, ordered before all messages and edits."""
        self._log.append(snapshot_changes(profiles_df), label)

    def quarantine(self, kind: str) -> FolderSink:
        """Return the table's quarantine sink for one kind of rejected input, such as `messages` or `requests`."""
        return FolderSink(self.folder / f"rejected_{kind}")

    def compact(self) -> list[str]:
        """Compact all segments into one and return the obsolete paths, which may be deleted.

        Writers can keep running. Tombstones are retained because an older update may still arrive.
        """
        segments = self._log.folder.names()
        self._fold(self._live(segments), replaces=segments)
        return [(self._log.folder / segment).path for segment in segments]

    def _append_with(
        self, derive_fn: Derivation, latest_df: DataFrame, label: str | None
    ) -> Location:
        def write_segment(staging: Location) -> None:
            stored_df = materialize(latest_df, into=staging)
            derive_fn(stored_df).write.parquet(staging.path, mode="append")

        return self._log.folder.publish(segment_name(label), write_segment)

    def _fold_full_tiers(self) -> None:
        for tier in count():
            segments = self._log.folder.names()
            live_segments = self._live(segments)
            tier_segments = [
                segment
                for segment in live_segments
                if _get_compaction_tier(segment) == tier
            ]
            if len(tier_segments) < TIER_SEGMENTS:
                return
            self._fold(
                tier_segments,
                replaces=[*set(segments).difference(live_segments), *tier_segments],
                suffix=f"{_TIER_MARKER}{tier + 1}",
            )

    def _fold(self, segments: list[str], replaces: list[str], suffix: str = "") -> None:
        """Compact `segments`. Readers use only the latest manifest, so `replaces` must include previously replaced segments."""

        def write_compacted(staging: Location) -> None:
            compacted_df = latest_changes(
                self._read_segments(segments).repartitionByRange("id")
            )
            staging.write_table(compacted_df.sortWithinPartitions("id"))
            (staging / _REPLACES_MANIFEST).write_json(sorted(replaces))

        self._log.folder.publish(
            f"{_COMPACTED_PREFIX}{time.time_ns()}{suffix}", write_compacted
        )

    def _live(self, segments: list[str]) -> list[str]:
        compacted = [
            segment for segment in segments if segment.startswith(_COMPACTED_PREFIX)
        ]
        replaced = (
            set((self._log.folder / compacted[-1] / _REPLACES_MANIFEST).read_json())
            if compacted
            else set()
        )
        return [segment for segment in segments if segment not in replaced]

    def _read_segments(self, segments: list[str]) -> DataFrame:
        folder = self._log.folder
        if not segments:
            return create_small_dataframe(folder.spark, [], CHANGE_SCHEMA)
        return folder.spark.read.schema(CHANGE_SCHEMA).parquet(
            *((folder / segment).path for segment in segments)
        )


def _get_compaction_tier(segment: str) -> int | None:
    """Return the segment's tier: 0 for an uncompacted batch, None for a full compaction so writers never rewrite it."""
    if not segment.startswith(_COMPACTED_PREFIX):
        return 0
    tier = segment.partition(_TIER_MARKER)[2]
    return int(tier) if tier else None


def _build_location_clause(folder: Location) -> str:
    return "LOCATION '" + folder.uri.replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
