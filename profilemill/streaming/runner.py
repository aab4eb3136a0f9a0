"""Helpers for starting and stopping `foreachBatch` streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from profilemill.runtime import (
    CACHE_COMPRESSION,
    cached,
    ship_package,
    short_lived_tables,
)
from profilemill.sources.feeds import Feed
from profilemill.sources.locations import Location

Trigger = Mapping[str, object]

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def processing_time_trigger(seconds: float) -> Trigger:
    """Return a trigger that starts a micro-batch at the given interval, or as soon as possible if it is 0."""
    return {"processingTime": f"{int(seconds * 1000)} milliseconds"}


ZERO_INTERVAL_TRIGGER = processing_time_trigger(0)


class MicroBatch(NamedTuple):
    """A micro-batch. `label` is its idempotency key: stable across replays and unique across streams."""

    rows: DataFrame
    number: int
    label: str


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: Location,
    trigger: Trigger,
    monitored_source: Feed | None = None,
) -> StreamingQuery:
    """Run `handler` on each micro-batch of `stream_df`, resuming from `checkpoint`.

    Each batch is cached, so `handler` may read it several times. An interrupted batch is replayed, so `handler`
    should pass the batch label to its sinks for idempotent writes. The query fails if unread data in
    `monitored_source` has been lost; this check requires `stream_df` to retain a row for every source record.
    """
    ship_package(stream_df.sparkSession)
    if loss_detector := monitored_source and monitored_source.loss_watch(checkpoint):
        loss_detector.check_backlog()
        stream_df = loss_detector.marked(stream_df)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # The stream runs in its own session, so this setting does not affect the caller's.
        df.sparkSession.conf.set(CACHE_COMPRESSION, "false")
        with short_lived_tables(), cached(df):
            handler(
                MicroBatch(
                    loss_detector.checked(df, batch_id) if loss_detector else df,
                    batch_id,
                    f"{stream_id}-{batch_id:09d}",
                )
            )

    stream_id = checkpoint.publish(
        "stream-id.json", lambda file: file.write_json(uuid4().hex)
    ).read_json()
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint.path).start()


def await_streams(*queries: StreamingQuery, time_limit: float | None = None) -> None:
    """Wait up to `time_limit` seconds for each query to terminate, and ensure that all are stopped.

    A failure in one query does not stop the others. It is raised once all have terminated.
    """
    if not queries:
        return
    try:
        queries[0].awaitTermination(time_limit)
    finally:
        queries[0].stop()
        await_streams(*queries[1:], time_limit=time_limit)
