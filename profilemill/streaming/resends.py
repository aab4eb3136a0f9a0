"""Streaming deduplication of resent messages, no matter how often or how late the duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profilemill.operators.messages import valid_messages
from profilemill.operators.skew import lookup_join
from profilemill.runtime import materialize
from profilemill.sources.feeds import Feed
from profilemill.sources.locations import Location
from profilemill.sources.sinks import Sink
from profilemill.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    MicroBatch,
    Trigger,
    start_stream,
)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_deduplication(
    topic: Feed,
    sink: Sink,
    checkpoint: Location,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate valid messages by payload and send time, appending each first occurrence keyed by profile id.

    The state holds a count, the lowest offset and the first batch timestamp per SHA-256 of send time and payload.
    Unlike `dropDuplicates`, this also keeps the lowest offset within a batch and pre-aggregates duplicates before
    the shuffle. `state_partitions` is fixed by the first run and defaults to the session's shuffle partition count.
    """
    dedup_key = F.concat(
        F.concat(F.unix_micros("sent_at"), F.lit(":")).cast("binary"), "msg_value"
    )
    messages = topic.stream().withColumn("sending", F.unhex(F.sha2(dedup_key, 256)))
    # The batch timestamp is stable across replays, so it identifies messages emitted by an earlier batch.
    messages = messages.withColumn("seen_at", F.current_timestamp())
    state_df = messages.groupBy("sending").agg(
        F.min("msg_offset").alias("first_offset"),
        F.min("seen_at").alias("first_seen"),
        F.count("*").alias("copies"),
    )

    def deduplicate_batch(batch: MicroBatch) -> None:
        duplicate_keys = materialize(
            batch.rows.filter("copies > 1").select(
                "sending", "first_offset", "first_seen"
            )
        )
        incoming_df = batch.rows.filter("msg_value IS NOT NULL").drop(
            "first_offset", "first_seen"
        )
        deduplicated_df = lookup_join(
            incoming_df, duplicate_keys, ["sending"], "msg_offset"
        ).filter(
            "first_offset IS NULL OR first_offset = msg_offset AND first_seen = seen_at"
        )
        valid_df = valid_messages(deduplicated_df, ("id",))
        sink.append(
            valid_df.selectExpr(
                "msg_offset", "binary(id) AS msg_key", "msg_value", "sent_at"
            ),
            batch.label,
        )

    if loss_detector := topic.loss_watch(checkpoint):
        messages = loss_detector.marked(messages)
    # Each batch contains its messages, plus the state rows for those that have duplicates.
    combined_df = messages.drop("msg_key").unionByName(
        state_df.filter("copies > 1"), allowMissingColumns=True
    )
    spark = combined_df.sparkSession
    # The state is unbounded, so keep it on disk in RocksDB unless the session configures another state store.
    settings = {
        _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER),
        _SHUFFLE_PARTITIONS_SETTING: state_partitions
        or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING),
    }
    with _temporary_settings(spark, settings):
        return start_stream(combined_df, deduplicate_batch, checkpoint, trigger, topic)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
