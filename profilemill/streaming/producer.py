"""Streaming producer that converts profile service responses into profile messages."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from profilemill.operators.responses import prepare_publishing, select_skipped_responses
from profilemill.sources.feeds import Feed
from profilemill.sources.locations import Location
from profilemill.sources.sinks import Sink
from profilemill.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    MicroBatch,
    Trigger,
    await_streams,
    start_stream,
)


def start_producer(
    responses: Feed,
    topic: Sink,
    dead_letter_sink: Sink,
    checkpoint: Location,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    city_separator: str = "",
) -> StreamingQuery:
    """Publish the first profile of each response. Invalid responses go to `dead_letter_sink` with the reason.

    `city_separator` is inserted between the street and the city in the address.
    """

    def publish(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter("reason IS NULL")
        topic.append(
            valid_df.select("msg_offset", "msg_key", "msg_value", "sent_at"),
            batch.label,
        )
        dead_letter_sink.append(select_skipped_responses(batch.rows), batch.label)

    return start_stream(
        prepare_publishing(responses.stream(), city_separator),
        publish,
        checkpoint,
        trigger,
        responses,
    )


def run_producer(
    responses: Feed,
    topic: Sink,
    dead_letter_sink: Sink,
    checkpoint: Location,
    time_limit: float | None = None,
) -> None:
    """Run the producer for `time_limit` seconds or, if it is None, until all available responses are processed."""
    trigger = AVAILABLE_NOW_TRIGGER if time_limit is None else ZERO_INTERVAL_TRIGGER
    await_streams(
        start_producer(responses, topic, dead_letter_sink, checkpoint, trigger),
        time_limit=time_limit,
    )
