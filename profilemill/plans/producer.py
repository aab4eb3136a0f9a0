"""Producer-side queries on profile API responses and the messages published from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilemill.operators import responses
from profilemill.operators.changes import MessageOrder
from profilemill.operators.messages import messages_from_table, parse_messages
from profilemill.runtime import create_work_folder
from profilemill.schemas import MESSAGE_FIELDS
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.sinks import FolderSink, Sink
from profilemill.sources.tables import Tables
from profilemill.sources.topics import FolderTopic
from profilemill.streaming.ingest import start_ingest
from profilemill.streaming.producer import run_producer
from profilemill.streaming.runner import AVAILABLE_NOW_TRIGGER, await_streams


def _publish(spark: SparkSession, data_dir: str, topic: Sink) -> None:
    work_dir = create_work_folder(spark)
    run_producer(
        Tables(spark, data_dir).feed("api_responses"),
        topic,
        FolderSink(work_dir / "skipped"),
        work_dir / "progress",
    )


def publish_api_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each response's profile as a JSON message, then read the messages back from the topic."""
    topic = FolderTopic(create_work_folder(spark))
    _publish(spark, data_dir, topic)
    return parse_messages(topic.as_produced(), MESSAGE_FIELDS).selectExpr(
        "msg_offset AS request_id", *MESSAGE_FIELDS
    )


def api_to_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, then ingest. Responses are stored out of order, so upserts are ordered by request time.

    Messages keep their request ids as offsets, which breaks ties regardless of batch boundaries.
    """
    work_dir = create_work_folder(spark)
    _publish(spark, data_dir, FolderSink(work_dir / "topic"))
    topic = FolderTopic(work_dir / "topic")
    table = ProfileTable(work_dir / "table")
    await_streams(
        start_ingest(
            topic,
            table,
            work_dir / "checkpoint",
            AVAILABLE_NOW_TRIGGER,
            order=MessageOrder.SEND_TIME,
        )
    )
    return table.read().drop("prediction")


def api_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the responses that the producer skips, and return the reason for each."""
    quarantine = FolderSink(
        create_work_folder(spark), responses.SKIPPED_RESPONSE_SCHEMA
    )
    validated_responses = responses.validate_responses(
        Tables(spark, data_dir).read("api_responses")
    )
    quarantine.append(responses.select_skipped_responses(validated_responses))
    return quarantine.read().drop("body")


def flatten_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored result pages to one row per profile for backfills. The producer only takes the first per page."""
    return responses.flatten_pages(Tables(spark, data_dir).read("api_responses"))


def republish_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the profile table to a topic to bootstrap a new consumer, then read the messages back."""
    topic = FolderTopic(create_work_folder(spark))
    topic.append(messages_from_table(Tables(spark, data_dir).read("stored_profiles")))
    return topic.read().selectExpr(
        "string(msg_key) AS id", "string(msg_value) AS message"
    )


def undelivered_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles that the producer accepted but that never reached the topic."""
    tables = Tables(spark, data_dir)
    return responses.find_undelivered_profiles(
        tables.read("api_responses"), tables.read("profile_messages")
    )


def poll_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize response counts and latency for each polling run."""
    return responses.summarize_runs(Tables(spark, data_dir).read("api_responses"))


def approx_api_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency quantiles of the profile API, for tuning timeouts."""
    return responses.compute_daily_latency(
        Tables(spark, data_dir).read("api_responses")
    )
