"""Tests for streaming queries across micro-batches, restarts, replays and data loss."""

import shutil
import time
from dataclasses import replace
from itertools import chain
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from profilemill import schemas
from profilemill.plans import producer, scoring
from profilemill.sources.feeds import DataLossError, FileFeed
from profilemill.sources.model_store import load_learner
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.sinks import FolderSink, segment_name
from profilemill.sources.topics import FolderTopic, replay_in_order
from profilemill.streaming import monitors
from profilemill.streaming.consumers import run_ingest_and_scoring
from profilemill.streaming.learning import start_online_learning
from profilemill.streaming.producer import run_producer, start_producer
from profilemill.streaming.resends import start_deduplication
from profilemill.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    await_streams,
    start_stream,
)
from tests.support.odd_tables import write_table
from tests.support.rows import (
    at,
    create_dataframe,
    collect_by_key,
    message,
    collect_sorted_tuples,
    uuid,
)


class FileStreamHarness:
    """Feed a file stream one input file at a time, so each file becomes one micro-batch."""

    def __init__(self, folder, schema=schemas.MESSAGES):
        self.checkpoint = folder / "checkpoint"
        self.output = folder / "output"
        self.feed = FileFeed(folder / "input", schema, files_per_batch=1)
        self.feed.location.create()
        self.files = []

    def add(self, rows):
        self.files.append(Path(self.feed.location.path, f"{len(self.files)}.parquet"))
        write_table(self.files[-1], self.feed.schema, list(rows))

    def crash(self):
        """Delete the latest checkpoint commit to simulate a crash after processing the last batch."""
        commits_dir = Path(self.checkpoint.path, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()

    def run(self, start_query, *batches):
        """Stream the batches, simulating a crash and restart after each one."""
        for batch in batches:
            self.add(batch)
            await_streams(start_query())
            self.crash()
        await_streams(start_query())


def split_alternating_rows(rows):
    return rows[::2], rows[1::2]


def test_producer_processes_each_response_exactly_once(spark, odd_dir, truth, folder):
    harness = FileStreamHarness(folder, schemas.API_RESPONSES)
    responses = truth.table("api_responses")
    topic = FolderTopic(harness.output)
    reject_sink = FolderSink(folder / "skipped")
    harness.run(
        lambda: start_producer(
            harness.feed, topic, reject_sink, harness.checkpoint, AVAILABLE_NOW_TRIGGER
        ),
        *split_alternating_rows(responses),
    )
    assert collect_sorted_tuples(
        reject_sink.read().drop("body")
    ) == collect_sorted_tuples(producer.api_reject_log(spark, odd_dir))
    bodies = {row["request_id"]: row["body"] for row in responses}
    assert all(
        bodies.pop(request_id) == body
        for request_id, body in collect_sorted_tuples(
            reject_sink.read(), "request_id", "body"
        )
    )
    assert collect_by_key(topic.as_produced(), "msg_offset").keys() == bodies.keys()
    assert len(collect_by_key(topic.read(), "msg_offset")) == len(bodies)


def test_producer_stops_at_time_limit(spark, folder):
    harness = FileStreamHarness(folder, schemas.API_RESPONSES)
    start_time = time.monotonic()
    run_producer(
        harness.feed,
        FolderTopic(harness.output),
        FolderSink(folder / "skipped"),
        harness.checkpoint,
        time_limit=1.5,
    )
    assert 1.5 <= time.monotonic() - start_time < 30 and not spark.streams.active


def test_deduplication_state_persists_across_restarts(spark, folder):
    harness = FileStreamHarness(folder)
    payload = {"id": uuid(1).upper()}
    original_conf = spark.conf.getAll
    output_topic = FolderTopic(harness.output)
    harness.run(
        lambda: start_deduplication(
            harness.feed,
            output_topic,
            harness.checkpoint,
            AVAILABLE_NOW_TRIGGER,
            state_partitions=2,
        ),
        [
            message(3, payload),
            message(1, payload),
            message(2, payload, minutes=1),
            message(4, None),
            message(5, b"{}"),
        ],
        [
            message(6, payload),
            message(0, payload),
            message(7, payload, minutes=-99_999),
            message(8, {"id": uuid(1)}),
        ],
    )
    assert collect_sorted_tuples(output_topic.read(), "msg_offset") == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]
    assert (harness.checkpoint / "state/0").names() == [
        "0",
        "1",
    ] and spark.conf.getAll == original_conf


def test_streaming_daily_agreement_matches_batch_result(
    spark, odd_dir, scorer, truth, folder
):
    harness = FileStreamHarness(folder)
    harness.run(
        lambda: monitors.start_daily_agreement(
            harness.feed,
            scorer,
            harness.output,
            harness.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        ),
        *split_alternating_rows(truth.table("profile_messages")),
    )
    expected = [
        pytest.approx(row)
        for row in collect_sorted_tuples(scoring.stream_daily_agreement(spark, odd_dir))
    ]
    assert (
        collect_sorted_tuples(
            monitors.read_metrics(harness.output, monitors.DAILY_AGREEMENT_SCHEMA)
        )
        == expected
    )


def test_late_message_merges_two_activity_bursts(folder):
    harness = FileStreamHarness(folder)

    def stream_and_collect_bursts(*minutes):
        batch = [message(minute, {"id": uuid(1)}, minute) for minute in minutes]
        harness.run(
            lambda: monitors.start_activity_log(
                harness.feed, harness.output, harness.checkpoint, AVAILABLE_NOW_TRIGGER
            ),
            batch,
        )
        return collect_sorted_tuples(monitors.read_bursts(harness.output).drop("id"))

    assert stream_and_collect_bursts(0, 29, 59, 61, 500) == [
        (at(0), at(29), 2),
        (at(59), at(61), 2),
    ]
    assert stream_and_collect_bursts(30) == [(at(0), at(61), 5)]


def test_replay_preserves_offset_order_regardless_of_partitioning(
    tables, truth, folder
):
    def collect_replay_batches(archive_df, work_dir):
        batch_offsets = []
        topic = replay_in_order(archive_df, work_dir / "topic", batches=5)

        def record_offsets(batch):
            batch_offsets.append(sorted(collect_by_key(batch.rows, "msg_offset")))

        await_streams(
            start_stream(
                topic.stream(),
                record_offsets,
                work_dir / "checkpoint",
                AVAILABLE_NOW_TRIGGER,
            )
        )
        return batch_offsets

    batches = collect_replay_batches(tables.read("profile_messages"), folder / "first")
    assert len(batches) == 5 and list(chain(*batches)) == [
        row["msg_offset"] for row in truth.messages
    ]
    assert (
        collect_replay_batches(
            tables.read("profile_messages").repartition(3), folder / "second"
        )
        == batches
    )


def test_replayed_batch_has_at_least_one_partition_per_core(spark, folder):
    archive_df = spark.range(60_000).selectExpr(
        "id AS msg_offset", "binary(sha2(string(id), 512)) AS msg_value"
    )
    (folder / "archive").write_table(archive_df)
    batch_stats = []
    topic = replay_in_order(
        (folder / "archive").read_table(), folder / "topic", batches=2
    )

    def record_stats(batch):
        partition_ids_df = batch.rows.selectExpr(
            "msg_offset", "spark_partition_id() AS task"
        )
        batch_stats.append(
            partition_ids_df.selectExpr(
                "count(DISTINCT task)", "min(msg_offset)", "count(*)"
            ).first()
        )

    await_streams(
        start_stream(
            topic.stream(), record_stats, folder / "checkpoint", AVAILABLE_NOW_TRIGGER
        )
    )
    partition_counts, start_offsets, row_counts = zip(*batch_stats)
    assert min(partition_counts) >= spark.sparkContext.defaultParallelism
    assert start_offsets == (0, row_counts[0]) and sum(row_counts) == 60_000


def test_online_learning_scores_then_trains_once_per_batch(scorer, truth, folder):
    def make_batch(first_offset, gender):
        return [
            message(first_offset + n, {"gender": gender, "picture": "rgb"})
            for n in range(2)
        ]

    harness = FileStreamHarness(folder)
    model_dir = folder / "models"
    sink = FolderSink(harness.output)
    harness.run(
        lambda: start_online_learning(
            harness.feed,
            scorer,
            model_dir,
            sink,
            harness.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        ),
        *(make_batch(0, "male"), make_batch(2, None), make_batch(4, "female")),
    )
    _, _, versions, probabilities = map(
        np.array, zip(*collect_sorted_tuples(sink.read()))
    )
    assert (
        versions.tolist() == [0, 0, 1, 1, 1, 1] and load_learner(model_dir).steps == 2
    )
    assert probabilities[0] == pytest.approx(truth.probabilities["rgb"], abs=2e-4)
    assert probabilities[0] < probabilities[2] == probabilities[5]


def test_data_loss_fails_ingest_while_scoring_continues(spark, scorer, folder):
    topic = FolderTopic(folder / "topic")
    table = ProfileTable(folder / "table")
    score_sink = FolderSink(folder / "scores")

    def run_with_deleted_segment(offsets, deleted_offset):
        for offset in offsets:
            topic.append(
                create_dataframe(
                    spark, schemas.MESSAGES, [message(offset, {"id": uuid(offset)})]
                ),
                str(offset),
            )
        shutil.rmtree((topic.location / segment_name(str(deleted_offset))).path)
        run_ingest_and_scoring(topic, table, scorer, score_sink, folder / "checkpoints")

    run_with_deleted_segment([1, 2], deleted_offset=1)
    run_with_deleted_segment([3], deleted_offset=2)
    with pytest.raises(DataLossError, match="segment=4"):
        run_with_deleted_segment([4, 5], deleted_offset=4)
    assert collect_sorted_tuples(score_sink.read(), "msg_offset") == [(2,), (3,), (5,)]
    assert collect_sorted_tuples(table.read(), "id") == [(uuid(2),), (uuid(3),)]


def test_deleting_processed_or_empty_files_is_not_data_loss(folder):
    harness = FileStreamHarness(folder / "a+b c%20")
    for rows in ([message(1, None)], [], [message(2, b"not valid")]):
        harness.add(rows)
    await_streams(
        monitors.start_activity_log(
            harness.feed, harness.output, harness.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    for path in harness.files:
        path.unlink()
    harness.add([message(3, None)])
    await_streams(
        monitors.start_activity_log(
            harness.feed, harness.output, harness.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )


def test_running_stream_fails_if_listed_files_are_deleted(folder):
    harness = FileStreamHarness(folder)
    for offset in range(2):
        harness.add([message(offset, b"{}")])

    def delete_input_files(_):
        for path in harness.files:
            path.unlink()

    with pytest.raises(StreamingQueryException, match="vanished"):
        await_streams(
            start_stream(
                harness.feed.stream(),
                delete_input_files,
                harness.checkpoint,
                AVAILABLE_NOW_TRIGGER,
                harness.feed,
            )
        )
