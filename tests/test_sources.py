"""Tests for file, HTTP and Kafka sources and sinks. No test opens a network connection."""

import dataclasses
import shutil
import time
from pathlib import Path
from socket import gaierror
from urllib.error import URLError

import pytest

from profilemill import runtime
from profilemill.jobs.polling import PollingRun, poll
from profilemill.operators.pictures import MAX_PIXELS_SETTING
from profilemill.operators.scoring import Scorer
from profilemill.schemas import MESSAGES
from profilemill.sources.http import HttpClient, download
from profilemill.sources.locations import VersionedOutput
from profilemill.sources.picture_hosts import LivePictureHost
from profilemill.sources.sinks import FolderSink
from profilemill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.support.odd_tables import document, page
from tests.support.rows import (
    at,
    create_dataframe,
    collect_by_key,
    message,
    collect_sorted_tuples,
)

LOCAL_FILE_CLIENT = HttpClient(schemes=("file",), backoff_seconds=0)


def make_stub_client(*outcomes):
    """Return a client stubbed to return or raise each outcome in order, and the list of unconsumed outcomes."""
    remaining = list(outcomes)

    def send(url, timeout, max_bytes):
        if isinstance(outcome := remaining.pop(0), Exception):
            raise outcome
        return outcome

    return HttpClient(retries=2, backoff_seconds=0, send=send), remaining


@pytest.mark.parametrize(
    ("outcomes", "answer"),
    [
        ([TimeoutError(), (503, b"busy"), (200, b"fine")], (200, b"fine")),
        ([(404, b"gone")], (404, b"gone")),
        ([(503, b"busy"), ConnectionError(), TimeoutError()], (503, b"busy")),
        ([TimeoutError()] * 3, (None, None)),
        ([ValueError("not a URL")], (None, None)),
    ],
)
def test_retries_only_transient_errors(outcomes, answer):
    client, remaining = make_stub_client(*outcomes)
    response = client.get("https://example.com/picture")
    assert (response.http_status, response.payload) == answer and not remaining


def test_file_urls_are_blocked_by_default():
    assert HttpClient().get(Path(__file__).as_uri()).payload is None
    assert LOCAL_FILE_CLIENT.get(Path(__file__).as_uri()).payload


def test_live_pictures_match_stored_scores_and_are_downloaded_once(
    spark, scorer, truth, tmp_path
):
    for name in ("rgb", "html"):
        (tmp_path / name).write_bytes(truth.files[name]["payload"])
    urls = [(tmp_path / name).as_uri() for name in ("rgb", "rgb", "html", "absent")] + [
        "nonsense",
        None,
    ]
    pictures_df = create_dataframe(
        spark,
        "n int, picture string",
        [{"n": n, "picture": url} for n, url in enumerate(urls)],
    )
    scored_df = Scorer(scorer.model, LivePictureHost(LOCAL_FILE_CLIENT)).score(
        pictures_df, "n"
    )
    (tmp_path / "rgb").unlink()

    _, probabilities, errors = zip(
        *collect_sorted_tuples(scored_df, "n", "probability", "error")
    )
    assert probabilities[:2] == pytest.approx(
        [truth.probabilities["rgb"]] * 2, abs=2e-4
    )
    assert errors == (None, None, "unreadable", "no_content", "no_content", "no_url")


def test_download_respects_schedule_and_deadline(spark):
    now = time.time()
    rows = [{"url": f"data:,{delay}", "due": now + delay} for delay in (0, 2, 1000)]
    client = dataclasses.replace(LOCAL_FILE_CLIENT, schemes=("data",))
    responses = collect_by_key(
        download(
            create_dataframe(spark, "url string, due double", rows),
            client,
            deadline=now + 999,
        ),
        "payload",
    )
    assert (
        responses.keys() == {b"0", b"2"}
        and responses[b"2"]["requested_at"].timestamp() >= now + 1.99
    )


def test_polling_publishes_incrementally_and_stores_every_response(folder, tmp_path):
    (tmp_path / "service").write_text(page(document()))
    topic = FolderTopic(folder / "topic")
    run = PollingRun((tmp_path / "service").as_uri(), 20, 2, flush_seconds=2)
    poll(run, topic, folder / "run", LOCAL_FILE_CLIENT)
    responses = collect_by_key((folder / "run/responses").read_table(), "request_id")
    assert (
        0 < len(responses) <= 40
        and collect_by_key(topic.as_produced(), "msg_offset").keys() == responses.keys()
    )
    request_times = [
        response["requested_at"].timestamp() for response in responses.values()
    ]
    assert (
        min(path.stat().st_mtime for path in tmp_path.glob("topic/segment=*"))
        < max(request_times)
        <= min(request_times) + 20
    )


@pytest.mark.parametrize("pages", [7, 100_000, 6_000_001])
def test_paginated_polling_schedules_all_pages_within_one_minute(spark, pages):
    run = PollingRun.over_pages("https://example.com/{call}", pages)
    assert sum(map(len, run.stretches())) == pages and len(run.stretches()) <= 12
    assert (
        run.schedule(spark, run.stretches()[-1], start=0).agg({"due": "max"}).first()[0]
        < 60
    )


def test_paginated_polling_fetches_all_pages_when_behind_schedule(folder, tmp_path):
    (tmp_path / "service").write_text(page(document()))
    topic = FolderTopic(folder / "topic")
    run = PollingRun.over_pages((tmp_path / "service").as_uri(), 30, 0.001)
    poll(run, topic, folder / "run", LOCAL_FILE_CLIENT)
    assert topic.read().count() == 30


@pytest.mark.parametrize(
    ("error", "failure"),
    [
        (URLError(TimeoutError("timed out")), "timeout"),
        (URLError(gaierror(-2, "Name or service not known")), "unknown_host"),
        (ConnectionRefusedError(), "refused"),
        (ConnectionResetError(), "connection"),
        (ValueError("no host"), "bad_url"),
    ],
)
def test_failed_download_reports_cause(error, failure):
    response = make_stub_client(*[error] * 3)[0].get("https://example.com/picture")
    assert (response.failure, response.failure_text) == (
        failure,
        repr(getattr(error, "reason", error)),
    )
    assert HttpClient().get("ftp://example.com/picture").failure == "bad_scheme"


def test_response_size_is_unlimited_by_default(tmp_path):
    (tmp_path / "large").write_bytes(bytes(65 << 20))
    assert len(LOCAL_FILE_CLIENT.get((tmp_path / "large").as_uri()).payload) == 65 << 20


def test_exceeding_byte_or_pixel_limit_reports_too_large(
    spark, scorer, truth, tmp_path
):
    (tmp_path / "rgb").write_bytes(truth.files["rgb"]["payload"])
    session = spark.newSession()
    picture_rows = [{"picture": (tmp_path / "rgb").as_uri()}]

    def get_scoring_error(client):
        pictures_df = create_dataframe(session, "picture string", picture_rows)
        return (
            Scorer(scorer.model, LivePictureHost(client))
            .score(pictures_df, "picture")
            .first()
            .error
        )

    assert (
        get_scoring_error(LOCAL_FILE_CLIENT),
        get_scoring_error(dataclasses.replace(LOCAL_FILE_CLIENT, max_bytes=50)),
    ) == (None, "too_large")
    session.conf.set(MAX_PIXELS_SETTING, 4)
    assert get_scoring_error(LOCAL_FILE_CLIENT) == "too_large"


def test_topic_append_never_reuses_offsets(spark, folder):
    topic = FolderTopic(folder / "topic")
    messages_df = create_dataframe(
        spark, MESSAGES, [message(0, None), message(1, None)]
    )
    topic.location.write_table(messages_df)
    for label in "abbcdef":
        topic.append(messages_df.limit(0) if label == "d" else messages_df, label)
    shutil.rmtree((topic.location / "segment=f").path)
    topic.append(messages_df)
    assert [
        offset for (offset,) in collect_sorted_tuples(topic.read(), "msg_offset")
    ] == [*range(10), 12, 13]


def test_kafka_options_and_record_conversion(spark):
    topic = KafkaTopic(
        spark, "broker.example.com:9092", "profiles", {"maxOffsetsPerTrigger": "10"}
    )
    strict_options = topic.reader_options()
    lenient_options = topic.reader_options(skip_lost=True)
    assert (
        strict_options["startingOffsets"],
        strict_options["maxOffsetsPerTrigger"],
    ) == ("earliest", "10")
    assert (strict_options["failOnDataLoss"], lenient_options["failOnDataLoss"]) == (
        "true",
        "false",
    )
    default_topic = KafkaTopic(spark, "broker.example.com:9092", "profiles")
    assert int(default_topic.reader_options()["maxOffsetsPerTrigger"]) > 0
    assert default_topic.writer_options()["kafka.max.block.ms"] == "5000"

    record = {"key": b"k", "value": b"v", "offset": 7, "timestamp": at(0)}
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(create_dataframe(spark, schema, [record]))
    assert collect_sorted_tuples(messages_df) == [(7, b"k", b"v", at(0))]
    assert collect_sorted_tuples(to_kafka_records(messages_df), "key", "value") == [
        (b"k", b"v")
    ]


def test_sink_append_is_atomic_and_idempotent_per_label(spark, folder):
    sink = FolderSink(folder, "id bigint")
    with pytest.raises(Exception, match="made to fail"):
        sink.append(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('made to fail'), id) AS id"
            ),
            "batch",
        )
    assert sink.read().isEmpty()
    for _ in range(2):
        sink.append(spark.range(3), "batch")
    assert sink.read().count() == spark.read.parquet(folder.path).count() == 3


def test_interrupted_publish_keeps_previous_version(folder):
    def write_then_fail(version):
        (version / "value").write_json("half")
        raise InterruptedError

    versions = VersionedOutput(folder)
    versions.publish(lambda version: (version / "value").write_json("whole"), "first")
    with pytest.raises(InterruptedError):
        versions.publish(write_then_fail)
    assert ((versions.latest() / "value").read_json(), versions.latest_label()) == (
        "whole",
        "first",
    )


def test_only_owned_temporary_folders_can_be_discarded(folder):
    with pytest.raises(FileExistsError):
        folder.create(temporary=True)
    with pytest.raises(PermissionError):
        folder.discard()


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with runtime.short_lived_tables():
        files = [
            Path(name.removeprefix("file:"))
            for name in runtime.materialize(spark.range(3)).inputFiles()
        ]
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert files and all(
            path.exists() and path.is_relative_to(checkpoint_dir.removeprefix("file:"))
            for path in files
        )
    assert not any(path.exists() for path in files)
