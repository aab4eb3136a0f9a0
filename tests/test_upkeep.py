"""Tests for repairs, erasure, audits, failure logs, drift and external stores against a row-by-row Python reference.

The malformed messages and truncated responses here are synthetic test data.
"""

import json
import re
from collections import Counter

import numpy as np
import pytest

from profilemill import schemas
from profilemill.jobs.erasure import erase_deleted
from profilemill.operators.edits import with_row_refs
from profilemill.operators.history import edit_audit
from profilemill.operators.links import find_download_failures
from profilemill.plans import ingest, pictures, producer, scoring
from profilemill.schemas import EDITABLE_FIELDS, INGEST_FIELDS
from profilemill.sources.feeds import FileFeed
from profilemill.sources.http import HttpClient
from profilemill.sources.locations import VersionedOutput
from profilemill.sources.outside_store import ExternalStore
from profilemill.sources.picture_hosts import LivePictureHost
from profilemill.sources.sinks import FolderSink
from profilemill.streaming.consumers import keep_store_current
from tests.support.odd_tables import document, page, responses
from tests.support.rows import (
    at,
    edit,
    create_dataframe,
    sort_rows,
    collect_by_key,
    message,
    collect_sorted_tuples,
    uuid,
)
from tests.support.truth import GroundTruth, by_time, is_uuid, parse_value, replay


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def known(request):
    return GroundTruth(request.getfixturevalue(request.param))


def get_chronological_writes(truth):
    requests = {row["request_id"]: row for row in truth.table("edit_requests")}.values()
    updates_and_deletes = [
        row
        for row in requests
        if row["op"] in ("update", "delete") and is_uuid(row["target_id"])
    ]
    edits = [row | {"id": row["target_id"].lower()} for row in updates_and_deletes]
    edits += [
        row | {"id": f"new:{row['request_id']}"}
        for row in requests
        if row["op"] == "insert"
    ]
    return sorted(truth.valid_messages + edits, key=by_time)


def test_repairs_replace_dead_letters_at_original_offsets(spark, known):
    repairs = sorted(known.table("message_repairs"), key=lambda row: row["repair_id"])
    new_values = {row["msg_offset"]: row["new_value"] for row in repairs}
    expected = {}
    for row in known.messages:
        needs_repair = not is_uuid(row["id"])
        fields = parse_value(new_values.get(row["msg_offset"])) if needs_repair else row
        if is_uuid(fields["id"]):
            key, *values = (fields[name] for name in INGEST_FIELDS)
            expected[key.lower()] = (*values, row["msg_offset"], needs_repair)
    assert any(row[-1] for row in expected.values())
    assert collect_sorted_tuples(
        ingest.replay_dead_letters(spark, known.data_dir)
    ) == sort_rows((k, *v) for k, v in expected.items())


def test_external_store_sync_reports_changes(spark, known):
    before = replay(known.profiles.values(), [])
    after = replay(known.profiles.values(), get_chronological_writes(known))
    expected = {key: ("deleted", *[None] * 11) for key in before}
    for key, row in after.items():
        change_type = (
            "created"
            if key not in before
            else "unchanged" if row == before[key] else "changed"
        )
        expected[key] = (change_type, *(row[name] for name in EDITABLE_FIELDS))
    assert {
        row[0]: row[2:]
        for row in collect_sorted_tuples(
            ingest.sync_external_store(spark, known.data_dir)
        )
    } == expected


def test_external_store_matches_batch_result_after_restart_with_late_writes(
    spark, odd_dir, tables, truth, folder
):
    (folder / "store").write_table(tables.read("stored_profiles"))
    store = ExternalStore(spark, "parquet", {"path": f"{folder}/store"})
    feeds = {
        name: FileFeed(folder / name, tables.feed(name).schema)
        for name in ("profile_messages", "edit_requests")
    }
    for batch_index in range(2):
        for name, feed in feeds.items():
            FolderSink(feed.location).append(
                create_dataframe(spark, feed.schema, truth.table(name)[batch_index::2])
            )
        keep_store_current(store, *feeds.values(), folder / "state")
    stored_df = with_row_refs(store.read(), tables.read("edit_requests"))
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        ingest.merge_messages_and_edits(spark, odd_dir)
    )


def test_audit_log_matches_replay_of_all_writes(spark, known):
    profiles = replay(known.profiles.values(), [])
    expected = []
    for write in get_chronological_writes(known):
        key = write["id"]
        old_row = profiles.pop(key, {})
        profiles |= replay([old_row | {"id": key}] if old_row else [], [write])
        for name in EDITABLE_FIELDS if "op" in write else ():
            if (values := (old_row.get(name), profiles.get(key, {}).get(name)))[
                0
            ] != values[1]:
                target_id = None if write["op"] == "insert" else key
                expected.append(
                    (
                        write["request_id"],
                        name,
                        write["op"],
                        target_id,
                        bool(old_row),
                        *values,
                    )
                )
    assert collect_sorted_tuples(
        ingest.edit_audit_log(spark, known.data_dir)
    ) == sort_rows(expected)


def test_writes_with_same_timestamp_are_audited_sequentially(spark):
    requests = [
        edit(3, "update", uuid(1), email="third"),
        edit(2, "delete", uuid(1)),
        edit(1, "update", uuid(1)),
    ]
    messages_df = create_dataframe(
        spark,
        schemas.MESSAGES,
        [message(n, {"id": uuid(1), "email": f"sent {n}"}) for n in (9, 8)],
    )
    audit_df = edit_audit(
        create_dataframe(spark, schemas.PROFILES, []),
        messages_df,
        create_dataframe(spark, schemas.EDIT_REQUESTS, requests * 2),
    )
    assert collect_sorted_tuples(
        audit_df.filter("column_name = 'email'"),
        "request_id",
        "existed",
        "old_value",
        "new_value",
    ) == [
        (1, True, "sent 9", ""),
        (2, True, "", None),
        (3, False, None, "third"),
    ]


def test_erasure_receipts(spark, known):
    def extract_profile_ids(body):
        try:
            results = json.loads(body)["results"]
        except (ValueError, TypeError, KeyError):
            return set()
        logins = (
            [result.get("login") for result in results if isinstance(result, dict)]
            if isinstance(results, list)
            else []
        )
        return {
            str(login.get("uuid")).lower()
            for login in logins
            if isinstance(login, dict)
        }

    writes = get_chronological_writes(known)
    write_counts = Counter((write["id"], write.get("op")) for write in writes)
    response_counts = Counter(
        key
        for row in known.table("api_responses")
        for key in extract_profile_ids(row["body"])
    )
    assert collect_sorted_tuples(
        ingest.erase_deleted_profiles(spark, known.data_dir)
    ) == sort_rows(
        (
            key,
            last_write["request_id"],
            last_write["received_at"],
            write_counts[key, None],
            write_counts[key, "update"],
            response_counts[key],
        )
        for key, last_write in {write["id"]: write for write in writes}.items()
        if last_write.get("op") == "delete"
    )


def test_erasure_removes_all_records_of_deleted_profile_only(spark, folder):
    erased_id, retained_id = uuid(1), uuid(2)
    messages = [
        message(1, {"id": erased_id.upper()}, 5),
        message(2, {"id": retained_id}, 6),
        message(3, f'{{"id":"{erased_id}"'.encode()),
    ]
    edits = [
        edit(1, "update", erased_id),
        edit(1, "update", erased_id),
        edit(2, "delete", erased_id, 5),
        edit(3, "delete", retained_id, 5),
    ]
    multi_profile_page = page(document(2), {"login": {"uuid": erased_id}}, document(1))
    bodies = [multi_profile_page, page(document(2)), page(document(1))[:-1], None]
    archives = {
        "profile_messages": create_dataframe(
            spark, schemas.MESSAGES, messages
        ).selectExpr("*", "'extra' AS msg_topic"),
        "edit_requests": create_dataframe(spark, schemas.EDIT_REQUESTS, edits),
        "api_responses": create_dataframe(
            spark, schemas.API_RESPONSES, responses(bodies)
        ),
    }
    assert collect_sorted_tuples(erase_deleted(*archives.values(), folder)) == [
        (erased_id, 2, at(5), 1, 2, 1)
    ]
    for (name, archive_df), removed_count in zip(archives.items(), (1, 2, 1)):
        assert (
            collect_sorted_tuples(
                (VersionedOutput(folder).latest() / f"{name}.parquet").read_table()
            )
            == collect_sorted_tuples(archive_df)[removed_count:]
        )


def test_download_failure_log_classifies_causes(spark, known):
    def classify_failure(status, body):
        causes = {
            "no_answer": body is None,
            "http_error": (status or 0) >= 400,
            "empty": not body,
        }
        return next(
            (cause for cause, applies in causes.items() if applies), "bad_content"
        )

    rejects_by_id = collect_by_key(
        producer.api_reject_log(spark, known.data_dir), "request_id"
    )
    rejected_responses = [
        row
        for row in known.table("api_responses")
        if row["request_id"] in rejects_by_id
    ]
    expected = [
        (
            "profile",
            r["request_id"],
            None,
            r["http_status"],
            classify_failure(r["http_status"], r["body"]),
        )
        for r in rejected_responses
    ]
    for row in known.messages:
        if known.error(url := row["picture"]) not in (None, "no_url"):
            file = known.files.get(url)
            missing_file_cause = (
                "unreachable" if re.match("(?ai)https?://", url) else "bad_scheme"
            )
            outcome = (
                (
                    file["http_status"],
                    classify_failure(file["http_status"], file["payload"]),
                )
                if file
                else (None, missing_file_cause)
            )
            expected.append(("picture", row["msg_offset"], url, *outcome))
    assert collect_sorted_tuples(
        pictures.download_failure_log(spark, known.data_dir)
    ) == sort_rows(expected)


def test_live_host_failures_include_error_text(spark):
    def send(url, timeout, max_bytes):
        if "slow" in url:
            raise TimeoutError("timed out")
        return 404, b"not here"

    urls = ["https://slow.example.com/", "https://example.com/", "ftp://example.com/"]
    messages_df = create_dataframe(
        spark,
        schemas.MESSAGES,
        [message(n, {"picture": url}) for n, url in enumerate(urls)],
    )
    host = LivePictureHost(HttpClient(retries=0, send=send))
    failures_df = find_download_failures(
        create_dataframe(spark, schemas.API_RESPONSES, []), messages_df, host
    )
    actual = collect_sorted_tuples(
        failures_df, "ref", "cause", "failure", "failure_text"
    )
    assert actual[:2] == [
        (0, "unreachable", "timeout", "TimeoutError('timed out')"),
        (1, "http_error", None, None),
    ]
    assert actual[2][:3] == (2, "bad_scheme", "bad_scheme")


def test_feature_drift(spark, odd_dir, truth):
    train_features = np.array(
        [
            truth.features[row["picture"]]
            for row in truth.examples
            if row["split"] == "train"
        ]
    )
    features_by_day = {}
    for row in truth.messages:
        if row["picture"] in truth.features:
            features_by_day.setdefault(row["sent_at"].date(), []).append(
                truth.features[row["picture"]]
            )
    rows = collect_sorted_tuples(scoring.picture_feature_drift(spark, odd_dir))
    expected_counts = [
        (day, channel, len(features_by_day[day]), len(train_features))
        for day in sorted(features_by_day)
        for channel in range(64)
    ]
    assert [row[:4] for row in rows] == expected_counts
    for day, channel, _, _, *stats, shift in rows:
        live = np.array(features_by_day[day])[:, channel]
        baseline = train_features[:, channel]
        assert stats == pytest.approx(
            [live.mean(), live.std(), baseline.mean(), baseline.std()], abs=0.001
        )
        assert shift == (
            pytest.approx((stats[0] - stats[2]) / stats[3]) if stats[3] else None
        )
