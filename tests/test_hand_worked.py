"""Tests that compare reports on a small dataset with manually computed results."""

import pytest

from profilemill.plans import editor
from profilemill.sources.tables import TABLE_SCHEMAS
from tests.support.odd_tables import document, page, write_table
from tests.support.rows import at, edit, message, collect_sorted_tuples, uuid

A, B, C, D = map(uuid, range(1, 5))
ONES, TWOS = " 1" * 25, " 2" * 25


def call(request_id, run_id, elapsed_ms, body):
    request = {
        "request_id": request_id,
        "run_id": run_id,
        "requested_at": at(request_id),
    }
    return request | {"elapsed_ms": elapsed_ms, "body": body}


INPUT_TABLES = {
    "api_responses": [
        call(1, 7, 100, page(document(1), document(3))),
        call(2, 7, 300, "<html>"),
        call(3, 7, None, page(document(1))),
        call(4, 8, 50, page(document(4))),
    ],
    "profile_messages": [
        message(1, {"id": A, "email": "first"}, minutes=10),
        message(2, {"id": A, "email": "first"}, minutes=20),
        message(5, {"id": A, "email": "late"}, minutes=5),
        message(6, {"id": C, "phone": 5}, minutes=70),
        message(8, {"id": "x"}, minutes=80),
    ],
    "stored_profiles": [
        {
            "id": A,
            "firstname": "Ada",
            "gender": "MALE",
            "address": "1 Elm, Avon, Freeland",
            "email": "same",
        }
        | {
            "registrationdate": "2020-02-29T10:00:00Z",
            "picture": "known",
            "prediction": "typed",
        },
        {
            "id": B,
            "gender": " ",
            "address": "2 Oak, Freeland",
            "email": "SAME",
            "registrationdate": "2020-02-01",
        },
    ],
    "edit_requests": [
        edit(1, "update", A, minutes=15, email="edited"),
        edit(2, "delete", B, minutes=30),
    ],
    "lookup_requests": [
        {"request_id": n, "target_id": key, "received_at": at(minutes)}
        for n, (key, minutes) in enumerate(
            [(A, 0), (A, 7), (A, 15), (A, 20), (B, 30), (C, 0)]
        )
    ],
    "picture_files": [{"url": "known", "http_status": 200, "payload": b"abc"}],
    "vector_lines": [
        {"line_no": n, "line_text": text}
        for n, text in enumerate(["ada" + ONES, "bo 1", "ada" + TWOS])
    ],
    "word_queries": [{"query_id": 0, "word": "ada"}, {"query_id": 1, "word": "Ada"}],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, rows in INPUT_TABLES.items():
        write_table(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


def test_profile_completeness_matches_expected_metrics(spark, tiny_dir):
    report = {
        name: tuple(metrics)
        for name, *metrics in collect_sorted_tuples(
            editor.profile_completeness(spark, tiny_dir)
        )
    }
    assert report["gender"] == (0, 1, 1, 1, 4)
    assert report["email"] == (0, 0, 2, 2, 4)
    assert report["phone"] == (2, 0, 0, 0, None)
