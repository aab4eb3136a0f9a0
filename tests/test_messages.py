"""Tests for flattening API responses and for serializing and parsing messages."""

import json
from itertools import product

import numpy as np
import pytest

from profilemill.operators.messages import parse_messages
from profilemill.operators.responses import validate_responses, prepare_publishing
from profilemill.plans import producer
from profilemill.schemas import API_RESPONSES, MESSAGE_FIELDS, MESSAGES
from tests.support.odd_tables import document, page, responses
from tests.support.rows import (
    create_dataframe,
    collect_by_key,
    message,
    collect_sorted_tuples,
    uuid,
)


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def append_malformed_suffixes(text, injected_json):
    """Return variants of the text with up to four fragments appended that could escape an enclosing JSON wrapper."""
    fragments = ["", " ", ",", "]", "}", "[", ',"x":', ',"value":', "1", injected_json]
    return sorted({text + "".join(suffix) for suffix in product(fragments, repeat=4)})


def collect_inspected_messages(spark, bodies, **options):
    rows = collect_by_key(
        validate_responses(
            create_dataframe(spark, API_RESPONSES, responses(bodies)), **options
        ),
        "request_id",
    )
    return [rows[request_id] for request_id in range(len(bodies))]


def test_message_has_exactly_the_expected_fields(spark):
    (row,) = prepare_publishing(
        create_dataframe(
            spark, API_RESPONSES, responses([page(document(1, phone=None))])
        )
    ).collect()
    assert row.msg_key.decode() == uuid(1)
    assert list(json.loads(row.msg_value).items()) == [
        ("id", uuid(1)),
        ("firstname", "Ada"),
        ("lastname", "Example"),
        ("gender", "female"),
        ("address", "12 Elm RoadAvon, North, Freeland"),
        ("postcode", 4711),
        ("email", "ada@example.com"),
        ("username", "ada"),
        ("dob", "1990-01-01"),
        ("registrationdate", "2020-01-01"),
        ("phone", None),
        ("picture", "rgb"),
    ]


def test_postcode_json_type_is_preserved(spark):
    postcodes = [
        4711,
        "4711",
        4711.0,
        "",
        None,
        False,
        "{}",
        {"b": '"', "a": [1]},
        10**30,
    ]
    bodies = [
        page(document(location__postcode=code, name__last=f'"postcode":"{code}"'))
        for code in postcodes
    ]
    published_df = prepare_publishing(
        create_dataframe(spark, API_RESPONSES, responses(bodies))
    )
    values = [
        json.loads(value)
        for _, value in collect_sorted_tuples(published_df, "msg_offset", "msg_value")
    ]
    assert [repr(value["postcode"]) for value in values] == list(map(repr, postcodes))
    assert [value["lastname"] for value in values] == [
        f'"postcode":"{code}"' for code in postcodes
    ]


def test_address_with_null_component_and_custom_city_separator(spark):
    (row,) = collect_inspected_messages(
        spark, [page(document(location__state=None))], before_city=", "
    )
    assert (row["reason"], row["address"]) == (
        None,
        "12 Elm Road, Avon, None, Freeland",
    )


def test_duplicate_json_key_in_response_uses_last_value(spark):
    body = page(document(email=None)).replace('"phone"', '"phone": "first", "phone"')
    assert [
        (row["reason"], row["phone"])
        for row in collect_inspected_messages(spark, [body])
    ] == [(None, "555-0100")]


def test_response_truncated_at_any_position_is_bad_json(spark):
    body = page(document(phone=None, email=True, name__last='é"\\', dob=3.5e10))
    assert {
        row["reason"]
        for row in collect_inspected_messages(
            spark, [body[:end] for end in range(len(body))]
        )
    } == {"bad_json"}


def test_corrupted_response_validation_matches_strict_json_parser(spark):
    # Deliberately corrupt the body by deleting or replacing one character at each position.
    body = page(document(phone=None, email=[True, 1.5], name__last='é"\\'))
    corrupted_bodies = [
        body[:i] + char + body[i + 1 :]
        for i in range(len(body))
        for char in ["", *'"{}],:\\x\n']
    ]
    assert [
        row["reason"] != "bad_json"
        for row in collect_inspected_messages(spark, corrupted_bodies)
    ] == list(map(is_json, corrupted_bodies))


def test_truncated_or_malformed_message_parses_to_nulls(spark):
    # Build deliberately corrupted variants of a valid message.
    value = json.dumps(
        {"id": uuid(1), "phone": [None, {"a": 1.5}], "email": 'é"\\', "extra": True}
    ).encode()
    malformed_values = [
        value + b" x",
        value + b"}",
        value.replace(b"true", b"tru"),
        value.replace(b'"', b"'"),
    ]
    values = [value[:end] for end in range(len(value))] + malformed_values
    parsed_df = parse_messages(
        create_dataframe(
            spark, MESSAGES, [message(n, value) for n, value in enumerate(values)]
        )
    )
    assert set(collect_sorted_tuples(parsed_df, "is_object", "id", "phone")) == {
        (False, None, None)
    }


@pytest.mark.parametrize(
    "start", [page(document()), '{"results":[]}'], ids=["page", "no results"]
)
def test_response_with_malformed_suffix_is_bad_json(spark, start):
    bodies = append_malformed_suffixes(start, page(document(2)))
    assert [
        row["reason"] != "bad_json" for row in collect_inspected_messages(spark, bodies)
    ] == list(map(is_json, bodies))


def test_suffix_cannot_inject_second_object_into_message(spark):
    values = append_malformed_suffixes('{"id":"A"}', '{"id":"B"}')
    parsed_df = parse_messages(
        create_dataframe(
            spark,
            MESSAGES,
            [message(n, value.encode()) for n, value in enumerate(values)],
        )
    )
    assert collect_sorted_tuples(parsed_df, "msg_offset", "id") == [
        (n, "A" if is_json(v) else None) for n, v in enumerate(values)
    ]


def test_postcode_type_ignores_postcodes_outside_location(spark):
    bodies = [
        page(document(location__postcode=nested, postcode=top_level))
        for nested, top_level in ((1, "2"), ("1", 2))
    ]
    published_rows = collect_sorted_tuples(
        prepare_publishing(create_dataframe(spark, API_RESPONSES, responses(bodies))),
        "msg_offset",
        "msg_value",
    )
    assert [json.loads(value)["postcode"] for _, value in published_rows] == [1, "1"]


def test_republished_messages_round_trip_stored_values(spark, odd_dir, truth):
    messages = dict(
        collect_sorted_tuples(producer.republish_stored_profiles(spark, odd_dir))
    )
    assert {key: list(json.loads(text).items()) for key, text in messages.items()} == {
        key: [(name, row.get(name)) for name in MESSAGE_FIELDS]
        for key, row in truth.profiles.items()
    }


def test_latency_quantiles(spark, odd_dir, truth):
    api_calls = truth.table("api_responses")
    expected = []
    for day in sorted({row["requested_at"].date() for row in api_calls}):
        latencies = [
            row["elapsed_ms"] for row in api_calls if row["requested_at"].date() == day
        ]
        non_null_latencies = [latency for latency in latencies if latency is not None]
        expected.append(
            (
                day,
                len(latencies),
                len(non_null_latencies),
                *np.quantile(
                    non_null_latencies, [0.5, 0.95, 0.99], method="inverted_cdf"
                ),
            )
        )
    assert (
        collect_sorted_tuples(producer.approx_api_latency(spark, odd_dir)) == expected
    )
