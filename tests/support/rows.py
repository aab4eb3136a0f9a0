"""Helpers for building and comparing rows. All people, addresses and IDs in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def uuid(number):
    return f"abcdef00-0000-4000-8000-{number:012x}"


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from dictionaries. Missing keys become nulls."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def message(offset, value, minutes=0):
    """Build a topic message row. Dictionaries are serialized as JSON; other values pass through unchanged."""
    encoded = json.dumps(value).encode() if isinstance(value, dict) else value
    return {"msg_offset": offset, "msg_value": encoded, "sent_at": at(minutes)}


def edit(request_id, op, target_id=None, minutes=0, **form):
    request = {
        "request_id": request_id,
        "op": op,
        "target_id": target_id,
        "received_at": at(minutes),
    }
    return request | {"form": form or None}


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    """Collect rows as dictionaries indexed by the key columns, asserting that the key is unique."""
    records = collect_records(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in records
    }
    assert len(by_key) == len(records)
    return by_key


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted by value for a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def sort_rows(rows):
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Floats use a relative tolerance of 1e-12."""
    tz_naive_fields = [
        pa.field(f.name, pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in actual.schema
    ]
    actual = actual.cast(pa.schema(tz_naive_fields))
    assert actual.column_names == expected.column_names
    assert [_normalize_arrow_type(field.type) for field in actual.schema] == [
        _normalize_arrow_type(f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected) > 0
    sorted_tables = [
        sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )


def _normalize_arrow_type(arrow_type):
    return [arrow_type.value_type] if pa.types.is_list(arrow_type) else arrow_type
