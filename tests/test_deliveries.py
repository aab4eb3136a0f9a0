"""Tests for the rows a profile table write syncs to the external store, and the I/O cost of the sync."""

import pytest

from profilemill.operators.changes import CHANGE_SCHEMA
from profilemill.schemas import EDITABLE_FIELDS, PROFILES
from profilemill.sources import profile_table
from profilemill.sources.outside_store import ExternalStore
from profilemill.sources.profile_table import ProfileTable
from tests.support.rows import (
    at,
    create_dataframe,
    collect_records,
    collect_sorted_tuples,
    uuid,
)
from tests.support.traffic import row_traffic


@pytest.fixture
def table(spark, folder):
    """Return a table of 2,000 synthetic profiles mirrored to an external store."""
    mirrored_table = ProfileTable(
        folder / "table",
        mirror=ExternalStore(spark, "parquet", {"path": f"{folder}/store"}),
    )
    mirrored_table.load(
        create_dataframe(
            spark,
            PROFILES,
            (
                {"id": uuid(n), "email": "old", "prediction": "typed"}
                for n in range(2000)
            ),
        )
    )
    return mirrored_table


def change(key, writer, minutes, deleted=False, **fields):
    ordering_fields = {
        "sequence": {"major": minutes, "minor": 0},
        "written_at": at(minutes),
    }
    return {
        "id": key,
        "writer": writer,
        "deleted": deleted,
        **ordering_fields,
        **fields,
    }


def write_and_collect_batch(table, *changes, label=None):
    """Write a batch and return the rows synced to the external store, keyed by id with null fields omitted."""
    spark = table.folder.spark
    path = table.mirror.options["path"]
    table.write(create_dataframe(spark, CHANGE_SCHEMA, changes), label)
    rows = collect_records(spark.read.parquet(path))
    latest_revision = max((row["revision"] for row in rows), default=None)
    rows = [row for row in rows if row["revision"] == latest_revision]
    assert len({row["id"] for row in rows}) == len(rows)
    columns = (*EDITABLE_FIELDS, "deleted")
    return {
        row["id"]: {name: row[name] for name in columns if row[name] is not None}
        for row in rows
    }


def broadcast_only_small_batches(table, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", table.folder.size() // 2)


def test_large_batch_sync_scans_log_once(spark, table, as_if_large):
    batch_df = create_dataframe(
        spark, CHANGE_SCHEMA, (change(uuid(n), "message", 1) for n in range(1500, 2500))
    )
    with row_traffic(spark) as stages:
        table.write(batch_df)
    assert [stage["read"] for stage in stages if stage["read"]] == [2000 + 1000]
    assert collect_sorted_tuples(table.mirror.read(), "id") == [
        (uuid(n),) for n in range(1500, 2500)
    ]


def test_small_batch_sync_shuffles_only_affected_rows(spark, table, set_conf):
    broadcast_only_small_batches(table, set_conf)
    with row_traffic(spark) as stages:
        table.write(
            create_dataframe(spark, CHANGE_SCHEMA, [change(uuid(1), "message", 1)])
        )
    assert max(stage["shuffled"] for stage in stages) == 2


@pytest.mark.parametrize("small", [False, True])
def test_syncs_final_state_of_every_profile_in_batch(
    table, as_if_large, set_conf, small
):
    if small:
        broadcast_only_small_batches(table, set_conf)
    assert write_and_collect_batch(table) == {}
    write_and_collect_batch(
        table,
        change(uuid(1), "message", 5, email="newer"),
        change(uuid(2), "edit", 5, deleted=True),
    )
    assert write_and_collect_batch(
        table,
        change(uuid(1), "message", 4, email="too late"),
        change(uuid(2), "score", 6, prediction="after its delete"),
        change(uuid(3), "edit", 1, deleted=True, email="left in the form"),
        change(uuid(4), "edit", 1, deleted=None),
        *[change(uuid(5), "message", 1, phone="twice")] * 2,
        change(uuid(6), "score", 1, prediction="guess"),
        change(uuid(9999), "score", 1, prediction="of nobody"),
        change(None, "message", 1, email="without an id"),
    ) == {
        uuid(1): {"email": "newer", "prediction": "typed", "deleted": False},
        uuid(5): {"phone": "twice", "prediction": "typed", "deleted": False},
        uuid(6): {"email": "old", "prediction": "guess", "deleted": False},
        **{
            key: {"deleted": True}
            for key in (uuid(2), uuid(3), uuid(4), uuid(9999), None)
        },
    }


def test_replayed_batch_is_synced_after_compaction(table, monkeypatch):
    monkeypatch.setattr(profile_table, "TIER_SEGMENTS", 2)
    upsert = change(uuid(1), "message", 1, email="sent")
    expected = {uuid(1): {"email": "sent", "prediction": "typed", "deleted": False}}
    assert write_and_collect_batch(table, upsert, label="first") == expected
    assert write_and_collect_batch(table, change(uuid(2), "edit", 1, deleted=True)) == {
        uuid(2): {"deleted": True}
    }
    assert write_and_collect_batch(table, upsert, label="first") == expected
