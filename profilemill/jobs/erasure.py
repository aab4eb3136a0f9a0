"""Propagate deletes from the edit log to the archives that still contain the deleted profiles' personal data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.operators.edits import accepted_edits
from profilemill.operators.messages import valid_messages
from profilemill.operators.responses import with_profile_ids
from profilemill.operators.skew import lookup_join
from profilemill.runtime import materialize
from profilemill.sources.locations import Location, VersionedOutput


class IncompleteErasure(RuntimeError):
    """Raised when a purged copy still references a deleted profile or is missing unrelated rows."""


class _Archive(NamedTuple):
    """An archive to purge. `mentions` returns `key, id` per profile reference. Rows sharing a key are duplicates."""

    name: str
    counted_as: str
    key: str
    mentions: Callable[[DataFrame], DataFrame]


def _message_profile_refs(messages: DataFrame) -> DataFrame:
    return valid_messages(messages, ("id",)).select("msg_offset", "id")


def _update_profile_refs(requests: DataFrame) -> DataFrame:
    return accepted_edits(requests.filter("op = 'update'")).select("request_id", "id")


def _response_profile_refs(responses: DataFrame) -> DataFrame:
    return with_profile_ids(responses, "ids").select(
        "request_id", F.explode("ids").alias("id")
    )


_ARCHIVES = (
    _Archive("profile_messages", "messages", "msg_offset", _message_profile_refs),
    _Archive("edit_requests", "updates", "request_id", _update_profile_refs),
    _Archive("api_responses", "responses", "request_id", _response_profile_refs),
)


def find_deleted_profiles(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return `id, request_id, deleted_at` for profiles whose latest write is a delete. Edits win timestamp ties."""
    edits = accepted_edits(requests).selectExpr(
        "id", "received_at AS at", "request_id", "op"
    )
    message_writes = valid_messages(messages, ("id",)).selectExpr("id", "sent_at AS at")
    writes = edits.unionByName(message_writes, allowMissingColumns=True)
    latest_writes = writes.groupBy("id").agg(
        F.max(F.struct("at", "request_id", "op")).alias("last")
    )
    return latest_writes.filter("last.op = 'delete'").selectExpr(
        "id", "last.request_id", "last.at AS deleted_at"
    )


def erase_deleted(
    messages: DataFrame, requests: DataFrame, responses: DataFrame, output: Location
) -> DataFrame:
    """Write copies of the three archives with deleted profiles purged, and return an erasure receipt per profile.

    An entire response is dropped if any of its results is a deleted profile. Delete requests and unparseable
    records are retained. The copies are read back and verified before publishing. The inputs are not modified.
    """
    deleted = materialize(find_deleted_profiles(messages, requests))

    def write_version(version: Location) -> None:
        receipts = deleted
        for archive, df in zip(_ARCHIVES, (messages, requests, responses)):
            removed = _write_purged_copy(
                archive, df, deleted.select("id"), version / f"{archive.name}.parquet"
            )
            receipts = receipts.join(
                removed.groupBy("id").agg(F.count("*").alias(archive.counted_as)),
                "id",
                "left",
            )
        (version / "receipts.parquet").write_table(receipts.fillna(0))

    return (
        VersionedOutput(output).publish(write_version) / "receipts.parquet"
    ).read_table()


def _write_purged_copy(
    archive: _Archive, source_df: DataFrame, deleted_ids: DataFrame, output: Location
) -> DataFrame:
    """Write and verify a purged copy of the archive, and return the removed profile references."""

    def find_deleted_refs(df: DataFrame) -> DataFrame:
        return lookup_join(
            archive.mentions(df), deleted_ids, ["id"], archive.key, "left_semi"
        )

    removed = materialize(find_deleted_refs(source_df))
    removed_keys = materialize(removed.select(archive.key).distinct())
    output.write_table(
        source_df.join(removed_keys, archive.key, "left_anti").select(
            *source_df.columns
        )
    )

    retained_df = output.read_table(source_df.schema)
    if not find_deleted_refs(retained_df).isEmpty():
        raise IncompleteErasure(f"{output} still holds erased profiles")
    if (
        retained_df.count()
        + source_df.join(removed_keys, archive.key, "left_semi").count()
        != source_df.count()
    ):
        raise IncompleteErasure(
            f"the rows that {output} keeps and those that were removed do not add up"
        )
    return removed
