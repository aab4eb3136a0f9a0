"""Batch processing of editor requests to read, insert, update and delete profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.functions.ids import is_uuid, time_uuid
from profilemill.operators.skew import lookup_join, prefilter_by_keys
from profilemill.schemas import EDITABLE_FIELDS, TABLE_COLUMNS


def listing(profiles: DataFrame) -> DataFrame:
    """Format profiles for display in the editor, replacing nulls with empty strings."""
    return profiles.select(*TABLE_COLUMNS).fillna("")


def resolve_lookups(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per read request, with `found` and the profile formatted for the editor, or nulls."""
    lookups = (
        requests.select("request_id", "target_id")
        .distinct()
        .withColumn("key", F.lower("target_id"))
    )
    formatted = listing(
        prefilter_by_keys(profiles, lookups.selectExpr("key AS id"))
    ).withColumn("key", F.col("id"))
    results = lookup_join(lookups, formatted, ["key"], "request_id")
    return results.selectExpr(
        "request_id", "target_id", "id IS NOT NULL AS found", *TABLE_COLUMNS
    )


def _reject_reason() -> Column:
    op = F.col("op")
    has_valid_id = is_uuid("target_id").eqNullSafe(True)
    return F.when(~op.isin("insert", "update", "delete"), "bad_op").when(
        (op != "insert") & ~has_valid_id, "bad_id"
    )


def _generate_insert_id() -> Column:
    return time_uuid("received_at", "request_id")


def rejected_edits(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests, with `reason` set to `bad_op` or `bad_id`."""
    return (
        requests.withColumn("reason", _reject_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def accepted_edits(requests: DataFrame) -> DataFrame:
    """Return the valid requests, with their target `id` and the eleven columns they write.

    An insert gets a new id derived only from the request, so duplicates and reruns target the same row.
    Missing form fields are written as empty strings. For deletes, all fields are null.
    """
    row_id = F.when(F.col("op") == "insert", _generate_insert_id()).otherwise(
        F.lower("target_id")
    )
    fields = [
        f"IF(op = 'delete', NULL, coalesce(form.{name}, '')) AS {name}"
        for name in EDITABLE_FIELDS
    ]
    accepted = requests.filter(_reject_reason().isNull()).withColumn("id", row_id)
    return accepted.selectExpr("request_id", "received_at", "op", "id", *fields)


def inserted_ids(requests: DataFrame) -> DataFrame:
    """Return the `request_id` and generated `id` of each insert."""
    return (
        requests.filter("op = 'insert'")
        .select("request_id", _generate_insert_id().alias("id"))
        .distinct()
    )


def with_row_refs(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Prepend a `row_ref` column: `new:<request_id>` for rows inserted by `requests`, otherwise the id."""
    return profiles.join(inserted_ids(requests), "id", "left").selectExpr(
        "coalesce(concat('new:', request_id), id) AS row_ref", *profiles.columns
    )
