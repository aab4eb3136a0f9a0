"""Profile history that upserts do not retain: earlier versions, point-in-time lookups and overwrite audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilemill.functions.ids import fingerprint
from profilemill.operators.changes import (
    SETS_PREDICTION,
    SETS_PROFILE,
    WRITER_RANK,
    edit_changes,
    snapshot_changes,
    message_changes,
)
from profilemill.operators.edits import accepted_edits
from profilemill.operators.messages import valid_messages
from profilemill.operators.ordering import (
    as_of_join,
    compute_range_boundaries,
    with_slice,
)
from profilemill.operators.skew import (
    get_latest_per_key,
    lookup_join,
    prefilter_by_key_hashes,
)
from profilemill.runtime import materialize
from profilemill.schemas import (
    EDITABLE_FIELDS,
    INGEST_FIELDS,
    PROFILE_FIELDS,
    TABLE_COLUMNS,
)


def latest_messages(
    messages: DataFrame, fields: tuple[str, ...] = INGEST_FIELDS
) -> DataFrame:
    """Return `msg_offset` and `fields` of each profile's latest valid message, the one that ingest retains."""
    return get_latest_per_key(
        valid_messages(messages, fields).select("msg_offset", *fields),
        ["id"],
        "msg_offset",
    )


def change_feed(profiles: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the profiles that ingesting `messages` would create or update, with their changed columns."""
    stored = profiles.select("id", F.struct(*PROFILE_FIELDS).alias("stored"))
    diff_exprs = ", ".join(
        f"IF({name} <=> stored.{name}, NULL, '{name}')"
        for name in sorted(PROFILE_FIELDS)
    )
    return (
        latest_messages(messages)
        .join(stored, "id", "left")
        .selectExpr(
            "id",
            "IF(stored IS NULL, 'created', 'changed') AS change",
            "msg_offset",
            f"array_compact(array({diff_exprs})) AS changed_columns",
        )
        .filter("change = 'created' OR size(changed_columns) > 0")
    )


def table_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each id in either table with its new row and `change`: `created`, `deleted`, `changed` or `unchanged`."""
    old = before.select("id", fingerprint(EDITABLE_FIELDS).alias("old"))
    new = after.withColumn("new", fingerprint(EDITABLE_FIELDS))
    change = """CASE WHEN old IS NULL THEN 'created' WHEN new IS NULL THEN 'deleted'
                     WHEN old != new THEN 'changed' ELSE 'unchanged' END AS change"""
    return old.join(new, "id", "full").selectExpr("id", change, *EDITABLE_FIELDS)


def changed_pictures(profiles: DataFrame, messages: DataFrame) -> DataFrame:
    """Return `id, reason, picture` where ingest would create a profile (`new`) or update its URL (`changed`)."""
    stored = profiles.select("id", F.struct("picture").alias("stored"))
    return (
        latest_messages(messages, ("id", "picture"))
        .join(stored, "id", "left")
        .filter("stored IS NULL OR NOT picture <=> stored.picture")
        .selectExpr("id", "IF(stored IS NULL, 'new', 'changed') AS reason", "picture")
    )


def find_out_of_order_profiles(messages: DataFrame) -> DataFrame:
    """Return the profiles whose last message to arrive was sent before another of their messages."""
    message = F.struct(
        "sent_at", "msg_offset", fingerprint(PROFILE_FIELDS).alias("content")
    )
    return (
        valid_messages(messages)
        .select("id", message.alias("message"))
        .groupBy("id")
        .agg(
            F.max_by("message", "message.msg_offset").alias("winner"),
            F.max("message").alias("newest"),
        )
        .filter("winner.sent_at < newest.sent_at")
        .selectExpr(
            "id",
            "winner.msg_offset AS winner_offset",
            "winner.sent_at AS winner_sent_at",
            "newest.msg_offset AS newest_offset",
            "newest.sent_at AS newest_sent_at",
            "winner.content != newest.content AS differs",
        )
    )


def profile_versions(messages: DataFrame) -> DataFrame:
    """Return every profile version (a run of identical messages), numbered from 1, with its offset range.

    Runs are first detected within offset slices, which distributes hot keys across tasks. Only a slice's
    first and last runs can span a slice boundary, so only those go through the per-profile window.
    """
    runs = materialize(_runs_within_slices(messages))
    is_boundary = F.expr("run_no = 1 OR to_offset IS NULL")

    profile_window = Window.partitionBy("id").orderBy("from_offset")
    is_continuation = F.col("content").eqNullSafe(F.lag("content").over(profile_window))
    # From a slice's first run to its last, the version increases by the number of interior runs plus one.
    step = (
        F.when(F.col("run_no") > 1, F.col("run_no") - 1)
        .when(is_continuation, 0)
        .otherwise(1)
    )
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumn("step", step)
        .withColumn("version", F.sum("step").over(profile_window))
    )

    merged_runs = (
        boundary_runs.withColumn(
            "to_offset",
            F.coalesce("to_offset", F.lead("from_offset").over(profile_window)),
        )
        .groupBy("id", "version")
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max_by("to_offset", "from_offset").alias("to_offset"),
            F.sum("messages").alias("messages"),
            F.first("profile").alias("profile"),
        )
    )
    interior_runs = (
        runs.filter(~is_boundary)
        .join(
            boundary_runs.filter("to_offset IS NOT NULL").select(
                "id", "slice", "version"
            ),
            ["id", "slice"],
        )
        .withColumn("version", F.expr("version + run_no - 1"))
    )
    versions = merged_runs.unionByName(interior_runs.select(*merged_runs.columns))
    return versions.select(
        "id", "version", "from_offset", "to_offset", "messages", "profile.*"
    )


def _runs_within_slices(messages: DataFrame) -> DataFrame:
    profile = F.struct(*PROFILE_FIELDS).alias("profile")
    content_hash = fingerprint(PROFILE_FIELDS).alias("content")
    valid = valid_messages(messages).select("id", "msg_offset", profile, content_hash)
    slice_window = Window.partitionBy("id", "slice").orderBy("msg_offset")
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = with_slice(
        valid, "msg_offset", compute_range_boundaries(messages, "msg_offset")
    ).withColumns(
        {
            "repeats": F.col("content").eqNullSafe(F.lag("content").over(slice_window)),
            "place": F.row_number().over(slice_window),
            "end": F.count("*").over(unbounded_window) + 1,
        }
    )
    return numbered.filter("NOT repeats").select(
        *("id", "slice", "profile", "content"),
        F.row_number().over(slice_window).alias("run_no"),
        F.col("msg_offset").alias("from_offset"),
        F.lead("msg_offset").over(slice_window).alias("to_offset"),
        (F.coalesce(F.lead("place").over(slice_window), "end") - F.col("place")).alias(
            "messages"
        ),
    )


def _build_write_log(
    profiles: DataFrame, messages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Union the snapshot, message and edit changes. The `write` struct identifies each change within a `key`."""
    return (
        snapshot_changes(profiles)
        .unionByName(message_changes(valid_messages(messages)))
        .unionByName(edit_changes(accepted_edits(requests)))
        .selectExpr(
            "id AS key",
            "* EXCEPT (id)",
            "struct(writer, sequence.minor AS number, written_at) AS write",
        )
    )


def _rows_as_of(
    probes: DataFrame, profiles: DataFrame, messages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add `found` and the point-in-time `row` struct (including `last_writer`) to `request_id, key, at` probes.

    At equal timestamps, messages are applied first. Each edit follows at step [request id, 1], so a probe
    with a `step` can read the state between two edits. Writes are sorted without their profile fields, which
    are fetched afterwards only for writes matched by a probe.
    """
    events = _build_write_log(profiles, messages, requests).selectExpr(
        "key",
        "written_at AS at",
        "IF(writer = 'edit', array(sequence.minor, 1), NULL) AS step",
        f"struct({WRITER_RANK} AS writer, sequence.minor) AS order",
        f"IF({SETS_PROFILE}, write, NULL) AS write",
        f"IF({SETS_PREDICTION}, struct(prediction), NULL) AS predicted",
    )
    timestamps = (
        probes.select("at")
        .union(messages.select("sent_at"))
        .union(requests.select("received_at"))
    )
    matched = materialize(
        as_of_join(probes, events, ["write", "predicted"], "request_id", timestamps)
    )
    payloads = _fetch_profiles_for_writes(
        matched.select("key", "write").filter("write IS NOT NULL"),
        profiles,
        messages,
        requests,
    )
    columns = [
        "profile.last_writer",
        "key AS id",
        "predicted.prediction",
        *(f"profile.{n}" for n in PROFILE_FIELDS),
    ]
    return lookup_join(matched, payloads, ["key", "write"], "request_id").selectExpr(
        *probes.columns,
        "profile.deleted <=> false AS found",
        f"IF(found, struct({', '.join(columns)}), NULL) AS row",
    )


def _fetch_profiles_for_writes(
    write_keys: DataFrame, profiles: DataFrame, messages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return `key, write` and the `profile` struct once per write in `write_keys`, plus a few false positives."""
    offset_hashes = write_keys.filter("write.writer = 'message'").selectExpr(
        "xxhash64(write.number) AS _offset_hash"
    )
    candidates = prefilter_by_key_hashes(
        messages.withColumn(
            "_offset_hash", F.xxhash64(F.col("msg_offset").cast("bigint"))
        ),
        offset_hashes,
    )
    write_log = _build_write_log(profiles, candidates, requests).selectExpr(
        "key",
        "write",
        f"struct(deleted, writer AS last_writer, {', '.join(PROFILE_FIELDS)}) AS profile",
    )
    return prefilter_by_key_hashes(write_log, write_keys).dropDuplicates(
        ["key", "write"]
    )


def lookups_as_of(
    lookups: DataFrame, profiles: DataFrame, messages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the row as of each read request's timestamp, applying messages and edits in event-time order."""
    probes = lookups.selectExpr(
        "request_id", "lower(target_id) AS key", "received_at AS at"
    ).distinct()
    results = _rows_as_of(probes, profiles, messages, requests)
    return results.select(
        "request_id",
        "found",
        *(f"row.{name}" for name in ("last_writer", *TABLE_COLUMNS)),
    )


def edit_audit(
    profiles: DataFrame, messages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the old and new value of each field changed by an accepted edit. A missing row counts as all null."""
    edits = materialize(accepted_edits(requests).distinct())
    probes = edits.filter("op != 'insert'").selectExpr(
        "request_id", "id AS key", "received_at AS at", "array(request_id, 0) AS step"
    )
    before = _rows_as_of(probes, profiles, messages, requests).select(
        "request_id", "key", "found", "row"
    )
    stack_args = ", ".join(f"'{name}', row.{name}, {name}" for name in EDITABLE_FIELDS)
    return (
        edits.join(before, "request_id", "left")
        .selectExpr(
            "*",
            f"stack({len(EDITABLE_FIELDS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            "request_id",
            "column_name",
            "op",
            "key AS target_id",
            "found <=> true AS existed",
            "old_value",
            "new_value",
        )
    )


def find_overwritten_edits(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each profile's latest update or delete if messages were sent after it, with the first such message."""
    edits = accepted_edits(requests.filter("op != 'insert'")).select(
        "id", "request_id", "op", "received_at"
    )
    latest_edits = get_latest_per_key(
        edits, ["id"], F.struct("received_at", "request_id")
    )
    send_times = materialize(
        valid_messages(messages, ("id",)).select("id", "sent_at", "msg_offset")
    )
    return (
        lookup_join(send_times, latest_edits, ["id"], "msg_offset", "inner")
        .filter("sent_at > received_at")
        .groupBy("id", "request_id", "op")
        .agg(
            F.count("*").alias("later_messages"),
            F.min(F.struct("sent_at", "msg_offset")).alias("first"),
        )
        .selectExpr(
            "* EXCEPT (first)",
            "first.sent_at AS undone_at",
            "first.msg_offset AS undone_offset",
        )
    )
