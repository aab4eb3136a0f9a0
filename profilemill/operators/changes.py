"""Change records for the keyed table, and the merge logic that derives its current rows.

Each writer's changes to a profile are ordered by `sequence`. Conflicts between different writers' latest changes
are resolved by `written_at`. This gives a total order of writes as long as every sequence starts with the
timestamp, so only a table without an editor may order its messages by offset alone. The ten profile fields and
the prediction are resolved separately, because ingest must not overwrite the prediction.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame

from profilemill.operators.skew import get_latest_per_key
from profilemill.schemas import EDITABLE_FIELDS, PROFILE_FIELDS, build_string_schema

CHANGE_SCHEMA = (
    "id string, writer string, sequence struct<major: bigint, minor: bigint>, written_at timestamp, "
    f"deleted boolean, {build_string_schema(EDITABLE_FIELDS)}"
)

# The columns that each writer sets. Writes with equal timestamps are applied in this order.
COLUMNS_BY_WRITER = {
    "stored": EDITABLE_FIELDS,
    "message": PROFILE_FIELDS,
    "score": ("prediction",),
    "edit": EDITABLE_FIELDS,
    "backfill": ("prediction",),
}

# The same rules as SQL expressions over a change record.
WRITER_RANK = f"array_position(array{tuple(COLUMNS_BY_WRITER)}, writer)"
SETS_PROFILE = f"writer IN {tuple(name for name, columns in COLUMNS_BY_WRITER.items() if 'picture' in columns)}"
SETS_PREDICTION = f"writer IN {tuple(name for name, columns in COLUMNS_BY_WRITER.items() if 'prediction' in columns)}"

_RUN_TIME_SEQUENCE = ("unix_micros(current_timestamp())", "0")


class MessageOrder(Enum):
    """Ordering that determines a profile's latest message: arrival order or send time."""

    ARRIVAL = ("0", "msg_offset")
    SEND_TIME = ("unix_micros(sent_at)", "msg_offset")


def _as_changes(
    df: DataFrame,
    writer: str,
    sequence: tuple[str, str],
    written_at: str,
    deleted: str = "false",
) -> DataFrame:
    major, minor = sequence
    return df.selectExpr(
        "id",
        f"'{writer}' AS writer",
        f"named_struct('major', bigint({major}), 'minor', bigint({minor})) AS sequence",
        f"timestamp({written_at}) AS written_at",
        f"{deleted} AS deleted",
        *[
            name if name in COLUMNS_BY_WRITER[writer] else f"string(NULL) AS {name}"
            for name in EDITABLE_FIELDS
        ],
    )


def snapshot_changes(profiles: DataFrame) -> DataFrame:
    """Convert a table snapshot to changes that precede all others, except those from earlier snapshots."""
    return _as_changes(profiles, "stored", _RUN_TIME_SEQUENCE, "NULL")


def message_changes(
    messages: DataFrame, order: MessageOrder = MessageOrder.ARRIVAL
) -> DataFrame:
    """Convert valid messages to upserts of the ten profile fields, including nulls."""
    return _as_changes(messages, "message", order.value, "sent_at")


def score_changes(
    scored_messages: DataFrame, order: MessageOrder = MessageOrder.ARRIVAL
) -> DataFrame:
    """Convert each valid message's `predicted_gender` to a prediction update."""
    predictions = scored_messages.withColumnRenamed("predicted_gender", "prediction")
    return _as_changes(predictions, "score", order.value, "sent_at")


def edit_changes(edits: DataFrame) -> DataFrame:
    """Convert accepted edits (see `operators.edits`) to full-row upserts or deletes."""
    return _as_changes(
        edits,
        "edit",
        ("unix_micros(received_at)", "request_id"),
        "received_at",
        "op = 'delete'",
    )


def backfill_changes(predictions: DataFrame) -> DataFrame:
    """Convert new predictions for current rows to changes, reusing `prediction_at` so any later edit wins."""
    return _as_changes(predictions, "backfill", _RUN_TIME_SEQUENCE, "prediction_at")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per profile and writer. Earlier changes cannot affect the current rows."""
    return get_latest_per_key(changes, ["id", "writer"], "sequence")


def current_rows_sql(changes: str, batch_column: str | None = None) -> str:
    """Build the SQL for `current_rows`, so that a catalog view can reuse it.

    `batch_column` optionally names the column that flags changes belonging to the batch.
    """
    sort_key = f"IF(age = 1, struct(written_at, {WRITER_RANK}), NULL)"
    batch_flag, row_filter = (
        (batch_column, "touched") if batch_column else ("false", "live")
    )
    return f"""
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY id, writer ORDER BY sequence DESC) AS age
            FROM (SELECT * FROM {changes} DISTRIBUTE BY id)
        ), decided AS (
            SELECT *, {SETS_PROFILE} AND deleted IS FALSE AS live,
                max_by(writer, struct({SETS_PROFILE}, {sort_key})) OVER profile AS last_writer,
                max_by(struct(prediction, written_at), IF({SETS_PREDICTION}, {sort_key}, NULL)) OVER profile AS predicted,
                bool_or({batch_flag}) OVER profile AS touched
            FROM ranked WHERE age = 1 OR {batch_flag}
            WINDOW profile AS (PARTITION BY id)
        )
        SELECT id, {", ".join(PROFILE_FIELDS)},
            predicted.prediction, predicted.written_at AS prediction_at, NOT live AS deleted
        FROM decided WHERE age = 1 AND writer = last_writer AND {row_filter}
    """


def current_rows(changes: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    """Return one row per live profile, with `prediction_at`, the time its prediction was written.

    Given a `batch` of additional changes, return one row per affected profile instead, `deleted` or not.
    Requires one shuffle by id. Batches should be deduplicated with `latest_changes` so there are no hot keys.
    """
    if batch is None:
        return changes.sparkSession.sql(current_rows_sql("{changes}"), changes=changes)
    combined = changes.selectExpr("*", "false AS in_batch").unionByName(
        batch.selectExpr("*", "true AS in_batch")
    )
    return changes.sparkSession.sql(
        current_rows_sql("{changes}", "in_batch"), changes=combined
    )
