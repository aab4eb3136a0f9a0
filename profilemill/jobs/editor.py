"""Idempotent bulk writes to the profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.operators.changes import (
    MessageOrder,
    backfill_changes,
    current_rows,
    edit_changes,
    message_changes,
)
from profilemill.operators.edits import accepted_edits, rejected_edits
from profilemill.operators.messages import (
    select_dead_letters,
    validate_messages,
    filter_valid_ids,
)
from profilemill.operators.scoring import Scorer
from profilemill.runtime import cached, materialize
from profilemill.sources.profile_table import ProfileTable


def apply_edits(
    table: ProfileTable, requests: DataFrame, label: str | None = None
) -> None:
    """Apply a log of inserts, updates and deletes in timestamp order, and quarantine rejected requests."""
    table.settle_order(MessageOrder.SEND_TIME)
    table.quarantine("requests").append(rejected_edits(requests), label)
    table.write(edit_changes(accepted_edits(requests)), label)


def apply_messages_and_edits(
    table: ProfileTable, messages: DataFrame, requests: DataFrame
) -> None:
    """Merge a message archive and an edit log into the table in event-time order."""
    order = table.settle_order(MessageOrder.SEND_TIME)
    with cached(validate_messages(messages)) as validated:
        table.quarantine("messages").append(select_dead_letters(validated))
        table.write(message_changes(filter_valid_ids(validated), order))
    apply_edits(table, requests)


def fill_predictions(table: ProfileTable, scorer: Scorer) -> DataFrame:
    """Backfill null or empty predictions by scoring the profile image, leaving all other values unchanged.

    Returns `id, prediction, outcome` for every profile; the outcome is `kept`, `scored` or the error.
    """
    has_prediction = F.expr("coalesce(prediction != '', false)")
    profiles = current_rows(table.changes()).withColumn(
        "picture", F.when(~has_prediction, F.col("picture"))
    )
    scored = scorer.score(
        materialize(profiles.select("id", "picture", "prediction", "prediction_at")),
        "id",
    )
    outcomes = materialize(
        scored.select(
            "id",
            "prediction_at",
            F.coalesce("predicted_gender", "prediction").alias("prediction"),
            F.when(has_prediction, "kept")
            .otherwise(F.coalesce("error", F.lit("scored")))
            .alias("outcome"),
        )
    )
    table.write(backfill_changes(outcomes.filter("outcome = 'scored'")))
    return outcomes.drop("prediction_at")
