"""Replay quarantined messages after they have been repaired."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.operators.changes import message_changes
from profilemill.operators.messages import (
    DEAD_LETTER_SCHEMA,
    validate_messages,
    filter_valid_ids,
)
from profilemill.operators.skew import get_latest_per_key
from profilemill.runtime import materialize, create_small_dataframe
from profilemill.sources.locations import Location, VersionedOutput
from profilemill.sources.profile_table import ProfileTable

_OUTCOME_SCHEMA = "msg_offset bigint, repair_id bigint, resolved boolean, reason string"


@dataclass(frozen=True)
class Quarantine:
    """A dead-letter directory. Replay outcomes are stored in a subdirectory hidden from dead-letter readers."""

    folder: Location

    @property
    def replays(self) -> VersionedOutput:
        return VersionedOutput(self.folder / "_replays")

    def outcomes(self) -> DataFrame:
        """Return each dead letter's repair id, resolution status and failure reason as of the latest replay."""
        if not self.replays.exist():
            return create_small_dataframe(self.folder.spark, [], _OUTCOME_SCHEMA)
        return (self.replays.latest() / "outcomes").read_table(_OUTCOME_SCHEMA)

    def open_letters(self) -> DataFrame:
        """Return the unresolved dead letters, with schema `DEAD_LETTER_SCHEMA`."""
        dead_letters = self.folder.read_table(DEAD_LETTER_SCHEMA).dropDuplicates(
            ["msg_offset"]
        )
        return dead_letters.join(
            self.outcomes().filter("resolved"), "msg_offset", "left_anti"
        )

    def unmatched_repairs(self) -> DataFrame:
        """Return `repair_id, msg_offset` for repairs in the latest replay that matched no dead letter."""
        return (self.replays.latest() / "unmatched").read_table()


def replay_repairs(
    quarantine: Quarantine, repairs: DataFrame, table: ProfileTable
) -> None:
    """Write the latest repair for each unresolved dead letter to the table, if it passes validation.

    A repair inherits the original message's position in the write order, so it never overwrites newer data. The
    job is idempotent for both the table and the quarantine, including when rerun after a crash.
    """
    latest_repairs = get_latest_per_key(
        repairs.filter("msg_offset IS NOT NULL"), ["msg_offset"], "repair_id"
    )
    pending = quarantine.open_letters().select("msg_offset", "sent_at", "reason")
    pending = materialize(pending.join(latest_repairs, "msg_offset", "left"))
    repaired = pending.filter("repair_id IS NOT NULL").selectExpr(
        "msg_offset", "sent_at", "new_value AS msg_value"
    )
    validated = materialize(validate_messages(repaired))
    table.write(message_changes(filter_valid_ids(validated), table.settle_order()))

    outcomes = pending.join(
        validated.selectExpr("msg_offset", "reason AS new_reason"), "msg_offset", "left"
    ).selectExpr(
        *("msg_offset", "repair_id"),
        "repair_id IS NOT NULL AND new_reason IS NULL AS resolved",
        "IF(repair_id IS NULL, reason, new_reason) AS reason",
    )
    outcomes = outcomes.unionByName(quarantine.outcomes().filter("resolved"))
    repair_keys = repairs.select("repair_id", "msg_offset").distinct()
    unmatched = repair_keys.filter(F.isnotnull("msg_offset")).join(
        outcomes, "msg_offset", "left_anti"
    )

    def write_version(version: Location) -> None:
        (version / "outcomes").write_table(outcomes)
        (version / "unmatched").write_table(
            repair_keys.filter(F.isnull("msg_offset")).unionByName(unmatched)
        )

    quarantine.replays.publish(write_version)
