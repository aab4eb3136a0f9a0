"""Queries that ingest the topic into the profile table and audit the resulting overwrites."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from profilemill.jobs.editor import apply_edits, apply_messages_and_edits
from profilemill.jobs.erasure import erase_deleted
from profilemill.jobs.repairs import Quarantine, replay_repairs
from profilemill.operators import history
from profilemill.operators.changes import MessageOrder, latest_changes
from profilemill.operators.edits import with_row_refs
from profilemill.runtime import create_work_folder
from profilemill.schemas import INGEST_FIELDS
from profilemill.sources.locations import VersionedOutput
from profilemill.sources.outside_store import ExternalStore
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.tables import Tables
from profilemill.streaming.consumers import keep_store_current
from profilemill.streaming.ingest import start_ingest
from profilemill.streaming.runner import AVAILABLE_NOW_TRIGGER, await_streams


def ingest_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new profile table and return the latest state of each profile."""
    work_dir = create_work_folder(spark)
    namespace = f"profilemill_work_{uuid4().hex}"
    try:
        table = ProfileTable(work_dir / "table", name=f"{namespace}.profiles")
        await_streams(
            start_ingest(
                Tables(spark, data_dir).topic(),
                table,
                work_dir / "checkpoint",
                AVAILABLE_NOW_TRIGGER,
            )
        )
    finally:
        # The work folder is deleted on application exit, so drop the catalog entries that point to it.
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
    return table.read().drop("prediction")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and replay repaired dead-letter messages, flagging the rows that come from a repair."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark)
    table = ProfileTable(work_dir / "table")
    await_streams(
        start_ingest(
            tables.topic(), table, work_dir / "checkpoint", AVAILABLE_NOW_TRIGGER
        )
    )
    quarantine = Quarantine(table.quarantine("messages").folder)
    replay_repairs(quarantine, tables.read("message_repairs"), table)
    latest = latest_changes(table.changes()).selectExpr(
        *INGEST_FIELDS, "sequence.minor AS msg_offset"
    )
    with_outcomes = latest.join(quarantine.outcomes(), "msg_offset", "left")
    return with_outcomes.selectExpr(*latest.columns, "resolved <=> true AS repaired")


def merge_messages_into_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed messages into the stored profiles, preserving manually entered predictions."""
    tables = Tables(spark, data_dir)
    table = tables.working_table()
    await_streams(
        start_ingest(
            tables.topic(), table, create_work_folder(spark), AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read()


def merge_messages_and_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the profile table by applying messages and edit requests in timestamp order."""
    tables = Tables(spark, data_dir)
    table = tables.working_table()
    requests = tables.read("edit_requests")
    apply_messages_and_edits(table, tables.read("profile_messages"), requests)
    return with_row_refs(table.read(), requests)


def compact_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and edits concurrently on one table, as in production, then compact and return it."""
    tables = Tables(spark, data_dir)
    table = tables.working_table()
    requests = tables.read("edit_requests")
    ingest_query = start_ingest(
        tables.topic(),
        table,
        create_work_folder(spark),
        AVAILABLE_NOW_TRIGGER,
        order=MessageOrder.SEND_TIME,
    )
    try:
        apply_edits(table, requests)
    finally:
        await_streams(ingest_query)
    table.compact()
    return with_row_refs(table.read(), requests)


def sync_external_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and edits into an external Parquet profile store and return the diff from its initial state."""
    tables = Tables(spark, data_dir)
    work_dir = create_work_folder(spark)
    initial_profiles = tables.read("stored_profiles")
    requests = tables.feed("edit_requests")
    (work_dir / "store").write_table(initial_profiles)
    store = ExternalStore(spark, "parquet", {"path": str(work_dir / "store")})
    keep_store_current(store, tables.topic(), requests, work_dir / "sync")
    return with_row_refs(
        history.table_differences(initial_profiles, store.read()), requests.read()
    )


def profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that an ingest run inserts or updates, with their changed columns."""
    tables = Tables(spark, data_dir)
    return history.change_feed(
        tables.read("stored_profiles"), tables.read("profile_messages")
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the version history of each profile from the topic."""
    return history.profile_versions(Tables(spark, data_dir).read("profile_messages"))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles in which a late or replayed message overwrote newer data."""
    return history.find_out_of_order_profiles(
        Tables(spark, data_dir).read("profile_messages")
    )


def lookup_profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile for each lookup request as of the request's timestamp."""
    tables = Tables(spark, data_dir)
    sources = (
        tables.read(name)
        for name in ("stored_profiles", "profile_messages", "edit_requests")
    )
    return history.lookups_as_of(tables.read("lookup_requests"), *sources)


def edit_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit log of every value changed by an edit request, so cleared fields can be restored."""
    sources = (
        Tables(spark, data_dir).read(name)
        for name in ("stored_profiles", "profile_messages", "edit_requests")
    )
    return VersionedOutput(create_work_folder(spark)).publish_table(
        history.edit_audit(*sources)
    )


def erase_deleted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives without profiles whose latest write is a delete, and return an erasure receipt for each."""
    archives = (
        Tables(spark, data_dir).whole(name)
        for name in ("profile_messages", "edit_requests", "api_responses")
    )
    return erase_deleted(*archives, create_work_folder(spark))


def edits_undone_by_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits overwritten by later messages, including deletes whose profiles were recreated."""
    tables = Tables(spark, data_dir)
    return history.find_overwritten_edits(
        tables.read("edit_requests"), tables.read("profile_messages")
    )
