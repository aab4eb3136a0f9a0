"""Streaming queries that are deployed together and run concurrently."""

from __future__ import annotations

from profilemill.operators.changes import MessageOrder
from profilemill.operators.scoring import Scorer
from profilemill.sources.feeds import Feed
from profilemill.sources.locations import Location
from profilemill.sources.outside_store import ExternalStore
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.sinks import Sink
from profilemill.streaming.ingest import start_edits, start_ingest
from profilemill.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, await_streams
from profilemill.streaming.scoring import start_scoring


def run_ingest_and_scoring(
    topic: Feed, table: ProfileTable, scorer: Scorer, sink: Sink, checkpoints: Location
) -> None:
    """Run ingest and scoring concurrently, with separate checkpoints, until both have consumed the whole topic.

    A failure in one does not stop the other. If ingest fails, e.g. because unread messages were deleted, its
    error is raised after scoring has caught up.
    """
    scoring_query = start_scoring(
        topic, scorer, checkpoints / "scoring", sink, AVAILABLE_NOW_TRIGGER
    )
    try:
        await_streams(
            start_ingest(topic, table, checkpoints / "ingest", AVAILABLE_NOW_TRIGGER)
        )
    finally:
        await_streams(scoring_query)


def keep_store_current(
    store: ExternalStore,
    topic: Feed,
    edit_requests: Feed,
    work_dir: Location,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Incrementally sync an external store, as if all messages and edits were applied in event-time order.

    `work_dir` holds the checkpoints and a keyed table initialized from the store. That table resolves late and
    duplicate writes, so the store only receives the resolved state. Rejected input goes to the table's quarantine.
    """
    table = ProfileTable(work_dir / "table", mirror=store)
    table.settle_order(MessageOrder.SEND_TIME)
    table.load(store.read(), label="store")
    await_streams(
        start_ingest(topic, table, work_dir / "checkpoints/ingest", trigger),
        start_edits(edit_requests, table, work_dir / "checkpoints/edits", trigger),
    )
