"""Poll the profile service from parallel workers and publish the profiles as they arrive."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilemill import schemas
from profilemill.operators.responses import SKIPPED_RESPONSE_SCHEMA
from profilemill.sources.feeds import FileFeed
from profilemill.sources.http import HttpClient, download
from profilemill.sources.locations import Location
from profilemill.sources.sinks import FolderSink, Sink
from profilemill.streaming.producer import start_producer

RUN_SECONDS = 60.0
CALLS_PER_SECOND = 10.0

# Number of low bits in a request id that hold the call index. The high bits hold the run's start in epoch seconds.
CALL_BITS = 30


@dataclass(frozen=True)
class PollingRun:
    """Settings for polling `url` at a fixed rate for `seconds`, or until `calls` calls have been made.

    `{call}` in the URL is replaced with the zero-based call index, for paginated services. Responses are
    flushed to storage every `flush_seconds`, after which they can be published. With `overtime`, workers that
    fall behind schedule still make all their calls, even past the deadline.
    """

    url: str
    seconds: float = RUN_SECONDS
    per_second: float = CALLS_PER_SECOND
    calls: int | None = None
    flush_seconds: float = 5.0
    overtime: bool = False

    @classmethod
    def over_pages(
        cls,
        url: str,
        num_pages: int,
        seconds: float = RUN_SECONDS,
        min_rate: float = 1.0,
    ) -> PollingRun:
        """Create a run paced to fetch every page within `seconds`, making at least `min_rate` calls per second."""
        return cls(
            url,
            seconds,
            max(min_rate, math.ceil(num_pages / seconds)),
            num_pages,
            overtime=True,
        )

    def stretches(self) -> list[range]:
        """Split the call indices into batches, one per flush interval."""
        call_indices = range(math.ceil(self.seconds * self.per_second))[: self.calls]
        batch_size = math.ceil(self.flush_seconds * self.per_second)
        return [
            call_indices[offset : offset + batch_size]
            for offset in call_indices[::batch_size]
        ]

    def schedule(
        self, spark: SparkSession, call_indices: range, start: float
    ) -> DataFrame:
        """Return `request_id, run_id, url, due` for evenly spaced calls, round-robin over one partition per core."""
        run_id = int(start)
        num_workers = min(len(call_indices), spark.sparkContext.defaultParallelism)
        worker_calls = F.sequence(
            "id", F.lit(call_indices[-1]).cast("long"), F.lit(num_workers).cast("long")
        )
        call_index = F.col("call")
        return (
            spark.range(
                call_indices.start,
                call_indices.start + num_workers,
                numPartitions=num_workers,
            )
            .select(F.explode(worker_calls).alias("call"))
            .select(
                (call_index + (run_id << CALL_BITS)).alias("request_id"),
                F.lit(run_id).cast("bigint").alias("run_id"),
                F.replace(
                    F.lit(self.url), F.lit("{call}"), call_index.cast("string")
                ).alias("url"),
                (call_index / self.per_second + start).alias("due"),
            )
        )


def poll(
    run: PollingRun, topic: Sink, output: Location, client: HttpClient = HttpClient()
) -> None:
    """Execute a polling run, writing every response to `output`/responses and publishing profiles concurrently.

    Responses are persisted before they are published, so task retries do not publish duplicates, and responses
    stored by an interrupted run are published by the next one. Without `overtime`, no call starts after the run's
    deadline.
    """
    responses = FolderSink(output / "responses")
    skipped = FolderSink(output / "skipped", SKIPPED_RESPONSE_SCHEMA)
    producer = start_producer(
        FileFeed(responses.folder, schemas.API_RESPONSES),
        topic,
        skipped,
        output / "checkpoint",
    )
    try:
        start = time.time()
        deadline = math.inf if run.overtime else start + run.seconds
        for call_indices in run.stretches():
            if time.time() >= deadline or not producer.isActive:
                break
            fetched = download(
                run.schedule(output.spark, call_indices, start), client, deadline
            )
            responses.append(
                fetched.selectExpr(
                    "* EXCEPT (due, payload)",
                    "make_valid_utf8(string(payload)) AS body",
                )
            )
        producer.processAllAvailable()
    finally:
        producer.stop()
