"""Kafka and file-backed message topics. Both act as sources and sinks of `schemas.MESSAGES` rows."""

from __future__ import annotations

import math
import time
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilemill import schemas
from profilemill.runtime import PARSE_TASK_BYTES, estimate_size_bytes, task_count
from profilemill.sources.feeds import FileFeed
from profilemill.sources.locations import Location
from profilemill.sources.sinks import segment_name

# Default number of messages in a Kafka micro-batch, per task of a stage running at full parallelism.
BATCH_MESSAGES_PER_TASK = 200_000

# How long a producer blocks on an unresponsive broker.
PRODUCER_BLOCK_MS = 5000

_REPLAY_FILE_BYTES = 128 << 20
_SAMPLED_OFFSETS_PER_BATCH = 50


class FolderTopic(FileFeed):
    """A topic stored as Parquet files. Supports one producer at a time and any number of consumers."""

    def __init__(
        self,
        location: Location,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ):
        super().__init__(location, schemas.MESSAGES, files_per_batch, bytes_per_batch)
        # One numbered manifest per published segment, listing its files and the next offset. The manifest
        # remains after the segment is deleted, which makes data loss detectable.
        self._receipts = location / "_receipts"

    def create(self) -> FolderTopic:
        """Create the directory if it is missing, so that consumers can start before the producer."""
        self.location.create()
        return self

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append messages in `msg_offset` order, after the highest offset ever written to the topic.

        Offsets are shifted up as needed. The producer's original offsets are preserved in `source_offset`.
        Unless the topic is new, `df` is evaluated twice.
        """
        segment = segment_name(label)
        manifest_count = self._receipt_count()
        last_manifest = (
            (self._receipts / str(manifest_count - 1)).read_json()
            if manifest_count
            else {}
        )
        if last_manifest.get("segment") == segment:
            return
        next_offset = (
            last_manifest.get("free")
            if last_manifest
            else _next_offset(self.create().read())
        )

        def write_segment(staging: Location) -> None:
            min_offset = (
                None if next_offset is None else df.agg(F.min("msg_offset")).first()[0]
            )
            shifted_offset = F.col("msg_offset") + (
                0 if min_offset is None else max(0, next_offset - min_offset)
            )
            staging.write_table(
                df.withColumns(
                    {"msg_offset": shifted_offset, "source_offset": F.col("msg_offset")}
                )
            )

        segment_df = self.location.publish(segment, write_segment).read_table(
            self.schema
        )
        end_offsets = dict(
            segment_df.groupBy("_metadata.file_name")
            .agg(F.max("msg_offset") + 1)
            .collect()
        )
        next_offset = max(
            (
                offset
                for offset in (next_offset, *end_offsets.values())
                if offset is not None
            ),
            default=None,
        )
        manifest = {
            "segment": segment,
            "files": sorted(end_offsets),
            "free": next_offset,
        }
        self._receipts.publish(
            str(manifest_count), lambda staging: staging.write_json(manifest)
        )

    def in_offset_order(self, temp_dir: Location) -> FolderTopic:
        """Return a topic whose batches follow offset order, regardless of the order of this topic's files."""
        num_batches = math.ceil(self.location.size() / self.batch_bytes())
        if not self.files_per_batch and (num_batches < 2 or self.location.is_file()):
            return self
        return replay_in_order(self.read(), temp_dir, num_batches)

    def as_produced(self) -> DataFrame:
        """Return the messages with their original producer-assigned offsets."""
        df = self.location.read_table(f"{self.schema}, source_offset bigint")
        return df.withColumn(
            "msg_offset", F.coalesce("source_offset", "msg_offset")
        ).drop("source_offset")

    def announced(self, since: int | None) -> tuple[set[str], int]:
        count = self._receipt_count()
        base_uri = self.location.uri
        manifests = (
            (self._receipts / str(n)).read_json()
            for n in range(count if since is None else since, count)
        )
        return {
            f"{base_uri}/{manifest['segment']}/{name}"
            for manifest in manifests
            for name in manifest["files"]
        }, count

    def _receipt_count(self) -> int:
        """Count the consecutively numbered manifests by exponential search, avoiding a directory listing."""

        def is_missing(index: int) -> bool:
            return not (self._receipts / str(index)).exists()

        upper_bound = next(
            index
            for index in ((1 << bits) - 1 for bits in range(63))
            if is_missing(index)
        )
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )


def _next_offset(messages: DataFrame) -> int | None:
    return (
        messages.agg(F.max("msg_offset") + 1).first()[0]
        if estimate_size_bytes(messages)
        else None
    )


def replay_in_order(
    archive: DataFrame, location: Location, batches: int
) -> FolderTopic:
    """Range-partition an unordered message archive into a topic that streams in `batches` offset ranges.

    The ranges are roughly equal in size. Their boundaries come from a deterministic hash sample of the offsets.
    Each file is parsed by a single task, so a batch gets one file per core unless it is too small to benefit.
    """
    offsets = archive.select("msg_offset").orderBy(F.xxhash64("msg_offset"))
    sample = sorted(
        row.msg_offset for row in offsets.take(_SAMPLED_OFFSETS_PER_BATCH * batches)
    )
    bounds = sorted(
        {sample[len(sample) * i // batches] for i in range(1, batches) if sample}
    )
    batch_index = F.size(
        F.filter(
            F.lit(bounds).cast("array<bigint>"),
            lambda bound: bound <= F.col("msg_offset"),
        )
    )
    batch_bytes = estimate_size_bytes(archive) // batches
    cores = archive.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(
        1 + batch_bytes // _REPLAY_FILE_BYTES,
        min(cores, batch_bytes // PARSE_TASK_BYTES),
    )
    partition_id = batch_index * files_per_batch + F.pmod(
        F.hash("msg_offset"), F.lit(files_per_batch)
    )

    def write_segment(staging: Location) -> None:
        staging.write_table(
            archive.repartitionById(batches * files_per_batch, partition_id)
        )
        # File streams read in modification time order; the files are named part-<partition id>-...
        file_names = sorted(staging.names(), key=lambda name: int(name.split("-")[1]))
        for mtime_seconds, name in enumerate(
            file_names, start=int(time.time()) - len(file_names)
        ):
            (staging / name).set_modified(mtime_seconds * 1000)

    location.publish(segment_name("replay"), write_segment)
    return FolderTopic(location, files_per_batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector and override the defaults, e.g. credentials in
    `kafka.sasl.jaas.config`, the batch size `maxOffsetsPerTrigger`, or the producer timeout `kafka.max.block.ms`.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, skip_lost: bool = False) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(not skip_lost).lower(),
            # Without this, a topic with one partition would be parsed by one task.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(
                BATCH_MESSAGES_PER_TASK * task_count(self.spark)
            ),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return {
            **connection_options,
            "kafka.max.block.ms": str(PRODUCER_BLOCK_MS),
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self, skip_lost: bool = False) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.reader_options(skip_lost))
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        to_kafka_records(df).write.save(
            format="kafka", mode="append", **self.writer_options()
        )

    def loss_watch(self, checkpoint: Location) -> None:
        """Return None, since the Kafka connector detects data loss itself."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS sent_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Select the columns that Spark's Kafka sink expects. Kafka assigns offsets and timestamps itself."""
    return messages.selectExpr("msg_key AS key", "msg_value AS value")
