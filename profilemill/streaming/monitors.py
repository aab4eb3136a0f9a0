"""Streaming monitors for the topic and the model. None uses a watermark, so late messages are always counted."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profilemill.functions.ids import is_uuid
from profilemill.functions.labels import encode_label
from profilemill.functions.times import micros, period_start, utc_day
from profilemill.operators.messages import parse_messages, filter_valid_ids
from profilemill.operators.scoring import Scorer
from profilemill.runtime import create_small_dataframe
from profilemill.sources.feeds import Feed
from profilemill.sources.locations import Location, VersionedOutput
from profilemill.sources.score_table import RememberingScorer
from profilemill.sources.sinks import FolderSink
from profilemill.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    MicroBatch,
    Trigger,
    start_stream,
)

HOURLY_COUNTS_SCHEMA = "hour_start timestamp, messages bigint, accepted bigint, no_id bigint, bad_id bigint, value_bytes bigint"
DAILY_AGREEMENT_SCHEMA = "day date, messages bigint, scored bigint, labelled bigint, mean_probability double, agreement double"

BURST_GAP = timedelta(minutes=30)
_ACTIVITY_SCHEMA = (
    "id string, slot timestamp, first_at timestamp, last_at timestamp, messages bigint"
)


def start_hourly_counts(
    topic: Feed,
    output: Location,
    checkpoint: Location,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain volume and reject counts per UTC hour of `sent_at` in `output`, as `HOURLY_COUNTS_SCHEMA` rows."""
    messages = parse_messages(topic.stream(), ("id",)).select(
        period_start("sent_at", timedelta(hours=1)).alias("hour_start"),
        is_uuid("id").alias("valid"),
        F.coalesce(F.length("msg_value"), F.lit(0)).alias("size"),
    )

    def update_counts(batch: MicroBatch) -> None:
        totals = batch.rows.groupBy("hour_start").agg(
            F.count("*").alias("messages"),
            F.count_if("valid").alias("accepted"),
            F.count_if(F.isnull("valid")).alias("no_id"),
            F.count_if(~F.col("valid")).alias("bad_id"),
            F.sum("size").alias("value_bytes"),
        )
        _merge_batch_metrics(output, batch, totals, {})

    return start_stream(messages, update_counts, checkpoint, trigger, topic)


def start_daily_agreement(
    topic: Feed,
    scorer: Scorer,
    output: Location,
    checkpoint: Location,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain the model's daily mean score and label agreement in `output`, as `DAILY_AGREEMENT_SCHEMA` rows."""
    messages = parse_messages(topic.stream(), ("gender", "picture")).select(
        "msg_offset",
        "picture",
        utc_day("sent_at").alias("day"),
        encode_label("gender").alias("label"),
    )
    matches_label = encode_label("predicted_gender") == F.col("label")
    ratios = {
        "mean_probability": F.try_divide("probability_sum", "scored"),
        "agreement": F.try_divide("agreeing", "labelled"),
    }
    caching_scorer = RememberingScorer.of(scorer, checkpoint)

    def update_agreement(batch: MicroBatch) -> None:
        scores_by_day = caching_scorer.score(batch.rows, "msg_offset").groupBy("day")
        totals = scores_by_day.agg(
            F.count("*").alias("messages"),
            F.count("probability").alias("scored"),
            F.count(matches_label).alias("labelled"),
            F.count_if(matches_label).alias("agreeing"),
            F.sum("probability").alias("probability_sum"),
        )
        _merge_batch_metrics(output, batch, totals, ratios)

    return start_stream(messages, update_agreement, checkpoint, trigger, topic)


def read_metrics(output: Location, schema: str) -> DataFrame:
    """Read a monitor's metrics table as of its latest batch."""
    versions = VersionedOutput(output)
    return (
        versions.latest().read_table(schema)
        if versions.exist()
        else create_small_dataframe(output.spark, [], schema)
    )


def _merge_batch_metrics(
    output: Location, batch: MicroBatch, totals: DataFrame, ratios: Mapping[str, Column]
) -> None:
    """Add a batch's `totals` to the stored metrics exactly once. The first column of `totals` is the period."""
    versions = VersionedOutput(output)
    if versions.latest_label() == batch.label:
        return
    period_col, *metric_cols = totals.columns
    # A new checkpoint reprocesses the topic from the beginning, so batch 0 ignores any stored metrics.
    if batch.number > 0:
        combined_df = totals.unionByName(versions.latest().read_table(totals.schema))
        totals = combined_df.groupBy(period_col).agg(
            *[F.sum(name).alias(name) for name in metric_cols]
        )
    versions.publish(
        lambda staging: staging.write_table(totals.withColumns(dict(ratios))),
        batch.label,
    )


def start_activity_log(
    topic: Feed,
    output: Location,
    checkpoint: Location,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Log each profile's write activity per tumbling window to `output`, for use by `read_bursts`.

    The window duration equals `BURST_GAP`, so all messages in a window belong to the same burst. A profile
    produces one row per window and batch, no matter how often it is written.
    """
    messages = parse_messages(topic.stream(), ("id",)).select("id", "sent_at")
    sink = FolderSink(output)

    def log_activity(batch: MicroBatch) -> None:
        activity = (
            filter_valid_ids(batch.rows)
            .groupBy("id", period_start("sent_at", BURST_GAP).alias("slot"))
            .agg(
                F.min("sent_at").alias("first_at"),
                F.max("sent_at").alias("last_at"),
                F.count("*").alias("messages"),
            )
        )
        sink.append(activity, batch.label)

    return start_stream(messages, log_activity, checkpoint, trigger, topic)


def read_bursts(output: Location) -> DataFrame:
    """Return `id, first_at, last_at, messages` for each session of two or more messages under `BURST_GAP` apart."""
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    ]
    activity = (
        output.read_table(_ACTIVITY_SCHEMA).groupBy("id", "slot").agg(*aggregations)
    )
    profile_window = Window.partitionBy("id").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(profile_window)
    )
    return (
        activity.withColumn("after_pause", gap_micros >= micros(BURST_GAP))
        .withColumn("burst", F.count_if("after_pause").over(profile_window))
        .groupBy("id", "burst")
        .agg(*aggregations)
        .filter("messages > 1")
        .drop("burst")
    )
