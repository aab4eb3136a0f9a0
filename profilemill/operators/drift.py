"""Feature drift between the topic's pictures and the model's training data. Messages need no labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.labels import TRAIN
from profilemill.functions.times import utc_day
from profilemill.operators.examples import (
    label_profiles,
    split_examples,
    filter_usable_examples,
)
from profilemill.operators.messages import parse_messages
from profilemill.operators.pictures import filter_readable
from profilemill.operators.scoring import Scorer
from profilemill.runtime import materialize


def compute_feature_drift(
    profiles: DataFrame, messages: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return each feature's mean and standard deviation per UTC day, its training baseline, and the `shift`.

    Rows are counted per picture first, so the backbone runs once per picture and statistics are weighted by count.
    """
    daily_counts = (
        parse_messages(messages, ("picture",))
        .groupBy(utc_day("sent_at").alias("day"), "picture")
        .count()
    )
    daily_counts = materialize(daily_counts)
    labelled = profiles.filter("gender IS NOT NULL").select("id", "picture", "gender")
    extracted = materialize(
        scorer.describe(
            daily_counts.select("picture").union(labelled.select("picture"))
        )
    )
    examples = split_examples(
        filter_usable_examples(
            label_profiles(labelled, extracted.select("url", "error"))
        )
    )
    train_counts = examples.filter(F.col("split") == TRAIN).groupBy("picture").count()

    features = filter_readable(extracted).selectExpr("url AS picture", "features")
    daily_stats = _compute_feature_stats(daily_counts, features, "day").toDF(
        "day", "channel", "messages", "day_mean", "day_stddev"
    )
    # The baseline has only one row per channel, so it is small enough to broadcast.
    baseline = F.broadcast(
        _compute_feature_stats(train_counts, features).toDF(
            "channel", "train_rows", "train_mean", "train_stddev"
        )
    )
    return daily_stats.join(baseline, "channel", "left").selectExpr(
        *("day", "channel", "messages", "coalesce(train_rows, 0) AS train_rows"),
        *("day_mean", "day_stddev", "train_mean", "train_stddev"),
        "try_divide(day_mean - train_mean, train_stddev) AS shift",
    )


def _compute_feature_stats(
    counts: DataFrame, features: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute the row count, weighted mean and population standard deviation per group and channel."""
    values = counts.join(features, "picture").select(
        *group_cols, "count", F.posexplode("features").alias("channel", "value")
    )
    value = F.col("value").cast("double")
    row_count = F.sum("count")
    mean = F.sum(value * F.col("count")) / row_count
    variance = F.greatest(
        F.sum(value * value * F.col("count")) / row_count - mean * mean, F.lit(0)
    )
    # Force zero for constant features, so the shift is not divided by a floating-point rounding error.
    stddev = F.when(F.min(value) < F.max(value), F.sqrt(variance)).otherwise(0.0)
    return values.groupBy(*group_cols, "channel").agg(row_count, mean, stddev)
