"""Binary classification metrics over DataFrames with a 0/1 `label` and a predicted `probability`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilemill.functions.labels import THRESHOLD, cross_entropy
from profilemill.operators.ordering import compute_range_boundaries, with_slice
from profilemill.runtime import materialize

_CLASS_COUNTS = ("count_if(label = 1) AS positives", "count_if(label = 0) AS negatives")


def compute_loss_and_accuracy(predictions: DataFrame, by: str) -> DataFrame:
    """Return `examples, loss, accuracy` per group. As in training, only probabilities above 0.5 count as positive."""
    label = F.col("label")
    probability = F.col("probability")
    return predictions.groupBy(by).agg(
        F.count("*").alias("examples"),
        F.avg(cross_entropy(label, probability)).alias("loss"),
        F.avg(((probability > THRESHOLD) == (label == 1)).cast("int")).alias(
            "accuracy"
        ),
    )


def compute_confusion_matrix(predictions: DataFrame, by: str) -> DataFrame:
    """Return `examples`, the four confusion matrix counts and `accuracy` per group."""
    actual = F.col("label") == 1
    predicted = F.col("probability") >= THRESHOLD
    counts = predictions.groupBy(by).agg(
        F.count("*").alias("examples"),
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
    )
    return counts.withColumn(
        "accuracy", F.expr("(true_positives + true_negatives) / examples")
    )


def compute_precision_recall(predictions: DataFrame) -> DataFrame:
    """Return counts, precision and recall at each `threshold_pct` from 0 to 100, using a 101-bin histogram."""
    threshold_pct = (
        F.floor(F.col("probability") * 100).cast("int").alias("threshold_pct")
    )
    thresholds = predictions.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    binned = predictions.select(threshold_pct, "label").unionByName(
        thresholds, allowMissingColumns=True
    )
    histogram = binned.groupBy("threshold_pct").agg(*map(F.expr, _CLASS_COUNTS))
    counts = histogram.selectExpr(
        "threshold_pct",
        "sum(positives) OVER () AS positives",
        "sum(negatives) OVER () AS negatives",
        "sum(positives) OVER (ORDER BY threshold_pct DESC) AS true_positives",
        "sum(negatives) OVER (ORDER BY threshold_pct DESC) AS false_positives",
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, positives) AS recall",
    )


def compute_roc_auc(predictions: DataFrame, by: str) -> DataFrame:
    """Compute the exact ROC AUC per group, returning `positives, negatives, auc`.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half. Instead of
    generating the pairs, two cumulative sums count the negatives scored below each positive: one within its
    probability slice and one across slices.
    """
    score_counts = materialize(
        predictions.groupBy(by, "probability").agg(*map(F.expr, _CLASS_COUNTS))
    )

    def aggregate_counts(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        negatives_below = F.sum("negatives").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - F.col("negatives")
        df = df.withColumn(
            "wins", F.col("wins") + negatives_below.cast("double") * F.col("positives")
        )
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
        )

    sliced = with_slice(
        score_counts,
        "probability",
        compute_range_boundaries(score_counts, "probability"),
    )
    with_tie_credit = sliced.withColumn("wins", F.expr("positives / 2 * negatives"))
    totals = aggregate_counts(
        aggregate_counts(with_tie_credit, [by, "slice"], "probability"), [by], "slice"
    )
    return totals.selectExpr(
        by,
        "positives",
        "negatives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )
