"""K-fold cross-validation grouped by image, to measure classifier performance on unseen images."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.labels import TRAIN
from profilemill.jobs.training import TrainingSet
from profilemill.operators.fitting import TrainingSettings, fit_head
from profilemill.operators.metrics import compute_loss_and_accuracy
from profilemill.operators.scoring import apply_head
from profilemill.runtime import materialize
from profilemill.sources.locations import Location, VersionedOutput

NUM_FOLDS = 5


def cross_validate(
    training_set: TrainingSet,
    output: Location,
    settings: TrainingSettings,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return out-of-fold predictions for every example as `id, fold, label, probability`.

    Folds are assigned by hashing the image URL, so no image leaks between training and held-out data. The
    probability is null if all other folds are empty. Writes these rows to `output` as `scores`, along with per-fold
    and overall (null fold) `metrics`. Features are extracted once and the heads are fitted concurrently.
    """
    fold_col = (
        F.conv(F.substring(F.md5("picture"), 1, 8), 16, 10).cast("long") % num_folds
    ).cast("int")
    examples = materialize(
        training_set.plain().select("id", fold_col.alias("fold"), "label", "features")
    )
    non_empty_folds = [row.fold for row in examples.select("fold").distinct().collect()]

    def score_held_out_fold(fold_id: int) -> DataFrame:
        train_df = examples.filter(F.col("fold") != fold_id).withColumn(
            "split", F.lit(TRAIN)
        )
        head, _ = fit_head(train_df, training_set.model.head.inputs, settings)
        return apply_head(examples.filter(F.col("fold") == fold_id), head)

    if len(non_empty_folds) < 2:
        scores = examples.selectExpr(
            "id", "fold", "label", "double(NULL) AS probability"
        )
    else:
        with ThreadPoolExecutor(min(len(non_empty_folds), NUM_FOLDS)) as pool:
            scores = reduce(
                DataFrame.union, pool.map(score_held_out_fold, non_empty_folds)
            )

    def write_version(version: Location) -> None:
        (version / "scores").write_table(scores)
        scored = (
            (version / "scores")
            .read_table(scores.schema)
            .filter("probability IS NOT NULL")
        )
        with_overall_fold = scored.withColumn(
            "fold", F.expr("explode(array(fold, NULL))")
        )
        (version / "metrics").write_table(
            compute_loss_and_accuracy(with_overall_fold, by="fold")
        )

    return (VersionedOutput(output).publish(write_version) / "scores").read_table(
        scores.schema
    )
