"""Build training examples from stored profiles: sampling, labelling, splitting and batching.

All ordering is based on a hash of the id, so it is independent of the table's physical layout.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilemill.functions.draws import uniform
from profilemill.functions.labels import TRAIN, VALIDATION, encode_label
from profilemill.operators.fitting import BATCH_SIZE, EPOCHS
from profilemill.operators.ordering import with_position
from profilemill.operators.pictures import attach_pictures
from profilemill.runtime import materialize, repartition_small_input

# The training sample size, and the fraction of examples assigned to the training split.
SAMPLE_ROWS = 150
TRAIN_FRACTION = Fraction(4, 5)


def training_sample(profiles: DataFrame, size: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first `size` profiles ordered by the MD5 of their id, with a 1-based `position`.

    A smaller sample is a prefix of a larger one.
    """
    order = [F.md5("id"), F.col("id")]
    return (
        profiles.orderBy(*order)
        .limit(size)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def label_profiles(profiles: DataFrame, pictures: DataFrame) -> DataFrame:
    """Return `id, picture, label`, the joined columns from `pictures`, and `skip_reason` for every profile.

    `pictures` must have `url` and `error`. `skip_reason` is `no_label`, the picture's error, or null.
    """
    labelled = profiles.select("id", "picture", encode_label("gender").alias("label"))
    skip_reason = F.when(F.isnull("label"), "no_label").otherwise(F.col("error"))
    return (
        attach_pictures(labelled, pictures, "id")
        .withColumn("skip_reason", skip_reason)
        .drop("error")
    )


def filter_usable_examples(labelled: DataFrame) -> DataFrame:
    """Return the labelled profiles that have no `skip_reason`."""
    return labelled.filter("skip_reason IS NULL").drop("skip_reason")


def split_examples(
    examples: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add `position` (by MD5 of `id`) and `split`. The first floor(`train_fraction` * n) rows are the training set."""
    hash_prefix = F.conv(F.substring(F.md5("id"), 1, 8), 16, 10).cast("bigint")
    ordered = with_position(
        materialize(examples), hash_prefix / float(1 << 32), [F.md5("id"), "id"]
    )
    is_train = (
        F.col("position") * train_fraction.denominator
        <= F.col("total") * train_fraction.numerator
    )
    return ordered.withColumn(
        "split", F.when(is_train, TRAIN).otherwise(VALIDATION)
    ).drop("total")


def count_splits(profiles: DataFrame, examples: DataFrame) -> DataFrame:
    """Return one row with the profile, example and skipped counts, plus each split's size and positive count."""
    combined = examples.select("split", "label").unionByName(
        profiles.select(), allowMissingColumns=True
    )
    return combined.selectExpr(
        "count_if(split IS NULL) AS profiles",
        "count(split) AS examples",
        "count_if(split IS NULL) - count(split) AS skipped",
        *[
            f"count_if(split = '{split}') AS {split}_rows"
            for split in (TRAIN, VALIDATION)
        ],
        *[
            f"count_if(split = '{split}' AND label = 1) AS {split}_positives"
            for split in (TRAIN, VALIDATION)
        ],
    )


def shuffled_batches(
    df: DataFrame, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Emit each row once per `epoch`, with its `position` in that epoch's shuffle and a 0-based `batch_no`."""
    repeated = repartition_small_input(materialize(df)).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    )
    sort_key = uniform("shuffle", seed, F.col("epoch"), F.col("id"))
    shuffled = with_position(repeated, sort_key, ["id"], groups=["epoch"])
    return shuffled.withColumn(
        "batch_no", F.expr(f"(position - 1) div {batch_size}")
    ).drop("total")
