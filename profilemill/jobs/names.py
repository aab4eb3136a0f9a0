"""Baseline for the image classifier that predicts the label from the first name's word vector."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.functions.labels import TRAIN, encode_label
from profilemill.operators.examples import split_examples
from profilemill.operators.vocabulary import attach_name_vectors
from profilemill.runtime import materialize
from profilemill.sources.locations import Location, VersionedOutput


class NameModel(NamedTuple):
    """A logistic regression model on L2-normalized word vectors."""

    weights: list[float]
    intercept: float

    def probability(self, vector_col: str = "vector") -> Column:
        """Return the probability of label 1 for a column of word vectors."""
        dot_terms = "".join(
            f" + {weight!r}D * {vector_col}[{i}]"
            for i, weight in enumerate(self.weights)
        )
        squared_terms = "".join(
            f" + pow({vector_col}[{i}], 2)" for i in range(len(self.weights))
        )
        logit = (
            F.expr(f"coalesce(try_divide(0{dot_terms}, sqrt(0{squared_terms})), 0)")
            + self.intercept
        )
        return 1 / (1 + F.exp(-logit))


def fit_name_model(train_df: DataFrame) -> NameModel:
    """Fit a model on rows with `name`, `vector` and `label`. Empty input gives a model that always predicts 0.5."""
    # Names are heavily duplicated, so fit on one weighted row per name and label.
    names = train_df.groupBy("name", "label").agg(
        F.first("vector").alias("vector"), F.count("*").alias("weight")
    )
    weighted = materialize(names).withColumn("vector", array_to_vector(F.col("vector")))
    if weighted.isEmpty():
        return NameModel([], 0.0)
    normalized = Normalizer(inputCol="vector", outputCol="features").transform(weighted)
    lr_model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        normalized
    )
    return NameModel(lr_model.coefficients.toArray().tolist(), lr_model.intercept)


def train_name_model(
    profiles: DataFrame, vocabulary: DataFrame, output: Location
) -> DataFrame:
    """Fit and save a model, and return `id, split, label, probability` for every example.

    Examples are the profiles with a non-null gender and an in-vocabulary first name.
    """
    labelled = profiles.filter("gender IS NOT NULL").select(
        "id", "firstname", encode_label("gender").alias("label")
    )
    in_vocabulary = (
        attach_name_vectors(labelled, vocabulary)
        .filter("found")
        .select("id", "name", "label", "vector")
    )
    examples = split_examples(in_vocabulary)
    model = fit_name_model(examples.filter(F.col("split") == TRAIN))
    VersionedOutput(output).publish(
        lambda version: (version / "weights.json").write_json(model._asdict())
    )
    return examples.select(
        "id", "split", "label", model.probability().alias("probability")
    )


def load_name_model(model_dir: Location) -> NameModel:
    """Load the latest model saved to `model_dir` by `train_name_model`."""
    return NameModel(
        **(VersionedOutput(model_dir).latest() / "weights.json").read_json()
    )
