"""Conversions between stated genders, binary labels and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positive (1) and negative (0) class names, and the decision threshold for the positive class.
POSITIVE = "male"
NEGATIVE = "female"
THRESHOLD = 0.5

# Dataset split names.
TRAIN = "train"
VALIDATION = "validation"

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep the loss finite.
LOSS_EPSILON = 1e-7


def encode_label(gender: Column | str, positive: str = POSITIVE) -> Column:
    """Encode the positive class (case-insensitive) as 1 and any other string as 0, preserving nulls."""
    return (F.lower(gender) == positive).cast("int")


def predicted_class(
    probability: Column, positive: str = POSITIVE, negative: str = NEGATIVE
) -> Column:
    """Return the predicted class, or null if the probability is null or NaN (which Spark orders above any number)."""
    return F.when(~F.isnan(probability) & (probability >= THRESHOLD), positive).when(
        probability < THRESHOLD, negative
    )


def cross_entropy(label: Column, probability: Column) -> Column:
    """Compute the binary cross-entropy loss for each example."""
    clipped = F.greatest(
        F.least(probability, F.lit(1 - LOSS_EPSILON)), F.lit(LOSS_EPSILON)
    )
    return -F.ln(F.when(label == 1, clipped).otherwise(1 - clipped))
