"""Tests for training data preparation: sampling, splitting and shuffling."""

from dataclasses import replace
from hashlib import md5

import numpy as np
import pytest
from profilemill.jobs.validation import cross_validate
from profilemill.operators.examples import (
    shuffled_batches,
    split_examples,
    training_sample,
)
from tests.support.rows import collect_sorted_tuples
from tests.support.truth import GroundTruth


@pytest.fixture(scope="module")
def supplied(data_dir):
    return GroundTruth(data_dir)


def assert_beats_majority_baseline(labels, probabilities):
    labels = np.array(labels)
    assert len(labels) >= 150
    assert (
        np.mean((np.array(probabilities) > 0.5) == labels)
        >= max(labels.mean(), 1 - labels.mean()) + 0.1
    )


def create_sequential_ids(spark, count):
    return spark.range(count).selectExpr("string(id) AS id")


@pytest.mark.parametrize(("rows", "train_rows"), [(150, 120), (7, 5), (1, 0), (0, 0)])
def test_train_validation_split_has_exact_sizes(spark, as_if_large, rows, train_rows):
    split = collect_sorted_tuples(
        split_examples(create_sequential_ids(spark, rows)), "position", "split"
    )
    assert split == [
        (n, "train" if n <= train_rows else "validation") for n in range(1, rows + 1)
    ]


def test_smaller_sample_is_prefix_of_larger_sample(spark):
    small_sample, large_sample = (
        collect_sorted_tuples(
            training_sample(create_sequential_ids(spark, 99), size), "position", "id"
        )
        for size in (5, 20)
    )
    assert small_sample == large_sample[:5]


def test_epoch_shuffles_are_uncorrelated_and_independent_of_partitioning(
    spark, set_conf
):
    def get_shuffled_positions(df):
        return np.array(
            [
                row[2]
                for row in collect_sorted_tuples(
                    shuffled_batches(df), "epoch", "id", "position"
                )
            ]
        ).reshape(40, -1)

    baseline_positions = get_shuffled_positions(create_sequential_ids(spark, 400))
    assert np.abs(np.corrcoef(baseline_positions) - np.eye(40)).max() < 4.5 / np.sqrt(
        400
    )
    set_conf("spark.sql.shuffle.partitions", "13")
    assert np.array_equal(
        baseline_positions,
        get_shuffled_positions(create_sequential_ids(spark, 400).repartition(3)),
    )
