"""Spherical k-means over rows with `word` and a non-zero `vector`.

Initialization depends only on the seed and the words, so the result is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.arrays import (
    to_unit_vectors,
    find_nearest_centroids,
    normalize_rows,
)
from profilemill.operators.sums import Sums, shard_count, sum_partitions
from profilemill.runtime import cached, map_batches

DEFAULT_NUM_CLUSTERS = 16

# Converged when at most this fraction of words would gain more than this much cosine similarity if reassigned.
_REASSIGNMENT_TOLERANCE = 0.005
_GAIN_TOLERANCE = 0.001

_CANDIDATES_PER_CLUSTER = 16
_SAME_DIRECTION_COSINE = 1 - 1e-14


class Clusters(NamedTuple):
    """Words are assigned to the most similar row of `dividers`. `centres` holds the normalized cluster means."""

    dividers: np.ndarray
    centres: np.ndarray


def sample_words(words: DataFrame, size: int, seed: int) -> pa.Table:
    """Return a deterministic sample of at most `size` words."""
    return (
        words.select("word", "vector")
        .orderBy(F.xxhash64(F.lit(seed), "word"), "word")
        .limit(size)
        .toArrow()
    )


def assign_clusters(words: DataFrame, clusters: Clusters) -> DataFrame:
    """Return `word, vector` with the assigned `cluster` and the cosine `similarity` to its centroid."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_unit_vectors(batch)
            labels, _ = find_nearest_centroids(vectors, clusters.dividers)
            similarity = np.vecdot(vectors, clusters.centres[labels])
            yield batch.append_column("cluster", pa.array(labels)).append_column(
                "similarity", pa.array(similarity)
            )

    schema = "word string, vector array<float>, cluster int, similarity double"
    return map_batches(words.select("word", "vector"), assign_batches, schema)


def fit_clusters(
    words: DataFrame, count: int = DEFAULT_NUM_CLUSTERS, seed: int = 0
) -> Clusters:
    """Fit `count` clusters to convergence. Fewer are returned only if there are fewer distinct directions.

    Each unconverged iteration raises the mean cosine similarity by at least a fixed amount, ensuring termination.
    """
    if count < 1:
        raise ValueError("the number of clusters must be positive")
    candidates = to_unit_vectors(
        sample_words(words, count * _CANDIDATES_PER_CLUSTER, seed)
    )
    if not len(candidates):
        return Clusters(candidates, candidates)

    centroids = _init_kmeans_plus_plus(candidates, count, seed)
    fitted = None
    with _repartition_and_cache(words, words.count(), centroids.shape[1]) as (
        cached_words,
        num_partitions,
    ):
        while True:
            filled_centroids = _fill_missing_centroids(cached_words, centroids, count)
            previous = fitted if len(filled_centroids) == len(centroids) else None
            fitted, reassignment_rate = _refine(
                cached_words, num_partitions, filled_centroids, previous
            )
            if previous and reassignment_rate <= _REASSIGNMENT_TOLERANCE:
                return previous
            centroids = fitted.centres


def fit_balanced_centroids(
    words: DataFrame, total: int, count: int, seed: int = 0, iterations: int = 3
) -> np.ndarray:
    """Fit up to `count` centroids that split `total` words roughly evenly, by briefly refining a uniform sample."""
    centroids = np.unique(to_unit_vectors(sample_words(words, count, seed)), axis=0)
    with _repartition_and_cache(words, total, centroids.shape[1]) as (
        cached_words,
        num_partitions,
    ):
        for _ in range(iterations):
            centroids = _refine(cached_words, num_partitions, centroids, None)[
                0
            ].centres
    return centroids


@contextmanager
def _repartition_and_cache(
    words: DataFrame, total: int, dimension: int
) -> Iterator[tuple[DataFrame, int]]:
    num_partitions = shard_count(total, 4 * dimension)
    with cached(
        words.select("word", "vector").repartition(num_partitions, "word")
    ) as cached_words:
        yield cached_words, num_partitions


def _init_kmeans_plus_plus(candidates: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Initialize with k-means++: sample each centroid weighted by its distance to the nearest existing one."""
    rng = np.random.default_rng(seed)
    centroids = [candidates[0]]
    distances = np.full(len(candidates), np.inf)
    while len(centroids) < count:
        distances = np.minimum(
            distances, (_SAME_DIRECTION_COSINE - candidates @ centroids[-1]).clip(min=0)
        )
        if not distances.any():
            break
        centroids.append(
            candidates[rng.choice(len(candidates), p=distances / distances.sum())]
        )
    return np.array(centroids)


def _fill_missing_centroids(
    words: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Add the farthest word vectors as centroids until there are `count` or no new directions remain."""
    while len(centroids) < count:
        farthest = (
            assign_clusters(words, Clusters(centroids, centroids))
            .orderBy("similarity", "word")
            .first()
        )
        if farthest.similarity >= _SAME_DIRECTION_COSINE:
            break
        centroids = np.vstack([centroids, normalize_rows(np.array([farthest.vector]))])
    return centroids


def _refine(
    words: DataFrame,
    num_partitions: int,
    centroids: np.ndarray,
    previous: Clusters | None,
) -> tuple[Clusters, float]:
    """Run one k-means iteration from `centroids`.

    Return the non-empty clusters and the fraction of words whose similarity gain over `previous` exceeds
    `_GAIN_TOLERANCE`.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sums]:
        for batch in batches:
            vectors = to_unit_vectors(batch)
            labels, best_sim = find_nearest_centroids(vectors, centroids)
            prev_sim = (
                np.vecdot(
                    vectors,
                    previous.centres[
                        find_nearest_centroids(vectors, previous.dividers)[0]
                    ],
                )
                if previous
                else best_sim
            )
            yield {
                "totals": np.stack(
                    [np.bincount(labels, axis, len(centroids)) for axis in vectors.T],
                    axis=1,
                ),
                "sizes": np.bincount(labels, minlength=len(centroids)),
                "unsettled": np.count_nonzero(best_sim - prev_sim > _GAIN_TOLERANCE),
            }

    sums = sum_partitions(words.select("vector"), num_partitions, compute_partial_sums)
    non_empty = sums["sizes"] > 0
    return (
        Clusters(centroids[non_empty], normalize_rows(sums["totals"][non_empty])),
        sums["unsettled"] / sums["sizes"].sum(),
    )
