"""Document quality classifier: logistic regression on hashed word n-grams.

Trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import Batches, chunks, unpack_binary, with_text_columns
from profilemill.llm.features import SparseRows, TokenizedTexts, sigmoid
from profilemill.llm.labelled import sample_labelled_docs
from profilemill.runtime import cached, map_batches

# (pattern, symbol) pairs that map runs of characters to word-shape symbols.
_SHAPE_CLASSES = (
    (r"\p{Lu}\p{Lu}+", "AA"),
    (r"\p{Lu}", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"\pN+", "0"),
)


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters. `sample_rows` caps the labelled sample, and each task trains on `shard_rows` of it."""

    sample_rows: int = 20_000
    shard_rows: int = 4_000
    epochs: int = 4
    hash_bits: int = 18
    longest_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    settings: QualitySettings
    weights: np.ndarray

    def score(
        self, docs: DataFrame, text_column: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add the column `output` with the probability of label 1, using only the full text. Requires no shuffle.

        Every row is scored, including duplicates. Null and empty texts are scored on the bias term alone.
        An existing `output` column is replaced.
        """
        return with_text_columns(
            docs, text_column, self._probabilities, f"`{output}` double"
        )

    def _probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid(ngram_features(texts, self.settings).dot(self.weights))]


def ngram_features(texts: pa.Array, settings: QualitySettings) -> SparseRows:
    """Return one L2-normalised feature vector per text, plus a constant bias feature.

    Features count n-grams of lower-cased words and of word shapes (case, digits, punctuation, and whether
    the word repeats the previous one). Shape features generalise to words not seen in training.
    """
    words = TokenizedTexts.of(texts)
    shapes = words.distinct
    for pattern, symbol in _SHAPE_CLASSES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_hashes = words.hashes(pc.utf8_lower(words.distinct))
    shape_hashes = words.hashes(shapes, seed=1)
    repeat_indices = 1 + np.flatnonzero(
        (word_hashes[1:] == word_hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    )
    shape_hashes[repeat_indices] = ~shape_hashes[repeat_indices]

    orders = range(1, settings.longest_ngram + 1)
    ngrams = [
        words.ngrams(hashes, order)
        for hashes in (word_hashes, shape_hashes)
        for order in orders
    ]
    bias = (np.arange(words.texts), np.zeros(words.texts, np.uint64))
    counts = SparseRows.counting(words.texts, [*ngrams, bias], settings.hash_bits)
    frequencies = counts.values / counts.row_sums(counts.values)[counts.rows]
    return replace(
        counts, values=np.where(counts.columns == 0, 1.0, np.sqrt(frequencies))
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train the classifier on the 0/1 `label_column` of `labels`, joined to `docs` on `doc_id`.

    In each epoch, every shard of the sample runs online updates from the shared optimiser state, and the
    resulting states are averaged. Sharding depends only on the data, so the model is the same on any cluster.
    With no training examples, all texts score 0.5.
    """
    state = np.zeros((2, 1 << settings.hash_bits))
    with cached(
        sample_labelled_docs(docs, labels, label_column, settings.sample_rows)
    ) as sample:
        if num_shards := math.ceil(sample.count() / settings.shard_rows):
            sharded = sample.repartitionById(
                num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
            )
            examples = map_batches(
                sharded.sortWithinPartitions("draw"),
                partial(_examples, settings),
                "label int, columns array<int>, values array<float>",
            )
            with cached(examples):
                for _ in range(settings.epochs):
                    shard_states = map_batches(
                        examples, partial(_train_shard, settings, state), "state binary"
                    ).toArrow()
                    state = (
                        unpack_binary(shard_states["state"], np.float64)[0]
                        .reshape(-1, *state.shape)
                        .mean(axis=0)
                    )
    return QualityModel(settings, leader(*state, settings))


def leader(
    linear_terms: np.ndarray, grad_sq_sums: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss, from the FTRL accumulators."""
    soft_thresholded = np.sign(linear_terms) * np.maximum(
        np.abs(linear_terms) - settings.l1, 0
    )
    return -soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq_sums)) / settings.alpha + settings.l2
    )


def _examples(settings: QualitySettings, batches: Batches) -> Batches:
    for chunk in chunks(batches, "text"):
        yield pa.record_batch(
            {
                "label": chunk["label"],
                **ngram_features(chunk["text"], settings).as_lists(),
            }
        )


def _train_shard(
    settings: QualitySettings, state: np.ndarray, batches: Batches
) -> Batches:
    state = state.copy()
    for batch in batches:
        features = SparseRows.from_lists(batch)
        row_offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        for (start, end), label in zip(
            pairwise(row_offsets), batch["label"].to_numpy() > 0
        ):
            columns = features.columns[start:end]
            values = features.values[start:end]
            linear_terms, grad_sq_sums = state[:, columns]
            weights = leader(linear_terms, grad_sq_sums, settings)
            gradient = (sigmoid(weights @ values) - label) * values
            new_grad_sq_sums = grad_sq_sums + gradient**2
            sigma = (np.sqrt(new_grad_sq_sums) - np.sqrt(grad_sq_sums)) / settings.alpha
            state[:, columns] = (
                linear_terms + gradient - sigma * weights,
                new_grad_sq_sums,
            )
    yield pa.record_batch({"state": [state.tobytes()]})
