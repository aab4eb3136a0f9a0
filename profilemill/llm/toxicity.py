"""Toxicity severity grading by ordinal regression on markers: words and stems associated with toxic text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import Batches, chunks, with_text_columns
from profilemill.llm.features import SparseRows, TokenizedTexts
from profilemill.llm.labelled import sample_labelled_docs
from profilemill.llm.ordinal import OrdinalModel, fit_ordinal
from profilemill.runtime import cached, map_batches

_HASH_BITS = 40

# Densities are per this many words. It is also added to each text's length as smoothing, so no single word dominates.
_DENSITY_WORDS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity model hyperparameters. `sample_rows` caps the training set size and `markers` the feature count.

    `evidence` is the minimum z-score of a marker's toxic rate against the base rate. Binary labels are
    expanded into `flag_grades` grades above 0.
    """

    sample_rows: int = 50_000
    markers: int = 50_000
    evidence: float = 3.5
    stem_lengths: tuple[int, ...] = (4, 6)
    flag_grades: int = 3
    penalty: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    markers: np.ndarray
    regression: OrdinalModel

    def score(
        self, docs: DataFrame, text_col: str = "text", prefix: str = ""
    ) -> DataFrame:
        """Add `severity` (the expected grade), `toxic_probability` (of a grade above 0) and the median `grade`.

        A document is toxic if its grade is above 0. Every row is scored on its full text, including duplicates;
        null and empty texts have the lowest severity. Output column names start with `prefix` and overwrite
        existing columns of the same name. Scoring requires no shuffle.
        """
        schema = f"{prefix}severity double, {prefix}toxic_probability double, {prefix}grade int"
        return with_text_columns(docs, text_col, self._severities, schema)

    def _severities(self, texts: pa.Array) -> list[np.ndarray]:
        exceedance_probs = self.regression.exceedance(
            marker_densities(texts, self.markers, self.settings)
        )
        return [
            exceedance_probs.sum(axis=1),
            exceedance_probs[:, 0],
            (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32),
        ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model to the grades in `label_col`: 0 for clean, and 1, 2, ... for increasing severity.

    Marker selection and feature extraction run in Spark; only the small feature matrix is collected for fitting.
    If there are no toxic examples, the model classifies every text as non-toxic.
    """
    with cached(
        sample_labelled_docs(docs, labels, label_col, settings.sample_rows)
    ) as sample:
        markers = _find_markers(sample, settings)
        schema = "draw long, label int, columns array<int>, values array<float>"
        examples = (
            map_batches(sample, partial(_examples, markers, settings), schema)
            .toArrow()
            .sort_by("draw")
        )
    features = SparseRows.from_lists(examples)
    grades = np.maximum(examples["label"].to_numpy(), 0)
    if grades.max(initial=0) == 1:
        grades = grades_from_flags(
            grades > 0, features.row_sums(features.values), settings.flag_grades
        )
    return ToxicityModel(
        settings, markers, fit_ordinal(features, grades, len(markers), settings.penalty)
    )


def grades_from_flags(
    flagged: np.ndarray, density: np.ndarray, num_grades: int
) -> np.ndarray:
    """Bin flagged rows into grades 1 to `num_grades` by marker density quantile. Unflagged rows get grade 0."""
    thresholds = np.quantile(density[flagged], np.arange(1, num_grades) / num_grades)
    return np.where(flagged, 1 + np.searchsorted(thresholds, density), 0)


def marker_densities(
    texts: pa.Array, markers: np.ndarray, settings: ToxicitySettings
) -> SparseRows:
    """Return the square root of each marker's density in each text. `markers` must be sorted."""
    words = TokenizedTexts.of(texts)
    counts = _term_counts(words, settings)
    is_marker = np.isin(counts.columns, markers)
    rows = counts.rows[is_marker]
    density = (
        counts.values[is_marker]
        * _DENSITY_WORDS
        / (words.lengths()[rows] + _DENSITY_WORDS)
    )
    return SparseRows(
        words.texts,
        rows,
        np.searchsorted(markers, counts.columns[is_marker]),
        np.sqrt(density),
    )


def _term_counts(words: TokenizedTexts, settings: ToxicitySettings) -> SparseRows:
    lowercased = pc.utf8_lower(words.distinct)
    stems = [
        words.hashes(pc.utf8_slice_codeunits(lowercased, 0, length), length)
        for length in settings.stem_lengths
    ]
    terms = [(words.rows, hashes) for hashes in (words.hashes(lowercased), *stems)]
    return SparseRows.counting(words.texts, terms, _HASH_BITS)


def _find_markers(sample: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Return the sorted hashes of terms whose toxic rate is significantly above the base rate.

    A term's toxic rate must also exceed the base rate by at least `(1 - base_rate) / 3`.
    """
    base_rate = sample.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    partial_counts = map_batches(
        sample,
        partial(_count_document_frequencies, settings),
        "term long, documents long, toxic long",
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    excess_rate = F.col("toxic") / F.col("documents") - base_rate
    z_score = excess_rate * F.sqrt(F.col("documents") / (base_rate * (1 - base_rate)))
    markers = term_stats.filter(
        (F.col("toxic") > 1)
        & (excess_rate >= (1 - base_rate) / 3)
        & (z_score >= settings.evidence)
    )
    top_markers = markers.orderBy(z_score.desc(), "term").limit(settings.markers)
    return np.sort(top_markers.toArrow()["term"].to_numpy())


def _count_document_frequencies(
    settings: ToxicitySettings, batches: Batches
) -> Batches:
    for chunk in chunks(batches, "text"):
        counts = _term_counts(TokenizedTexts.of(chunk["text"]), settings)
        terms, term_indices, doc_counts = np.unique(
            counts.columns, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            term_indices[chunk["label"].to_numpy()[counts.rows] > 0],
            minlength=len(terms),
        )
        yield pa.record_batch(
            {"term": terms, "documents": doc_counts, "toxic": toxic_counts}
        )


def _examples(
    markers: np.ndarray, settings: ToxicitySettings, batches: Batches
) -> Batches:
    for chunk in chunks(batches, "text"):
        features = marker_densities(chunk["text"], markers, settings)
        yield pa.record_batch(
            {"draw": chunk["draw"], "label": chunk["label"], **features.as_lists()}
        )
