"""Feature hashing of words and word n-grams into sparse count vectors."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_PUNCTUATION = r"[^\pL\pN\pM\s]+"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts, in order. Each run of punctuation is a separate token."""

    texts: int
    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.utf8_split_whitespace(
            pc.replace_substring_regex(texts, _PUNCTUATION, r" \0 ")
        )
        tokens = pc.list_flatten(token_lists).dictionary_encode()
        codes = tokens.indices.to_numpy()
        is_nonempty = (pc.binary_length(tokens.dictionary).to_numpy() > 0)[codes]
        return cls(
            len(texts),
            pc.list_parent_indices(token_lists).to_numpy()[is_nonempty],
            codes[is_nonempty],
            tokens.dictionary,
        )

    def hashes(self, vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
        """Return the hash of each token's entry in `vocabulary`, which must be aligned with `distinct`."""
        vocab_hashes = [
            xxh3_64_intdigest(term, seed)
            for term in vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ]
        return np.array(vocab_hashes, np.uint64)[self.codes]

    def ngrams(self, hashes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each n-gram of `order` tokens that does not cross a text boundary."""
        num_ngrams = max(0, len(hashes) - order + 1)
        ngram_hashes = hashes[:num_ngrams]
        for offset in range(1, order):
            ngram_hashes = (
                ngram_hashes ^ (ngram_hashes >> np.uint64(29))
            ) * _HASH_MULTIPLIER + hashes[offset : offset + num_ngrams]
        in_same_text = self.rows[:num_ngrams] == self.rows[order - 1 :]
        return self.rows[:num_ngrams][in_same_text], ngram_hashes[in_same_text]

    def lengths(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.texts)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with one row per text. Entries are sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, num_rows: int, features: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
    ) -> SparseRows:
        """Count feature occurrences per text. A feature's column index is the top `bits` bits of its hash."""
        flat_indices = [
            rows << bits | (hashes >> np.uint64(64 - bits)).astype(np.int64)
            for rows, hashes in features
        ]
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return cls(
            num_rows, unique_indices >> bits, unique_indices & ((1 << bits) - 1), counts
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values` by row, given one value per stored entry."""
        return np.bincount(self.rows, entry_values, self.height).astype(np.float64)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(self.values * weights[self.columns])

    def as_lists(self) -> dict[str, pa.Array]:
        """Convert the matrix to the Arrow list columns `columns` and `values`."""
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1)).astype(
            np.int32
        )
        arrays = {
            "columns": self.columns.astype(np.int32),
            "values": self.values.astype(np.float32),
        }
        return {
            name: pa.ListArray.from_arrays(offsets, array)
            for name, array in arrays.items()
        }

    @classmethod
    def from_lists(cls, table: pa.RecordBatch | pa.Table) -> SparseRows:
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
        )
        return cls(
            len(table),
            rows,
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("columns", "values")
            ),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
