"""Helpers for processing Arrow vector columns as NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BLOCK_ELEMENTS = 1 << 20


def as_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a column of equal-length, non-null lists to matrix rows. An empty column requires `width`."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), width or len(values) // max(1, len(column)))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def to_unit_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the `vector` column as a matrix of L2-normalized rows."""
    return normalize_rows(as_matrix(batch["vector"]))


def blockwise_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `left @ right.T` as (row offset, block) pairs of a few megabytes each."""
    block_rows = max(1, _MAX_BLOCK_ELEMENTS // max(1, len(right)))
    return (
        (start, left[start : start + block_rows] @ right.T)
        for start in range(0, len(left), block_rows)
    )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index and cosine similarity for each unit vector."""
    indices = np.empty(len(vectors), np.int32)
    for start, similarities in blockwise_dot_products(vectors, centroids):
        indices[start : start + len(similarities)] = similarities.argmax(axis=1)
    return indices, np.vecdot(vectors, centroids[indices])


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `batch_size` rows. The last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, batch_size)
            buffer = table.slice(batch_size).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
