"""Utilities for moving text and packed numeric data between Spark, Arrow and NumPy in bounded-size batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profilemill.runtime import (
    PARSE_TASK_BYTES,
    ship_package,
    repartition_small_input,
    make_unique_column_name,
)

Batches = Iterable[pa.RecordBatch]
TextMetricsFn = Callable[[pa.Array], Sequence[np.ndarray]]

# Bytes of text a task processes at a time. Intermediate arrays use roughly 30x this much memory.
CHUNK_BYTES = 1 << 20


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, repartitioning small inputs to use all cores."""
    df = repartition_small_input(docs.select("doc_id", "text"), PARSE_TASK_BYTES)
    return df.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def chunks(batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of up to `chunk_bytes` bytes of `column`, exceeding the limit by at most one row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_bounds(row_offsets // chunk_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches,
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
    target_rows: int,
) -> Iterator[pa.Table]:
    """Rebatch into tables of about `target_rows` rows, splitting only at indices returned by `find_group_starts`."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in batches:
        if (
            buffered_rows + len(batch) > target_rows
            and len(starts := find_group_starts(batch))
            and buffered_rows + starts[-1]
        ):
            yield pa.Table.from_batches([*buffer, batch.slice(0, starts[-1])])
            buffer = []
            buffered_rows = 0
            batch = batch.slice(starts[-1])
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null string or binary column into a flat `dtype` array and its row offsets."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column, using `offsets` as the row boundaries."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary(
    parts: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Build a binary column where row i concatenates the `parts` at `indices[offsets[i] : offsets[i + 1]]`."""
    values, part_offsets = unpack_binary(parts.take(indices))
    return pack_binary(values, part_offsets[offsets])


def with_text_columns(
    docs: DataFrame, text_column: str, metrics_fn: TextMetricsFn, schema: str
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `metrics_fn` to chunks of `text_column`.

    Only the text column is sent to Python, so other columns can have any type and pass through unchanged.
    """
    metrics_schema = StructType.fromDDL(schema)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(
                    metrics_fn(chunk["text"]), metrics_schema.names
                )
                for chunk in text_chunks
            ]
        )

    ship_package(docs.sparkSession)
    # Mark the UDF as nondeterministic so that filtering on its result does not evaluate it twice.
    metrics_udf = F.arrow_udf(compute_metrics, metrics_schema).asNondeterministic()
    temp_column = make_unique_column_name(docs, "measured")
    df = repartition_small_input(docs, PARSE_TASK_BYTES).withColumn(
        temp_column, metrics_udf(sanitize_text(text_column))
    )
    return df.withColumns(
        {name: F.col(temp_column)[name] for name in metrics_schema.names}
    ).drop(temp_column)
