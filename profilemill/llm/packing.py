"""Pack documents into training sequences with hierarchical best-fit bin packing, splitting only oversized ones."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import (
    Batches,
    chunks,
    select_ids_and_texts,
    lengths_to_offsets,
)
from profilemill.llm.running_totals import with_running_total
from profilemill.llm.tokenizing import TOKENIZER_CHUNK_BYTES, DocumentTokenizer
from profilemill.operators.skew import lookup_join
from profilemill.runtime import map_batches, materialize

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def split_into_pieces(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Tokenize and split documents, returning `doc_id, piece, start, length, ids_crc32`, plus `ids` if `keep_ids`.

    A document longer than `capacity` is split into pieces of `capacity` tokens; only the first may be shorter.
    A null or empty text yields just the end token. Each row is treated as a document, even if its id is null
    or duplicated. Other columns are ignored.
    """
    schema = _PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    return map_batches(
        select_ids_and_texts(docs),
        partial(_tokenize_and_split, tokenizer, capacity, keep_ids),
        schema,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = 100_000,
    min_fill_ratio: float = 0.98,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence. Token ids are dropped.

    Pieces are distributed round-robin by length, so all groups have a similar length distribution and pack about
    as tightly as a global pass would. Each group runs best-fit and emits the bins that reach `min_fill_ratio`.
    The remaining bins are merged in a tree, where the open bins of several groups become the items of the next
    best-fit round. No task holds more than `group_pieces` pieces: merging stops at the root, or when combining
    the open bins of two groups would exceed that limit.

    Ties are broken on the piece columns, so the result does not depend on the partitioning.
    """
    sort_keys = [F.desc("length"), "doc_id", "piece", "ids_crc32"]
    ranked, num_pieces = with_running_total(
        materialize(pieces.select(*PIECE_COLUMNS)), sort_keys, F.lit(1), "sequence_id"
    )
    num_groups = max(1, math.ceil(num_pieces / group_pieces))
    bins = ranked.selectExpr(
        "*", "0L AS offset", "false AS closed", f"sequence_id % {num_groups} AS node"
    )

    def pack_node(node: pa.Table) -> pa.Table:
        return _merge_bins(node, capacity, min_fill_ratio)

    closed_bins = []
    while True:
        bins = bins.groupBy("node").applyInArrow(pack_node, bins.schema.simpleString())
        if num_groups == 1:
            break
        bins = materialize(bins)
        max_open_pieces = (
            bins.filter("NOT closed")
            .groupBy("node")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if not max_open_pieces or (fan_in := group_pieces // max_open_pieces) < 2:
            break
        closed_bins.append(bins.filter("closed"))
        bins = bins.filter("NOT closed").withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )
        num_groups = math.ceil(num_groups / fan_in)
    return reduce(DataFrame.union, closed_bins, bins).drop("closed", "node")


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join the output of `pack_pieces` to the token ids in `pieces`, returning `sequence_id, ids, offsets`.

    `offsets` holds the start position of each piece, for masking attention between documents.
    """
    join_key = F.to_json(F.struct(*PIECE_COLUMNS)).alias("key")
    token_lookup = materialize(pieces.select(join_key, "ids").dropDuplicates(["key"]))
    joined = lookup_join(
        placements.select(join_key, "sequence_id", "offset"),
        token_lookup,
        ["key"],
        "sequence_id",
        "inner",
    )
    grouped = joined.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, largest first, in the fullest bin that fits it.

    Returns each item's bin id (the index of the first item in that bin) and its offset within the bin.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space.
    free_space_mask = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def _merge_bins(node: pa.Table, capacity: int, min_fill_ratio: float) -> pa.Table:
    """Run one best-fit round, treating pieces that share a `sequence_id` as a single item."""
    sequence_ids, item_indices = np.unique(
        node["sequence_id"].to_numpy(), return_inverse=True
    )
    sizes = np.bincount(item_indices, node["length"].to_numpy()).astype(np.int64)
    if sizes.max() > capacity:
        raise ValueError(
            f"a piece of {sizes.max()} tokens does not fit into {capacity}"
        )
    bin_ids, item_offsets = best_fit_decreasing(sizes, capacity)
    updated_columns = {
        "sequence_id": sequence_ids[bin_ids][item_indices],
        "offset": node["offset"].to_numpy() + item_offsets[item_indices],
        "closed": (np.bincount(bin_ids, sizes) >= min_fill_ratio * capacity)[bin_ids][
            item_indices
        ],
    }
    return pa.table(
        {name: updated_columns.get(name, node[name]) for name in node.column_names}
    )


def _tokenize_and_split(
    tokenizer: DocumentTokenizer, capacity: int, keep_ids: bool, batches: Batches
) -> Batches:
    for chunk in chunks(batches, "text", TOKENIZER_CHUNK_BYTES):
        token_ids, offsets = tokenizer.encode(chunk["text"])
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        bounds = np.concatenate(
            [
                [0],
                offsets[doc_indices + 1]
                - capacity * (piece_counts[doc_indices] - 1 - piece_indices),
            ]
        )
        columns = {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_indices],
            "length": np.diff(bounds),
            "ids_crc32": np.array(
                [zlib.crc32(token_ids[start:end]) for start, end in pairwise(bounds)],
                np.int64,
            ),
        }
        if keep_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                bounds.astype(np.int32), token_ids.view(np.int32)
            )
        yield pa.record_batch(columns)
