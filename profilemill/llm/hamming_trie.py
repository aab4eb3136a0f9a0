"""Hamming-distance self-join of 64-bit fingerprints by pairwise traversal of a binary trie.

Node pairs are traversed together and pruned once the Hamming distance between their prefixes exceeds `budget`.
By the pigeonhole principle, two fingerprints within distance b match exactly on at least one of b + 1 bit bands.
Each band therefore gets its own trie, with that band rotated into the most significant bits as an exact-match
prefix; the subtries below it are independent. Node pairs too large for one task are expanded with Spark joins,
and the rest are traversed locally within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import Batches, run_bounds, rebatch_by_group
from profilemill.operators.components import label_local_components
from profilemill.operators.skew import lookup_join
from profilemill.runtime import map_batches, materialize

# A node pair is traversed within one task if neither node has more than this many fingerprints.
MAX_NODE_ROWS = 1 << 17

_PAIR_COLUMNS = ["trie", "depth", "a", "b"]
_LEVELS_PER_JOIN = 4
_KEY_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 15


def find_spanning_edges(
    fingerprints: DataFrame, budget: int, max_node_rows: int = MAX_NODE_ROWS
) -> DataFrame:
    """Return edges `a, b` that span the connected components of the distinct `fingerprint` values.

    Two fingerprints are adjacent if their Hamming distance is at most `budget`. Each task merges its matches and
    emits one edge per fingerprint, so the output stays linear in size even for dense clusters.
    """
    if not 0 <= budget < 64:
        raise ValueError("the budget must be between 0 and 63 bits")
    band_bits = 64 // (budget + 1)
    rotations = [
        _rotate_left(F.col("fingerprint"), trie * band_bits)
        for trie in range(budget + 1)
    ]
    keys = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*rotations)).alias("trie", "key")
    )
    level_dfs = (
        df.select(*_PAIR_COLUMNS, "side", "key", "fingerprint")
        for df in _descend(keys, band_bits, budget, max_node_rows)
    )
    pair_keys = reduce(DataFrame.union, level_dfs).repartition(*_PAIR_COLUMNS)
    # Sort negative keys last to get unsigned order.
    pair_keys = pair_keys.sortWithinPartitions(
        *_PAIR_COLUMNS, "side", F.col("key") < 0, "key"
    )
    return map_batches(
        pair_keys, partial(_traverse_node_pairs, band_bits, budget), "a long, b long"
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(
        F.shiftrightunsigned(value, (64 - bits) % 64)
    )


def _with_node_at_depth(keys: DataFrame, depth: int) -> DataFrame:
    return keys.withColumns(
        {"depth": F.lit(depth), "node": F.shiftrightunsigned("key", 64 - depth)}
    )


def _descend(
    keys: DataFrame, depth: int, budget: int, max_node_rows: int
) -> Iterator[DataFrame]:
    """Yield the keys under each node pair `a, b` that fits in one task, tagged with their `side` of the pair."""
    keys = _with_node_at_depth(keys, depth)
    large_nodes = materialize(
        keys.groupBy("trie", "node").count().filter(F.col("count") > max_node_rows)
    )
    self_pair_columns = {"a": F.col("node"), "b": F.col("node"), "side": F.lit(0)}
    if large_nodes.isEmpty():
        yield keys.withColumns(self_pair_columns)
        return
    keys_with_counts = materialize(
        lookup_join(keys, large_nodes, ["trie", "node"], "key")
    )
    yield keys_with_counts.filter("count IS NULL").withColumns(self_pair_columns)

    keys = keys_with_counts.filter("count IS NOT NULL").drop("count")
    pairs = large_nodes.withColumns(self_pair_columns)
    while not pairs.isEmpty():
        levels = min(_LEVELS_PER_JOIN, 64 - depth)
        depth += levels
        keys = _with_node_at_depth(keys, depth)
        pairs = materialize(
            _expand_node_pairs(
                pairs, keys.groupBy("trie", "node").count(), levels, budget
            )
        )
        pair_nodes = F.posexplode(F.array_distinct(F.array("a", "b"))).alias(
            "side", "node"
        )
        small_pairs = pairs.filter(F.col("size") <= max_node_rows).select(
            "trie", "a", "b", pair_nodes
        )
        yield lookup_join(keys, small_pairs, ["trie", "node"], "key", "inner")
        pairs = pairs.filter(F.col("size") > max_node_rows)


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, levels: int, budget: int
) -> DataFrame:
    """Return the descendant pairs `levels` deeper that are within `budget` bits, with the larger node's `size`."""
    pairs = pairs.selectExpr("trie", "a AS above_a", "b AS above_b")
    for side in "ab":
        side_children = children.selectExpr(
            "trie",
            f"node >>> {levels} AS above_{side}",
            f"node AS {side}",
            f"count AS in_{side}",
        )
        pairs = pairs.join(side_children, ["trie", f"above_{side}"])
    candidates = pairs.filter(
        f"(above_a != above_b OR a <= b) AND bit_count(a ^ b) <= {budget}"
    )
    return candidates.selectExpr("trie", "a", "b", "greatest(in_a, in_b) AS size")


def _traverse_node_pairs(depth: int, budget: int, batches: Batches) -> Batches:
    def find_pair_bounds(table: pa.RecordBatch | pa.Table) -> np.ndarray:
        return reduce(
            np.union1d, (run_bounds(table[name].to_numpy()) for name in _PAIR_COLUMNS)
        )

    for table in rebatch_by_group(
        batches, lambda batch: find_pair_bounds(batch)[1:-1], _KEY_BATCH_SIZE
    ):
        bounds = find_pair_bounds(table)
        start, end = bounds[:-1], bounds[1:]
        middle = end - np.add.reduceat(table["side"].to_numpy(), start)
        pairs = np.stack(
            [
                start,
                middle,
                np.where(middle < end, middle, start),
                end,
                np.zeros_like(start),
            ]
        )
        roots = find_key_components(
            table["key"].to_numpy().view(np.uint64), pairs, depth, budget
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        fingerprints = table["fingerprint"].to_numpy()
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def find_key_components(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Return the smallest index in each key's connected component, using matches within the given node pairs.

    A node is a range of sorted, distinct keys that share a `depth`-bit prefix. The five rows of `pairs` hold the
    start and end of one node, the start and end of the same or a later node, and their prefix Hamming distance.
    """
    adjacent_xor = keys[1:] ^ keys[:-1]

    @cache
    def find_branch_points(bit: int) -> np.ndarray:
        return np.append(1 + np.flatnonzero(adjacent_xor >> bit == 1), len(keys))

    def find_split(start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
        branch_point = find_branch_points(bit)[
            np.searchsorted(find_branch_points(bit), start, "right")
        ]
        return np.where(keys[start] >> bit & 1, start, np.minimum(branch_point, end))

    components = _DisjointSets(len(keys))
    stack = [(63 - depth, pairs)]
    while stack:
        bit, pairs = stack.pop()
        pairs = pairs[:, ~components.already_joined(*pairs[:4])]
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[a] ^ keys[b]) <= budget
        components.link(a[is_match], b[is_match])
        if is_leaf_pair.all():
            continue

        a, a_end, b, b_end, distances = pairs[:, ~is_leaf_pair]
        a_split = find_split(a, a_end, bit)
        b_split = find_split(b, b_end, bit)
        same_bit_pairs = [
            [a, a_split, b, b_split, distances],
            [a_split, a_end, b_split, b_end, distances],
        ]
        different_bit_pairs = [
            [a, a_split, b_split, b_end, distances + 1],
            [a_split, a_end, b, b_split, distances + 1],
        ]
        children = np.concatenate([*same_bit_pairs, *different_bit_pairs], axis=1)
        children = children[
            :,
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
            & (children[4] <= budget),
        ]
        batch_starts = reversed(range(0, children.shape[1], _PAIR_BATCH_SIZE))
        stack += [
            (bit - 1, children[:, start : start + _PAIR_BATCH_SIZE].astype(np.int32))
            for start in batch_starts
        ]
    return components.merged()


class _DisjointSets:
    """Union-find over key indices. Unions are buffered and applied in bulk, so connectivity checks may be stale."""

    def __init__(self, size: int):
        self._roots = self._runs = np.arange(size)
        self._links = [np.empty((2, 0), np.int64)]
        self._waiting = 0

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self._links.append(np.stack([a, b]))
            self._waiting += len(a)
        if self._waiting > len(self._roots):
            self.merged()

    def merged(self) -> np.ndarray:
        root_edges = self._roots[np.concatenate(self._links, axis=1)]
        self._roots = label_local_components(*root_edges, len(self._roots))[self._roots]
        self._runs = np.cumsum(np.diff(self._roots, prepend=0) != 0)
        self._links, self._waiting = self._links[:1], 0
        return self._roots

    def already_joined(
        self,
        a_start: np.ndarray,
        a_end: np.ndarray,
        b_start: np.ndarray,
        b_end: np.ndarray,
    ) -> np.ndarray:
        """Check whether all keys in both ranges share one component, making further edges between them redundant."""
        is_uniform = (self._runs[a_start] == self._runs[a_end - 1]) & (
            self._runs[b_start] == self._runs[b_end - 1]
        )
        return is_uniform & (self._roots[a_start] == self._roots[b_start])
