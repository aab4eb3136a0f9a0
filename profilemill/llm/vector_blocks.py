"""Shared vector search utilities: vector validation and iterative top-k search over blocks of vectors.

Each query carries a threshold (`bar_cost`, `bar_id`), the cost and id of its current k-th best result. A block
returns only candidates that beat this threshold. Lower costs are better, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilemill.functions.arrays import rebatch
from profilemill.llm.batches import Batches, pack_binary, run_bounds, unpack_binary
from profilemill.runtime import map_batches, materialize, task_count

# Takes a block's vectors and returns a function that runs a batch of queries against them.
BlockSearch = Callable[[pa.Table], Callable[[pa.Table], pa.RecordBatch]]

_QUERY_BATCH_SIZE = 512


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id, vector`, dropping null ids, null vectors and vectors with a null or non-finite component.

    Rows are deduplicated by id, keeping the first vector in sort order.
    """
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return (
        vectors.filter(F.isnotnull("id") & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to `max_rows` rows, selected and ordered by a hash of their id."""
    return vectors.orderBy(F.xxhash64("id")).limit(max_rows).toArrow()


@dataclass(frozen=True)
class VectorFormat:
    """Binary serialization format for vectors: `width` values of type `dtype`. Shorter vectors are zero-padded."""

    width: int
    dtype: str

    def from_lists(self, lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(lists), self.width), self.dtype)
        mask = np.arange(self.width) < pc.list_value_length(lists).to_numpy()[:, None]
        matrix[mask] = pc.list_flatten(lists).to_numpy()
        return matrix

    def pack(self, matrix: np.ndarray) -> pa.Array:
        return pack_binary(matrix, self.width * np.arange(len(matrix) + 1))

    def unpack(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return unpack_binary(column, self.dtype)[0].reshape(-1, self.width)


class TopKBuffer:
    """Top-k candidates for each query in a batch. All slots are initialized to the query's threshold."""

    def __init__(self, queries: pa.Table, k: int, worst_cost: float):
        self._query_ids = queries["id"].to_numpy()
        self._worst = worst_cost
        self._bar = queries["bar_cost"].fill_null(worst_cost).to_numpy()[:, None]
        self._bar_id = (
            queries["bar_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[:, None]
        )
        self._costs, self._ids = self._bar.repeat(k, axis=1), self._bar_id.repeat(
            k, axis=1
        )

    def bars(self) -> np.ndarray:
        return self._costs[:, -1]

    def offer(self, rows: np.ndarray, costs: np.ndarray, ids: np.ndarray) -> None:
        """Update the queries at indices `rows` with candidate `ids` and their cost matrix, excluding self-matches."""
        k = self._costs.shape[1]
        kth_cost = self._costs[rows, -1:]
        kth_id = self._ids[rows, -1:]
        is_better = ((costs < kth_cost) | (costs == kth_cost) & (ids < kth_id)) & (
            ids != self._query_ids[rows, None]
        )
        if np.count_nonzero(is_better) > 2 * k * len(rows):
            is_better &= (
                costs
                <= np.partition(np.where(is_better, costs, self._worst), k - 1, axis=1)[
                    :, k - 1 : k
                ]
            )
        row, column = np.nonzero(is_better)
        query_indices = np.concatenate([np.arange(len(rows)).repeat(k), row])
        all_costs = np.concatenate([self._costs[rows].ravel(), costs[row, column]])
        all_ids = np.concatenate([self._ids[rows].ravel(), ids[column]])
        order = np.lexsort((all_ids, all_costs, query_indices))
        top_k = order[run_bounds(query_indices[order])[:-1, None] + np.arange(k)]
        self._costs[rows], self._ids[rows] = all_costs[top_k], all_ids[top_k]

    def news(self) -> pa.RecordBatch:
        """Return `query_id, vec_id, cost` for the candidates that beat the initial threshold."""
        row, slot = np.nonzero((self._costs != self._bar) | (self._ids != self._bar_id))
        return pa.record_batch(
            {
                "query_id": self._query_ids[row],
                "vec_id": self._ids[row, slot],
                "cost": self._costs[row, slot],
            }
        )


@dataclass
class IterativeTopKSearch:
    """Running top-k results for every query, stored in `found` as `query_id, rank, vec_id, cost`."""

    k: int
    cost_type: str
    found: DataFrame | None = None

    def with_bars(self, queries: DataFrame) -> DataFrame:
        """Add the threshold columns `bar_cost, bar_id`, which are null until a query has k results."""
        if self.found is None:
            return queries.selectExpr(
                "*",
                f"CAST(NULL AS {self.cost_type}) AS bar_cost",
                "bigint(NULL) AS bar_id",
            )
        kth_best = self.found.filter(F.col("rank") == self.k)
        return queries.join(
            kth_best.selectExpr(
                "query_id AS id", "cost AS bar_cost", "vec_id AS bar_id"
            ),
            "id",
            "left",
        )

    def visit(
        self, vectors: DataFrame, queries: DataFrame, search: BlockSearch
    ) -> None:
        """Co-partition both inputs by `block` and search. A task loads one block at a time and streams its queries."""
        tagged = vectors.withColumn("visits", F.lit(0)), queries.withColumn(
            "visits", F.lit(1)
        )
        df = tagged[0].unionByName(tagged[1], allowMissingColumns=True)
        df = df.repartition(task_count(df.sparkSession), "block").sortWithinPartitions(
            "block", "visits"
        )
        self.add(
            map_batches(df, partial(_run_block_queries, search), self.answer_schema())
        )

    def answer_schema(self) -> str:
        return f"query_id long, vec_id long, cost {self.cost_type}"

    def add(self, results: DataFrame) -> None:
        """Merge and deduplicate results. Each task keeps only its local top k per query before the shuffle."""
        if self.found is not None:
            results = results.unionByName(self.found.drop("rank"))
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy("cost", "vec_id")
        )
        ranked = results.select("query_id", rank.alias("rank"), "vec_id", "cost")
        self.found = materialize(ranked.filter(F.col("rank") <= self.k).distinct())


def _run_block_queries(search: BlockSearch, batches: Batches) -> Batches:
    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.union1d(
                *(run_bounds(batch[name].to_numpy()) for name in ("block", "visits"))
            )
            yield from (batch[start:end] for start, end in pairwise(bounds))

    loaded_block = query_fn = None
    for (block, is_query), runs in groupby(
        iter_runs(), lambda run: (run["block"][0].as_py(), run["visits"][0].as_py())
    ):
        if not is_query:
            loaded_block = block
            query_fn = search(pa.Table.from_batches(runs))
        elif block == loaded_block:
            yield from map(query_fn, rebatch(runs, _QUERY_BATCH_SIZE))
