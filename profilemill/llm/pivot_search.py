"""Exact top-k inner product search over integer vectors, indexed by nearest pivot and distance to it.

An extra coordinate lifts all vectors onto a sphere, where a higher inner product means a smaller Euclidean
distance (Bachrach et al., 2014). The current k-th best product then defines a search radius around the query,
and the triangle inequality prunes every pivot annulus that lies outside it (Jagadish et al., 2005).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilemill.functions.arrays import rebatch
from profilemill.llm.batches import Batches, lengths_to_offsets
from profilemill.llm.vector_blocks import (
    TopKBuffer,
    IterativeTopKSearch,
    VectorFormat,
    sample_vectors,
    select_valid_vectors,
)
from profilemill.runtime import map_batches, materialize, create_small_dataframe

_MAX_COST = np.iinfo(np.int64).max
_SAMPLE_PER_PIVOT = 32
_BATCH_ROWS = 1024

# Each round increases the search depth in a query's ordered block list by this factor.
_GROWTH_FACTOR = 64

# Bounds are computed in floating point, so they are widened by this fraction of the norms involved.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotSettings:
    """Tuning parameters for the pivot index. None of them affects the search results.

    The index has one pivot per `pivot_rows` vectors, up to `max_pivots`, fitted on 32 sampled vectors per pivot.
    A pivot with more than `block_rows` vectors is hash-partitioned into several blocks.
    """

    pivot_rows: int = 2048
    max_pivots: int = 2048
    block_rows: int = 16_384
    annulus_rows: int = 512


def quantize(vector_column: str, scale: float) -> Column:
    """Quantize each component to floor(scale * x). Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        return F.when(
            F.abs(value.cast("double")) < float("inf"),
            F.floor(value.cast("double") * scale),
        )

    return F.transform(vector_column, quantize_component)


@dataclass(frozen=True)
class _LiftedSpace:
    """The lifted vector space, defined by the maximum squared norm of the indexed vectors, and its pivots."""

    format: VectorFormat
    squared_radius: float
    pivots: np.ndarray

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.zeros(len(vectors))])

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        points = self.lift_queries(vectors)
        points[:, -1] = np.sqrt(
            np.maximum(self.squared_radius - np.vecdot(points, points), 0)
        )
        return points

    def reach(self, points: np.ndarray, cost_thresholds: np.ndarray) -> np.ndarray:
        """Return each query's search radius, given its threshold on cost (the negative inner product)."""
        squared_norm_sums = np.vecdot(points, points) + self.squared_radius
        return np.sqrt(
            np.maximum(squared_norm_sums + 2.0 * cost_thresholds, 0)
        ) + _TOLERANCE * np.sqrt(squared_norm_sums)


@dataclass(frozen=True)
class _CellStats:
    """Per-pivot statistics: the block count and the minimum and maximum distance to its vectors."""

    blocks: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Integer vectors keyed by `pivot, distance`, stored in `members`."""

    members: DataFrame
    settings: PivotSettings
    sphere: _LiftedSpace
    cells: _CellStats

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str,
        vector_column: str,
        settings: PivotSettings = PivotSettings(),
    ) -> PivotIndex:
        """Index all valid vectors (see `select_valid_vectors`), zero-padding shorter ones. Other columns are ignored."""
        vectors = materialize(select_valid_vectors(df, id_column, vector_column))
        num_vectors, width, squared_radius = _compute_vector_stats(vectors)
        num_pivots = min(
            max(1, math.ceil(num_vectors / settings.pivot_rows)), settings.max_pivots
        )
        sphere = _LiftedSpace(
            _narrowest_format(width, squared_radius),
            squared_radius,
            np.zeros((1, width + 1)),
        )
        if num_vectors:
            sample = sphere.lift(
                sphere.format.from_lists(
                    sample_vectors(vectors, _SAMPLE_PER_PIVOT * num_pivots)["vector"]
                )
            )
            sphere = _LiftedSpace(
                sphere.format, squared_radius, _fit_pivots(sample, num_pivots)
            )
        assigned = map_batches(
            vectors,
            partial(_assign_pivots, sphere),
            "id long, vector binary, pivot long, distance double",
        )
        assigned = materialize(assigned)

        cell_sizes, min_distances, max_distances = np.zeros((3, num_pivots))
        for pivot, *stats in (
            assigned.groupBy("pivot")
            .agg(F.count("*"), F.min("distance"), F.max("distance"))
            .collect()
        ):
            cell_sizes[pivot], min_distances[pivot], max_distances[pivot] = stats
        cells = _CellStats(
            np.ceil(cell_sizes / settings.block_rows).astype(np.int64),
            min_distances,
            max_distances,
        )
        layout = zip(
            range(num_pivots),
            lengths_to_offsets(cells.blocks).tolist(),
            cells.blocks.tolist(),
        )
        block_lookup = F.broadcast(
            create_small_dataframe(
                df.sparkSession, layout, "pivot long, base long, blocks long"
            )
        )
        members = assigned.join(block_lookup, "pivot").selectExpr(
            *assigned.columns, "base + pmod(hash(id), blocks) AS block"
        )
        return cls(members, settings, sphere, cells)

    def search(
        self, df: DataFrame, id_column: str, vector_column: str, k: int
    ) -> DataFrame:
        """Return up to k highest inner products for each valid query, as `query_id, rank, vec_id, score`.

        Ties are broken by the smaller id, and the vector with the same id as the query is excluded. Raises
        `OverflowError` if the inner products might not fit in 64 bits. The search runs in rounds: each query
        scans blocks in order of distance to their pivots, pruning those that cannot improve its current top k.
        """
        width = self.sphere.format.width
        queries = select_valid_vectors(df, id_column, vector_column)
        queries = materialize(queries.withColumn("vector", F.slice("vector", 1, width)))
        max_squared_norm = _compute_vector_stats(queries)[2]
        product_bound = math.sqrt(max_squared_norm * self.sphere.squared_radius)
        if product_bound >= _MAX_COST * (1 - _TOLERANCE):
            raise OverflowError(
                "the inner products of these vectors may not fit 64 bits"
            )
        query_format = _narrowest_format(width, max_squared_norm)
        # Floating-point multiplication is much faster, and is exact as long as all sums fit in the mantissa.
        arithmetic = np.float64 if product_bound < 2**52 else np.int64
        make_searcher = partial(
            _make_annulus_searcher,
            self.sphere,
            query_format,
            arithmetic,
            self.settings.annulus_rows,
            k,
        )

        top_k_search = IterativeTopKSearch(k, "long")
        done = 0
        while done < max(1, self.cells.blocks.sum()):
            upto = max(1, done * _GROWTH_FACTOR)
            route = partial(
                _route_queries, self.sphere, self.cells, query_format, done, upto
            )
            schema = "id long, vector binary, bar_cost long, bar_id long, first long, last long"
            block_ranges = map_batches(top_k_search.with_bars(queries), route, schema)
            routed_queries = block_ranges.selectExpr(
                "*", "explode(sequence(first, last)) AS block"
            ).drop("first", "last")
            top_k_search.visit(self.members, routed_queries, make_searcher)
            done = upto
        return top_k_search.found.selectExpr(
            "query_id", "rank", "vec_id", "-cost AS score"
        )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum squared norm."""
    squared_norm_sql = "aggregate(vector, 0d, (total, x) -> total + double(x) * x)"
    return vectors.selectExpr(
        "count(*)",
        "greatest(1, max(size(vector)))",
        f"greatest(0d, max({squared_norm_sql}))",
    ).first()


def _narrowest_format(width: int, max_squared_norm: float) -> VectorFormat:
    itemsize = next(
        (
            size
            for size in (1, 2, 4)
            if math.sqrt(max_squared_norm) < 2 ** (8 * size - 1) - 1
        ),
        8,
    )
    return VectorFormat(width, f"<i{itemsize}")


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.vecdot(points, points)[:, None]
        + np.vecdot(pivots, pivots)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(
    sample: np.ndarray, num_pivots: int, num_iterations: int = 5
) -> np.ndarray:
    """Initialise pivots by farthest-point sampling, then refine them with k-means-style updates."""
    pivots, min_distances = np.empty((num_pivots, sample.shape[1])), np.full(
        len(sample), np.inf
    )
    for i in range(num_pivots):
        pivots[i] = sample[min_distances.argmax()]
        min_distances = np.minimum(
            min_distances, _pivot_distances(sample, pivots[i : i + 1])[:, 0]
        )
    for _ in range(num_iterations):
        batches = np.array_split(sample, math.ceil(len(sample) / _BATCH_ROWS))
        assignments = np.concatenate(
            [_pivot_distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        np.add.at(pivots, assignments, sample)
        pivots /= 1 + np.bincount(assignments, minlength=num_pivots)[:, None]
    return pivots


def _assign_pivots(sphere: _LiftedSpace, batches: Batches) -> Batches:
    for batch in rebatch(batches, _BATCH_ROWS):
        vectors = sphere.format.from_lists(batch["vector"])
        distances = _pivot_distances(sphere.lift(vectors), sphere.pivots)
        keys = {"pivot": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        yield pa.record_batch(
            {
                "id": batch["id"].to_numpy(),
                "vector": sphere.format.pack(vectors),
                **keys,
            }
        )


def _route_queries(
    sphere: _LiftedSpace,
    cells: _CellStats,
    form: VectorFormat,
    done: int,
    upto: int,
    batches: Batches,
) -> Batches:
    """Yield the block ranges that may fall within each query's search radius.

    Only positions `[done, upto)` of the query's ordered block list are considered.
    """
    block_offsets = lengths_to_offsets(cells.blocks)
    for queries in rebatch(batches, _BATCH_ROWS // 8):
        vectors = form.from_lists(queries["vector"])
        points = sphere.lift_queries(vectors)
        distances = _pivot_distances(points, sphere.pivots)
        pivot_ids = np.argsort(distances, axis=1, kind="stable")
        distances = np.take_along_axis(distances, pivot_ids, axis=1)
        # The third bound holds because a vector is at least as close to its own pivot as to the query's nearest pivot.
        lower_bounds = [
            distances - cells.outer[pivot_ids],
            cells.inner[pivot_ids] - distances,
            (distances - distances[:, :1]) / 2,
        ]
        search_radii = sphere.reach(
            points, queries["bar_cost"].fill_null(_MAX_COST).to_numpy()
        )

        block_counts = cells.blocks[pivot_ids]
        preceding_blocks = np.cumsum(block_counts, axis=1) - block_counts
        start, end = (
            block_offsets[pivot_ids]
            + np.clip(position - preceding_blocks, 0, block_counts)
            for position in (done, upto)
        )
        is_candidate = (start < end) & (
            np.maximum.reduce(lower_bounds) <= search_radii[:, None]
        )
        packed_queries = queries.select(["id", "bar_cost", "bar_id"]).add_column(
            1, "vector", form.pack(vectors)
        )
        block_ranges = packed_queries.take(np.nonzero(is_candidate)[0]).append_column(
            "first", [start[is_candidate]]
        )
        yield from block_ranges.append_column(
            "last", [end[is_candidate] - 1]
        ).to_batches()


def _make_annulus_searcher(
    sphere: _LiftedSpace,
    query_format: VectorFormat,
    arithmetic: type,
    annulus_rows: int,
    k: int,
    members: pa.Table,
) -> Callable[[pa.Table], pa.RecordBatch]:
    members = members.sort_by([("distance", "ascending"), ("id", "ascending")])
    ids = members["id"].to_numpy()
    radii = members["distance"].to_numpy()
    negated_vectors = -sphere.format.unpack(members["vector"]).astype(arithmetic)
    pivot = sphere.pivots[members["pivot"][0].as_py()]
    annuli = [
        slice(start, start + annulus_rows) for start in range(0, len(ids), annulus_rows)
    ]

    def search_block(queries: pa.Table) -> pa.RecordBatch:
        vectors = query_format.unpack(queries["vector"]).astype(arithmetic)
        points = sphere.lift_queries(vectors)
        pivot_distances = np.linalg.norm(points - pivot, axis=1)
        top_k = TopKBuffer(queries, k, _MAX_COST)
        # Starting at each query's distance from the pivot, scan outwards and then inwards, skipping annuli
        # outside its search radius. The radius shrinks as better matches are found.
        for is_outward, scan_order in ((True, annuli), (False, reversed(annuli))):
            for annulus in scan_order:
                inner, outer = radii[annulus][[0, -1]]
                lower_bounds = (
                    inner - pivot_distances if is_outward else pivot_distances - outer
                )
                active_rows = np.flatnonzero(
                    ((pivot_distances <= outer) == is_outward)
                    & (lower_bounds <= sphere.reach(points, top_k.bars()))
                )
                if len(active_rows):
                    top_k.offer(
                        active_rows,
                        (vectors[active_rows] @ negated_vectors[annulus].T).astype(
                            np.int64
                        ),
                        ids[annulus],
                    )
        return top_k.news()

    return search_block
