"""Nearest neighbor search by cosine similarity over rows with a `word` and a non-zero `vector`.

Each task computes similarities by matrix multiplication and emits only the top k per word. Results have columns
`word, rank, neighbor, similarity`. Similarities are compared to nine decimal places, with ties broken by `neighbor`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from profilemill.functions.arrays import (
    to_unit_vectors,
    find_nearest_centroids,
    blockwise_dot_products,
    normalize_rows,
)
from profilemill.operators.clustering import (
    Clusters,
    assign_clusters,
    fit_balanced_centroids,
    sample_words,
)
from profilemill.runtime import (
    map_batches,
    materialize,
    repartition_small_input,
    task_count,
)

DEFAULT_NUM_NEIGHBORS = 10

# Maximum number of query words to broadcast to every task. Larger query sets use an index.
MAX_BROADCAST_QUERIES = 10_000

# Default limit on the number of cells, since every task receives a copy of the centroids.
MAX_CELLS = 1 << 15

# Approximate tile dimensions (members x queries) used to search a region of cells, regardless of its size.
TILE_MEMBERS = 1 << 16
TILE_QUERIES = 1 << 16

_REGIONS_PER_TASK = 2
_REGION_PASSES = 10

_TIE_SCALE = 1e9
_TOLERANCE = 1e-6
_PAIR_ARROW_SCHEMA = pa.schema(
    {"word": pa.string(), "neighbor": pa.string(), "similarity": pa.float64()}
)
_PAIR_SCHEMA = "word string, neighbor string, similarity double"
_TUNING_SAMPLE_SIZE = 512

# Factor by which each round of an exact search increases the number of cells considered per query.
_ROUND_GROWTH = 16
_SHELL_MEMBERS = 32

# Maps query-to-centroid cosines and per-query similarity lower bounds to (query index, cell) pairs.
_CellSelector = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def find_exact_neighbors(
    queries: DataFrame, words: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Return each query's exact `k` nearest neighbors in `words`, excluding itself. `queries` must be distinct."""
    collected_queries = (
        queries.select("word", "vector").limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    )
    if len(collected_queries) <= MAX_BROADCAST_QUERIES:
        return _brute_force_search(collected_queries, words, k)
    return WordIndex.build(words, k).search_exactly(materialize(queries), k)


def _brute_force_search(queries: pa.Table, words: DataFrame, k: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Similarity lower bounds from earlier batches prune candidates in later ones.
        floors = np.full(len(queries), -np.inf)
        for batch in batches:
            yield from _best_pairs(queries, pa.table(batch), k, floors).to_batches()

    return _rank_neighbors(
        map_batches(
            repartition_small_input(words.select("word", "vector")),
            search_partition,
            _PAIR_SCHEMA,
        ),
        k,
    )


def _best_pairs(
    queries: pa.Table, members: pa.Table, k: int, floors: np.ndarray
) -> pa.Table:
    """Return each query's top `k` members that meet its similarity lower bound, excluding self-matches.

    The lower bounds in `floors` are raised in place to the k-th highest similarity.
    """
    if not len(queries) or not len(members):
        return _PAIR_ARROW_SCHEMA.empty_table()
    members = members.sort_by("word")
    self_indices = (
        pc.index_in(queries["word"], members["word"]).fill_null(-1).to_numpy()
    )
    matches = []
    for start, cosines in blockwise_dot_products(
        to_unit_vectors(queries), to_unit_vectors(members)
    ):
        self_cols = self_indices[start : start + len(cosines)]
        block_floors = floors[start : start + len(cosines)]
        cosines[self_cols >= 0, self_cols[self_cols >= 0]] = -np.inf
        if len(members) >= k:
            np.maximum(
                block_floors, np.partition(cosines, -k, axis=1)[:, -k], out=block_floors
            )
        rows, cols = np.nonzero(cosines > (block_floors - 2 / _TIE_SCALE)[:, None])
        similarities = cosines[rows, cols]
        order = np.lexsort((-np.rint(similarities * _TIE_SCALE), rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append((start + rows[top_k], cols[top_k], similarities[top_k]))
    rows, cols, similarities = map(np.concatenate, zip(*matches))
    return pa.table(
        [queries["word"].take(rows), members["word"].take(cols), similarities],
        _PAIR_ARROW_SCHEMA.names,
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _compute_search_radius(floors: np.ndarray) -> np.ndarray:
    """Return the angular radius around each query that can still contain a top-k neighbor."""
    return _angles(floors - _TOLERANCE) + _TOLERANCE


def _select_candidate_cells(
    centres: np.ndarray,
    radii: np.ndarray,
    turns: slice,
    cosines: np.ndarray,
    floors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the cells in the rank range `turns` (nearest first) that may overlap each query's search radius.

    Pruning uses two bounds: the cell's radius, and the bisecting hyperplane between the cell's centroid and the
    query's nearest centroid.
    """
    order = np.argsort(-cosines.round(9), axis=1, kind="stable")
    cells = order[:, turns]
    search_radii = _compute_search_radius(floors)
    rows, cols = np.nonzero(
        _angles(np.take_along_axis(cosines, cells, 1)) - radii[cells]
        <= search_radii[:, None]
    )
    cells, nearest = cells[rows, cols], order[rows, 0]
    distances = np.linalg.norm(centres[nearest] - centres[cells], axis=1) + _TOLERANCE
    in_range = (
        np.arcsin(
            ((cosines[rows, nearest] - cosines[rows, cells]) / distances).clip(0, 1)
        )
        <= search_radii[rows]
    )
    return rows[in_range], cells[in_range]


def _search_cell_shells(
    queries: pa.Table, members: pa.Table, centre: np.ndarray, k: int, floors: np.ndarray
) -> Iterator[pa.Table]:
    """Search a cell in concentric shells of doubling size, outermost first. Distant queries skip the inner shells."""
    query_angles = _angles(to_unit_vectors(queries) @ centre)
    member_angles = _angles(to_unit_vectors(members) @ centre)
    boundaries = _SHELL_MEMBERS << np.arange(
        ((len(members) - 1) // _SHELL_MEMBERS).bit_length()
    )
    for shell in np.split(np.argsort(-member_angles), boundaries):
        rows = np.flatnonzero(
            query_angles - member_angles[shell[0]] <= _compute_search_radius(floors)
        )
        shell_floors = floors[rows]
        yield _best_pairs(queries.take(rows), members.take(shell), k, shell_floors)
        floors[rows] = shell_floors


def _search_tile(
    centres: np.ndarray, k: int, queries: pa.Table, members: pa.Table
) -> pa.Table:
    """Return each query's top `k` pairs across all of its `cells`, subject to its similarity lower bound."""
    queries = queries.combine_chunks()
    members = members.combine_chunks()
    floors = queries["floor"].to_numpy().copy()
    member_cells = members["cell"].to_numpy()
    query_idx = pc.list_parent_indices(queries["cells"]).to_numpy()
    cells = pc.list_flatten(queries["cells"]).to_numpy()
    has_floors = not np.isinf(floors).all()
    matches = [_PAIR_ARROW_SCHEMA.empty_table()]
    for cell in np.intersect1d(cells, member_cells):
        rows = query_idx[cells == cell]
        cell_queries = queries.take(rows)
        cell_members = members.filter(member_cells == cell)
        cell_floors = floors[rows]
        if has_floors:
            matches += _search_cell_shells(
                cell_queries, cell_members, centres[cell], k, cell_floors
            )
        else:
            matches.append(_best_pairs(cell_queries, cell_members, k, cell_floors))
        floors[rows] = cell_floors
        if sum(map(len, matches)) > 3 * k * len(queries):
            matches = [_select_top_k_pairs(pa.concat_tables(matches), k)]
    return _select_top_k_pairs(pa.concat_tables(matches), k)


def _select_top_k_pairs(pairs: pa.Table, k: int) -> pa.Table:
    """Return the top `k` pairs per word, using the same ordering as `_rank_neighbors`."""
    words = pc.index_in(pairs["word"], pc.unique(pairs["word"])).to_numpy()
    keys = {
        "word": words,
        "gap": -np.rint(pairs["similarity"].to_numpy() * _TIE_SCALE),
        "neighbor": pairs["neighbor"],
    }
    order = pc.sort_indices(
        pa.table(keys).combine_chunks(), [(name, "ascending") for name in keys]
    ).to_numpy()
    return pairs.take(
        order[np.arange(len(order)) - np.searchsorted(words[order], words[order]) < k]
    )


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("word").orderBy(
        F.rint(F.col("similarity") * _TIE_SCALE).desc(), "neighbor"
    )
    ranked = pairs.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= k).select(
        "word", "rank", "neighbor", "similarity"
    )


@dataclass(frozen=True, eq=False)
class WordIndex:
    """Inverted file (IVF) index that partitions words into cells by nearest centroid to narrow the search.

    `members` has columns `cell, word, vector`. `radii` holds the maximum angle between each centroid and its members.
    The index supports up to `max_neighbors` neighbors, and `search` scans `probes` cells per query.
    """

    members: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    max_neighbors: int
    probes: int = 1

    @classmethod
    def build(
        cls,
        words: DataFrame,
        max_neighbors: int = DEFAULT_NUM_NEIGHBORS,
        seed: int = 0,
        max_cells: int = MAX_CELLS,
    ) -> WordIndex:
        """Partition n words into about sqrt(n) cells, capped at `max_cells`. `words` is read multiple times."""
        total = words.count()
        centres = (
            fit_balanced_centroids(
                words, total, min(math.isqrt(total), max_cells), seed
            )
            if total
            else np.empty((0, 0))
        )
        assigned = assign_clusters(
            repartition_small_input(words), Clusters(centres, centres)
        ).withColumnRenamed("cluster", "cell")
        # Ties are broken by word, so among duplicate vectors only the first `max_neighbors + 1` can be neighbors.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("cell", "vector").orderBy("word")
        )
        members = materialize(
            assigned.withColumn("twin_no", duplicate_rank).where(
                F.col("twin_no") <= max_neighbors + 1
            )
        )

        cell_stats = (
            members.groupBy("cell")
            .agg(F.count("*").alias("size"), F.min("similarity").alias("edge"))
            .toArrow()
        )
        sizes = np.zeros(len(centres), np.int64)
        radii = np.zeros(len(centres))
        sizes[cell_stats["cell"].to_numpy()] = cell_stats["size"]
        radii[cell_stats["cell"].to_numpy()] = np.arccos(
            cell_stats["edge"].to_numpy().clip(-1, 1)
        )
        return cls(
            members.select("cell", "word", "vector"),
            centres,
            sizes,
            radii,
            max_neighbors,
        )

    def tuned(self, recall: float = 0.98, seed: int = 1) -> WordIndex:
        """Return an index with `probes` tuned to reach the target `recall` on a sample of words."""
        sample = sample_words(self.members, _TUNING_SAMPLE_SIZE, seed)
        # Small enough to broadcast: at most `max_neighbors` rows per sampled word.
        exact_neighbors = F.broadcast(
            _brute_force_search(sample, self.members, self.max_neighbors)
        )
        ground_truth = exact_neighbors.join(
            self.members.selectExpr("word AS neighbor", "cell"), "neighbor"
        ).toArrow()
        if not len(ground_truth):
            return self
        ranks = np.argsort(
            np.argsort(-to_unit_vectors(sample) @ self.centres.T, axis=1), axis=1
        )
        hit_ranks = ranks[
            pc.index_in(ground_truth["word"], sample["word"]).to_numpy(),
            ground_truth["cell"].to_numpy(),
        ]
        return replace(
            self, probes=int(np.quantile(hit_ranks, recall, method="higher")) + 1
        )

    def search(self, queries: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS) -> DataFrame:
        """Return the top `k` neighbors within each query's nearest cells, rounding similarities to nine decimals."""
        sizes, probes = self.sizes, self.probes

        def select_nearest_cells(
            cosines: np.ndarray, _: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            # Probe additional cells until there are enough candidates, which requires at most k + 1 cells.
            cosines[:, sizes == 0] = -np.inf
            max_probes = min(len(sizes), max(probes, k + 1))
            cells = np.argpartition(cosines, -max_probes, axis=1)[:, -max_probes:]
            cells = np.take_along_axis(
                cells, np.argsort(-np.take_along_axis(cosines, cells, 1), axis=1), 1
            )
            words_before = np.cumsum(sizes[cells], axis=1) - sizes[cells]
            rows, ranks = np.nonzero(
                (np.arange(max_probes) < probes) | (words_before <= k)
            )
            return rows, cells[rows, ranks]

        neighbors = _rank_neighbors(
            self._visit(
                queries.withColumn("floor", F.lit(-math.inf)), select_nearest_cells, k
            ),
            k,
        )
        return neighbors.withColumn(
            "similarity", F.rint(F.col("similarity") * _TIE_SCALE) / _TIE_SCALE
        )

    def search_exactly(
        self, queries: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS
    ) -> DataFrame:
        """Return the exact `k` nearest neighbors of each query.

        Cells are probed nearest first over several rounds. Earlier results give a lower bound (`floor`) on each
        query's k-th similarity, which is used to prune cells and shells that cannot contain a better match.
        """
        bounded_queries = queries.withColumn("floor", F.lit(-math.inf))
        neighbors = None
        rank_range = slice(0, 1)
        while True:
            pairs = self._visit(
                bounded_queries,
                partial(_select_candidate_cells, self.centres, self.radii, rank_range),
                k,
            )
            neighbors = _rank_neighbors(
                (
                    pairs
                    if neighbors is None
                    else pairs.unionByName(neighbors.drop("rank"))
                ),
                k,
            )
            if rank_range.stop >= len(self.centres):
                return neighbors
            neighbors = materialize(neighbors)
            floors = neighbors.where(F.col("rank") == k).selectExpr(
                "word", "similarity AS floor"
            )
            bounded_queries = queries.join(floors, "word", "left").fillna(
                {"floor": -math.inf}
            )
            rank_range = slice(rank_range.stop, rank_range.stop * _ROUND_GROWTH)

    def _visit(
        self, queries: DataFrame, select_cells: _CellSelector, k: int
    ) -> DataFrame:
        """Route each query to the cells from `select_cells` and return the top pairs that meet its lower bound.

        Queries probe more cells as the vocabulary grows. To limit shuffle volume, each query is sent once per
        region rather than once per cell, and only its top `k` pairs are returned from there.
        """
        if k > self.max_neighbors:
            raise ValueError(
                f"this index was built for at most {self.max_neighbors} neighbors"
            )
        centres = self.centres
        regions = self._regions(task_count(queries.sparkSession))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches if len(centres) else ():
                for start, cosines in blockwise_dot_products(
                    to_unit_vectors(batch), centres
                ):
                    rows, cells = select_cells(
                        cosines, batch["floor"].to_numpy()[start : start + len(cosines)]
                    )
                    order = np.lexsort((regions[cells], rows))
                    rows = rows[order]
                    cells = cells[order].astype(np.int32)
                    offsets = np.flatnonzero(
                        np.diff(rows * len(centres) + regions[cells], prepend=-1)
                    )
                    cell_lists = pa.ListArray.from_arrays(
                        np.append(offsets, len(cells)).astype(np.int32), cells
                    )
                    yield batch.take(start + rows[offsets]).append_column(
                        "cells", cell_lists
                    )

        def search_tile(tile_queries: pa.Table, members: pa.Table) -> pa.Table:
            return _search_tile(centres, k, tile_queries, members)

        schema = "word string, vector array<float>, floor double, cells array<int>"
        routed_queries = materialize(
            map_batches(
                repartition_small_input(queries.select("word", "vector", "floor")),
                route_queries,
                schema,
            )
        )
        return self._tiles(routed_queries, regions).applyInArrow(
            search_tile, _PAIR_SCHEMA
        )

    def _regions(self, num_tasks: int) -> np.ndarray:
        """Assign each cell to a region by clustering the centroids.

        The region count is chosen so that all tasks have work and most regions fit in one tile.
        """
        num_regions = max(
            _REGIONS_PER_TASK * num_tasks,
            math.ceil(2 * self.sizes.sum() / TILE_MEMBERS),
        )
        if num_regions >= len(self.centres):
            return np.arange(len(self.centres), dtype=np.int32)
        region_centres = np.random.default_rng(0).choice(
            self.centres, num_regions, replace=False
        )
        for _ in range(_REGION_PASSES):
            regions, _ = find_nearest_centroids(self.centres, region_centres)
            region_centres = normalize_rows(
                np.stack(
                    [
                        np.bincount(regions, coords, num_regions)
                        for coords in self.centres.T
                    ],
                    axis=1,
                )
            )
        return regions

    def _tiles(
        self, routed_queries: DataFrame, regions: np.ndarray
    ) -> PandasCogroupedOps:
        """Cogroup queries and members by tile. Regions with many members or queries are split into a grid of tiles."""
        spark = routed_queries.sparkSession
        # Collects one row per probed cell, so at most one per centroid. Each query counts toward its first cell only.
        query_counts = routed_queries.select(
            F.posexplode("cells").alias("turn", "cell")
        ).groupBy("cell")
        query_counts = query_counts.agg(
            F.count_if(F.col("turn") == 0).alias("count")
        ).toArrow()
        cells = query_counts["cell"].to_numpy()

        def count_tiles(counts: np.ndarray, tile_size: int) -> np.ndarray:
            region_totals = np.bincount(regions[cells], counts)[regions[cells]]
            return np.ceil(region_totals / tile_size).clip(min=1).astype(np.int32)

        grid = {
            "cell": cells,
            "region": regions[cells],
            "rows": count_tiles(query_counts["count"].to_numpy(), TILE_QUERIES),
            "columns": count_tiles(self.sizes[cells], TILE_MEMBERS),
        }
        grid_df = F.broadcast(spark.createDataFrame(pa.table(grid)))

        def group_by_tile(
            df: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> GroupedData:
            tiled = df.join(grid_df, "cell").select(
                *df.columns,
                F.col("region").alias("region"),
                F.pmod(F.hash("word"), F.col(f"{hashed_axis}s")).alias(hashed_axis),
                F.explode(F.sequence(F.lit(0), F.col(f"{replicated_axis}s") - 1)).alias(
                    replicated_axis
                ),
            )
            return tiled.repartition(
                task_count(spark), "region", "row", "column"
            ).groupBy("region", "row", "column")

        # A literal IN list lets the scan of a saved index skip the files of cells that are not probed.
        probed_members = self.members.where(
            f"cell IN ({', '.join(map(str, [-1, *cells]))})"
        )
        queries = routed_queries.withColumn("cell", F.col("cells")[0])
        return group_by_tile(queries, "row", "column").cogroup(
            group_by_tile(probed_members, "column", "row")
        )
