"""Approximate nearest neighbour search using multiple shifted Hilbert curves (Liao et al., 2001).

Each curve orders a different random projection of the vectors. Corpus vectors and queries are range-partitioned
by Hilbert key. Candidates come from a window around the query's position on each curve, and are merged and
ranked by exact distance. The window size is calibrated against a brute-force search to meet a target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.arrays import rebatch
from profilemill.llm.batches import Batches, pack_binary
from profilemill.llm.hilbert import CELLS_PER_AXIS, hilbert_keys
from profilemill.llm.running_totals import with_running_total
from profilemill.llm.vector_blocks import (
    TopKBuffer,
    IterativeTopKSearch,
    VectorFormat,
    sample_vectors,
    select_valid_vectors,
)
from profilemill.runtime import map_batches, materialize, create_small_dataframe

_BATCH_ROWS = 4096
_MAX_BLOCK_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class CurveSettings:
    """Settings for the Hilbert curve search.

    Grids are fitted on `sample_rows` vectors. The search uses the smallest window that reaches the target
    `recall` on `probe_queries` sampled queries, expanded to whole blocks of `block_rows` rows.
    """

    curves: int = 12
    axes: int = 16
    recall: float = 0.95
    probe_queries: int = 200
    sample_rows: int = 4096
    block_rows: int = 256
    seed: int = 0


@dataclass(frozen=True)
class Neighbors:
    """Result of an approximate nearest neighbour search.

    `rows` has columns `query_id, rank, vec_id, score`. `window` is the number of vectors searched on each side
    of a query. `recall` is the fraction of the probe queries' true neighbours that fall within that window.
    """

    rows: DataFrame
    window: int
    recall: float


@dataclass(frozen=True)
class _HilbertCurve:
    projection: np.ndarray
    origin: np.ndarray
    scale: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_axes: int, rng: np.random.Generator
    ) -> _HilbertCurve:
        dim = sample.shape[1]
        projection = np.linalg.qr(rng.standard_normal((dim, min(num_axes, dim)))).Q
        projected = sample @ projection
        centre = np.median(projected, axis=0)
        scale = np.quantile(np.abs(projected - centre), 0.7) or 1.0
        return cls(
            projection, centre + scale * rng.uniform(-0.5, 0.5, len(centre)), scale
        )

    def keys(self, vectors: np.ndarray) -> pa.Array:
        """Compute Hilbert keys, using an arctan transform to map unbounded coordinates onto the finite grid."""
        unit_coords = (
            0.5
            + np.arctan((vectors @ self.projection - self.origin) / self.scale) / np.pi
        )
        keys = hilbert_keys(
            np.minimum(unit_coords * CELLS_PER_AXIS, CELLS_PER_AXIS - 1)
        )
        return pack_binary(keys, keys.shape[1] * np.arange(len(keys) + 1))


def approximate_neighbors(
    corpus: DataFrame,
    queries: DataFrame,
    id_column: str,
    vector_column: str,
    k: int,
    settings: CurveSettings = CurveSettings(),
) -> Neighbors:
    """Find each query's approximate k nearest neighbours by Euclidean distance, or all if fewer than k exist.

    Scores are exact double-precision distances. Ties go to the smaller id, and the vector with the query's own id
    is excluded. Zero vectors and invalid vectors (see `select_valid_vectors`) are dropped, shorter vectors are
    zero-padded, and other columns are ignored. The result is empty if there are no vectors or no queries.
    """
    valid_corpus, valid_queries = (
        select_valid_vectors(df, id_column, vector_column)
        .filter("exists(vector, x -> x != 0)")
        .withColumn("member", is_member)
        for df, is_member in ((corpus, F.lit(True)), (queries, F.lit(False)))
    )
    combined_df = materialize(valid_corpus.union(valid_queries))
    corpus_size, query_count, dim = combined_df.selectExpr(
        "count_if(member)", "count_if(NOT member)", "max(size(vector))"
    ).first()
    if not corpus_size or not query_count:
        return Neighbors(
            create_small_dataframe(
                corpus.sparkSession,
                [],
                "query_id long, rank int, vec_id long, score double",
            ),
            0,
            1,
        )

    form = VectorFormat(
        dim, "<f4" if dict(combined_df.dtypes)["vector"] == "array<float>" else "<f8"
    )
    sample = form.from_lists(
        sample_vectors(combined_df.filter("member"), settings.sample_rows)["vector"]
    )
    rng = np.random.default_rng(settings.seed)
    curves = [
        _HilbertCurve.fit(sample, settings.axes, rng) for _ in range(settings.curves)
    ]
    indexed_df = _with_curve_positions(combined_df, form, curves, corpus_size)

    rank_gaps = _true_neighbor_rank_gaps(indexed_df, form, k, settings.probe_queries)
    window = max(k + 1, int(np.quantile(rank_gaps, settings.recall, method="higher")))
    neighbors_df = _search_windows(indexed_df, corpus_size, window, form, k, settings)
    return Neighbors(
        neighbors_df.withColumnRenamed("cost", "score"),
        window,
        float(np.mean(rank_gaps <= window)),
    )


def _with_curve_positions(
    combined_df: DataFrame,
    form: VectorFormat,
    curves: list[_HilbertCurve],
    corpus_size: int,
) -> DataFrame:
    """Pack the vectors and add `places`, the number of preceding corpus vectors on each curve. Only keys are sorted."""
    keys_df = map_batches(
        combined_df,
        partial(_compute_curve_keys, form, curves),
        "id long, member boolean, curve long, key binary",
    )
    # A query sorts before corpus vectors with the same key, next to those with the smallest ids.
    ranked_df, _ = with_running_total(
        keys_df, ["curve", "key", "member", "id"], F.col("member"), "place"
    )
    positions = F.expr(
        f"transform(sort_array(collect_list(place)), (place, curve) -> place - curve * {corpus_size}L)"
    )
    indexed_df = combined_df.join(
        ranked_df.groupBy("id", "member").agg(positions.alias("places")),
        ["id", "member"],
    )
    schema = "id long, member boolean, places array<long>, vector binary"
    return materialize(map_batches(indexed_df, partial(_pack_vectors, form), schema))


def _true_neighbor_rank_gaps(
    indexed_df: DataFrame, form: VectorFormat, k: int, num_probes: int
) -> np.ndarray:
    """Return the minimum rank gap across curves between each sampled query and each of its true neighbours."""
    exact_search = IterativeTopKSearch(k, "double")
    corpus = indexed_df.filter("member")
    probe_queries = sample_vectors(
        exact_search.with_bars(indexed_df.filter("NOT member")), num_probes
    )
    search_fn = partial(_brute_force_search, form, k, probe_queries)
    exact_search.add(
        map_batches(
            corpus.select("id", "vector"), search_fn, exact_search.answer_schema()
        )
    )

    # Safe to collect: at most k rows per probe query.
    neighbors = (
        corpus.join(F.broadcast(exact_search.found), F.expr("id = vec_id"))
        .select("query_id", "places")
        .collect()
    )
    query_positions = dict(
        zip(probe_queries["id"].to_pylist(), probe_queries["places"].to_pylist())
    )
    return np.array(
        [
            np.abs(np.subtract(query_positions[query_id], positions)).min()
            for query_id, positions in neighbors
        ]
        or [0]
    )


def _search_windows(
    indexed_df: DataFrame,
    corpus_size: int,
    window: int,
    form: VectorFormat,
    k: int,
    settings: CurveSettings,
) -> DataFrame:
    """Search each query's window on the first curve to set its pruning threshold, then search the other curves."""
    blocks_per_curve = math.ceil(corpus_size / settings.block_rows)

    def block_id_sql(offset: int) -> str:
        position = f"least(greatest(places[curve] + {offset}, 0), {corpus_size - 1})"
        return f"curve * {blocks_per_curve}L + {position} DIV {settings.block_rows}"

    search = IterativeTopKSearch(k, "double")
    window_blocks = F.expr(
        f"explode(sequence({block_id_sql(-window)}, {block_id_sql(window)}))"
    )
    for first_curve, last_curve in [(0, 0), (1, settings.curves - 1)][
        : settings.curves
    ]:
        curve = F.expr(f"explode(sequence({first_curve}, {last_curve}))")
        corpus = (
            indexed_df.filter("member")
            .withColumn("curve", curve)
            .withColumn("block", F.expr(block_id_sql(0)))
        )
        queries = (
            search.with_bars(indexed_df.filter("NOT member"))
            .withColumn("curve", curve)
            .withColumn("block", window_blocks)
        )
        search_inputs = (
            df.drop("member", "places", "curve") for df in (corpus, queries)
        )
        search.visit(*search_inputs, partial(_make_block_searcher, form, k))
    return search.found


def _compute_curve_keys(
    form: VectorFormat, curves: list[_HilbertCurve], batches: Batches
) -> Batches:
    for batch in rebatch(batches, _BATCH_ROWS):
        vectors = form.from_lists(batch["vector"])
        for curve_id, curve in enumerate(curves):
            curve_rows = batch.select(["id", "member"]).append_column(
                "curve", [np.full(len(batch), curve_id)]
            )
            yield from curve_rows.append_column("key", curve.keys(vectors)).to_batches()


def _pack_vectors(form: VectorFormat, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.drop_columns(["vector"]).append_column(
            "vector", form.pack(form.from_lists(batch["vector"]))
        )


def _brute_force_search(
    form: VectorFormat, k: int, asked: pa.Table, batches: Batches
) -> Batches:
    top_k = TopKBuffer(asked, k, np.inf)
    queries = form.unpack(asked["vector"])
    for batch in rebatch(batches, _BATCH_ROWS):
        distances = _candidate_distances(
            queries, form.unpack(batch["vector"]), k + 1, top_k.bars()
        )
        top_k.offer(np.arange(len(asked)), distances, batch["id"].to_numpy())
    yield top_k.news()


def _make_block_searcher(
    form: VectorFormat, k: int, members: pa.Table
) -> Callable[[pa.Table], pa.RecordBatch]:
    ids = members["id"].to_numpy()
    vectors = form.unpack(members["vector"])

    def search_block(queries: pa.Table) -> pa.RecordBatch:
        top_k = TopKBuffer(queries, k, np.inf)
        distances = _candidate_distances(
            form.unpack(queries["vector"]), vectors, k + 1, top_k.bars()
        )
        top_k.offer(np.arange(len(queries)), distances, ids)
        return top_k.news()

    return search_block


def _candidate_distances(
    queries: np.ndarray, vectors: np.ndarray, num_neighbors: int, thresholds: np.ndarray
) -> np.ndarray:
    """Return a query-by-vector matrix with exact distances for candidates and NaN elsewhere.

    A candidate is a vector that may be among the query's `num_neighbors` nearest and within its threshold.
    Candidates are selected with a matrix product, which loses precision for nearby vectors, so their distances
    are then recomputed by direct subtraction.
    """
    queries = queries.astype(np.float64)
    vectors = vectors.astype(np.float64)
    sq_norm_sums = np.vecdot(queries, queries)[:, None] + np.vecdot(vectors, vectors)
    approx_sq_distances = sq_norm_sums - 2 * queries @ vectors.T
    tolerance = 1e-11 * sq_norm_sums
    kth = min(num_neighbors, len(vectors)) - 1
    cutoffs = np.minimum(
        np.partition(approx_sq_distances + tolerance, kth, axis=1)[:, kth],
        thresholds**2,
    )
    candidates = np.argwhere(approx_sq_distances - tolerance <= cutoffs[:, None])
    distances = np.full(approx_sq_distances.shape, np.nan)
    for chunk in np.array_split(
        candidates, 1 + len(candidates) * vectors.shape[1] // _MAX_BLOCK_ELEMENTS
    ):
        query_idx, vector_idx = chunk.T
        distances[query_idx, vector_idx] = np.sqrt(
            np.square(queries[query_idx] - vectors[vector_idx]).sum(axis=1)
        )
    return distances
