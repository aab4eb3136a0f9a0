from itertools import product

import duckdb
import numpy as np
import pytest

from profilemill.llm import queries, queries_sql
from profilemill.llm.curve_search import CurveSettings, approximate_neighbors
from profilemill.llm.hilbert import hilbert_keys
from profilemill.llm.pivot_search import PivotIndex, PivotSettings, quantize
from profilemill.llm.vector_blocks import IterativeTopKSearch
from profilemill.runtime import create_small_dataframe
from tests.support.rows import assert_same_table, collect_sorted_tuples

INVALID_ROWS = [(-1, None), (-2, [1, None]), (None, [1, 1])]


def table(spark, rows, element_type):
    return create_small_dataframe(
        spark,
        ((n, v, "x", 1) for n, v in rows),
        f"n long, v array<{element_type}>, id string, vector int",
    )


def make_clustered_vectors(count, dimension, spread, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(20, dimension))[
        rng.integers(20, size=count)
    ] + spread * rng.normal(size=(count, dimension))


def brute_force_search(vectors, query_ids, k, cost_fn):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        ranked = [
            pair
            for pair in sorted(
                zip(cost_fn(matrix, vectors[query_id]).tolist(), ids.tolist())
            )
            if pair[1] != query_id
        ]
        yield from (
            (query_id, rank, neighbor_id, cost)
            for rank, (cost, neighbor_id) in enumerate(ranked[:k], 1)
        )


def top_k_by_inner_product(vectors, query_ids, k):
    return [
        (*row[:3], -row[3])
        for row in brute_force_search(
            vectors, query_ids, k, lambda matrix, query: -(matrix @ query)
        )
    ]


def top_k_by_l2_distance(vectors, query_ids, k):
    return list(
        brute_force_search(
            vectors,
            query_ids,
            k,
            lambda matrix, query: np.sqrt(((matrix - query) ** 2).sum(axis=1)),
        )
    )


def recall(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    true_pairs = {
        (query_id, neighbor_id, score) for query_id, _, neighbor_id, score in expected
    }
    return np.mean(
        [
            (query_id, neighbor_id, score) in true_pairs
            for query_id, _, neighbor_id, score in actual
        ]
    )


@pytest.mark.parametrize("scale", [2, 10**8])
def test_exact_search_handles_ties_duplicates_and_large_values(spark, scale):
    matrix = np.floor(scale * make_clustered_vectors(900, 6, 0.5)).astype(np.int64)
    matrix[::3], matrix[7] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist()))
    df = table(spark, [*vectors.items(), (14, vectors[14]), *INVALID_ROWS], "long")
    index = PivotIndex.build(
        df, "n", "v", PivotSettings(pivot_rows=12, block_rows=40, annulus_rows=8)
    )
    neighbors_df = index.search(df.filter("n % 7 = 0 OR n < 0"), "n", "v", 5)
    assert index.cells.blocks.sum() > 64 and collect_sorted_tuples(
        neighbors_df
    ) == top_k_by_inner_product(vectors, range(0, 900, 7), 5)


def test_bounds_prune_most_blocks_for_clustered_vectors(spark, monkeypatch):
    matrix = make_clustered_vectors(2000, 16, 0.05)
    vectors = dict(
        enumerate(
            np.floor(1000 * matrix / np.linalg.norm(matrix, axis=1)[:, None])
            .astype(int)
            .tolist()
        )
    )
    df = table(spark, vectors.items(), "long")
    visit_counts = []
    original_visit = IterativeTopKSearch.visit
    monkeypatch.setattr(
        IterativeTopKSearch,
        "visit",
        lambda *args: (visit_counts.append(args[2].count()), original_visit(*args)),
    )
    index = PivotIndex.build(df, "n", "v", PivotSettings(pivot_rows=100))
    assert collect_sorted_tuples(
        index.search(df.filter("n < 50"), "n", "v", 5)
    ) == top_k_by_inner_product(vectors, range(50), 5)
    assert sum(visit_counts) < 0.15 * 50 * index.cells.blocks.sum()


def test_exact_search_handles_small_ragged_and_empty_inputs(spark):
    float_rows = [
        (0, [1.5, -0.5]),
        (1, [2.0]),
        (2, []),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        *INVALID_ROWS,
    ]
    df = table(spark, float_rows, "float").withColumn("v", quantize("v", 1))
    index = PivotIndex.build(df, "n", "v")
    assert collect_sorted_tuples(
        index.search(df, "n", "v", 20)
    ) == top_k_by_inner_product({0: [1, -1], 1: [2, 0], 2: [0, 0]}, range(3), 20)
    assert index.search(df.limit(0), "n", "v", 20).count() == 0
    assert PivotIndex.build(df.limit(0), "n", "v").search(df, "n", "v", 20).count() == 0


def test_inner_product_raises_on_int64_overflow(spark):
    df = table(spark, [(0, [2**40]), (1, [2**40])], "long")
    with pytest.raises(OverflowError):
        PivotIndex.build(df, "n", "v").search(df, "n", "v", 1)


def test_exact_query_matches_duckdb(spark, data_dir):
    connection = duckdb.connect().register(
        "embeddings", queries.read_table(spark, data_dir, "embeddings").toArrow()
    )
    expected = connection.sql(queries_sql.TOP_INNER_PRODUCTS).to_arrow_table()
    assert_same_table(queries.top_inner_products(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("axes, side", [(1, 256), (2, 256), (3, 16), (6, 4)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(axes, side):
    cells = np.array(list(product(range(side), repeat=axes)))
    positions = np.array([int.from_bytes(key) for key in hilbert_keys(cells)])
    assert sorted(positions) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1) == 1
    ).all()


@pytest.mark.parametrize("width, spread, widest", [(8, 0.2, 60), (48, 50, 600)])
def test_window_size_adapts_to_target_recall(spark, width, spread, widest):
    vectors = dict(enumerate(make_clustered_vectors(4000, width, spread).tolist()))
    df = table(spark, vectors.items(), "double")
    settings = CurveSettings(probe_queries=50, block_rows=32)
    result = approximate_neighbors(df, df.filter("n < 300"), "n", "v", 10, settings)
    assert (
        recall(
            collect_sorted_tuples(result.rows),
            top_k_by_l2_distance(vectors, range(300), 10),
        )
        >= 0.92
    )
    assert result.window < widest and result.recall >= settings.recall


def test_duplicate_vectors_rank_by_id_regardless_of_partitioning(spark, as_if_large):
    matrix = make_clustered_vectors(900, 8, 0.3)
    matrix[::3] = matrix[0]
    df = table(spark, enumerate(matrix.tolist()), "double")
    settings = CurveSettings(curves=4, block_rows=16)
    first, second = (
        collect_sorted_tuples(
            approximate_neighbors(
                df.repartition(n), df.filter("n > 870"), "n", "v", 3, settings
            ).rows
        )
        for n in (1, 5)
    )
    assert first == second and [row[2:] for row in first if row[0] == 897] == [
        (0, 0),
        (3, 0),
        (6, 0),
    ]


def test_approximate_search_handles_small_ragged_and_empty_inputs(spark):
    edge_case_rows = [
        (0, [3, 4]),
        (0, [3, 4]),
        (1, [3]),
        (2, [0, 4]),
        (3, [0, 0]),
        (4, []),
        (5, [float("nan"), 1]),
        *INVALID_ROWS,
    ]
    df = table(spark, edge_case_rows, "float")
    expected = top_k_by_l2_distance({0: [3, 4], 1: [3, 0], 2: [0, 4]}, range(3), 10)
    assert (
        collect_sorted_tuples(approximate_neighbors(df, df, "n", "v", 10).rows)
        == expected
    )
    for corpus_df, query_df in (
        (df.limit(0), df),
        (df, df.limit(0)),
        (df.filter("n = 1"), df.filter("n = 1")),
    ):
        assert (
            approximate_neighbors(corpus_df, query_df, "n", "v", 10).rows.count() == 0
        )


def test_approximate_query_meets_target_recall(spark, data_dir):
    vectors = dict(
        collect_sorted_tuples(
            queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    expected = top_k_by_l2_distance(vectors, [n for n in vectors if n % 100 == 0], 10)
    assert (
        recall(
            collect_sorted_tuples(queries.nearest_vectors(spark, data_dir)), expected
        )
        >= 0.95
    )
