"""Tests for loading, searching and clustering word vectors."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from profilemill.functions.arrays import as_lists, normalize_rows
from profilemill.jobs import vectors as jobs
from profilemill.jobs.names import load_name_model, train_name_model
from profilemill.operators import clustering, neighbors
from profilemill.operators.clustering import assign_clusters, fit_clusters
from profilemill.operators.neighbors import find_exact_neighbors
from profilemill.operators.vocabulary import read_vocabulary
from profilemill.plans import vectors
from profilemill.sources.locations import VersionedOutput
from profilemill.sources.tables import Tables
from tests.support.rows import (
    create_dataframe,
    collect_by_key,
    collect_records,
    collect_sorted_tuples,
)
from tests.support.truth import GroundTruth


def create_word_vectors_df(spark, vectors_by_word):
    rows = (
        {"word": word, "vector": list(map(float, vector))}
        for word, vector in vectors_by_word.items()
    )
    return create_dataframe(spark, "word string, vector array<float>", rows)


def get_unit_vectors(words_df):
    vectors_by_word = {
        row["word"]: np.array(row["vector"]) for row in collect_records(words_df)
    }
    return {
        word: vector / np.linalg.norm(vector)
        for word, vector in vectors_by_word.items()
        if vector.any()
    }


def true_neighbors(unit_vectors, word, k=10):
    similarities = dict(
        zip(unit_vectors, np.array(list(unit_vectors.values())) @ unit_vectors[word])
    )
    del similarities[word]
    return sorted(
        similarities.items(), key=lambda item: (-round(float(item[1]), 9), item[0])
    )[:k]


def assert_high_neighbor_recall(neighbors_df, unit_vectors, query_words):
    rows = collect_by_key(neighbors_df, "word", "rank")
    assert rows.keys() == {
        (word, rank + 1)
        for word in query_words
        for rank in range(min(10, len(unit_vectors) - 1))
    }
    assert len(
        {
            (word, row["neighbor"])
            for (word, _), row in rows.items()
            if row["neighbor"] != word
        }
    ) == len(rows)
    for (word, rank), row in rows.items():
        assert row["similarity"] == pytest.approx(
            unit_vectors[word] @ unit_vectors[row["neighbor"]], abs=1e-8
        )
        assert rank == 1 or row["similarity"] <= rows[word, rank - 1]["similarity"]
    thresholds = {
        word: true_neighbors(unit_vectors, word)[-1][1] - 1e-8 for word in query_words
    }
    assert (
        np.mean(
            [row["similarity"] >= thresholds[word] for (word, _), row in rows.items()]
        )
        >= 0.9
    )


def assert_clusters_converged(assignments_df, unit_vectors, num_clusters):
    rows = collect_by_key(assignments_df, "word")
    assert rows.keys() == unit_vectors.keys()
    points = np.array(list(unit_vectors.values()))
    cluster_ids = np.array([rows[word]["cluster"] for word in unit_vectors])
    assert set(cluster_ids) == set(range(num_clusters))
    centroids = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    similarities = points @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_similarities = similarities[np.arange(len(points)), cluster_ids]
    assert [rows[word]["similarity"] for word in unit_vectors] == pytest.approx(
        assigned_similarities, abs=1e-9
    )
    assert np.mean(similarities.max(axis=1) - assigned_similarities <= 0.001) >= 0.99


@pytest.fixture(scope="module")
def crowded(spark):
    """Return loosely clustered word vectors, skewed so that a third of the words share the same vector."""
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(8, 6))[rng.integers(0, 8, 400)] + rng.normal(size=(400, 6)) / 3
    )
    return create_word_vectors_df(
        spark, {f"w{n}": point for n, point in enumerate([*points, *[points[0]] * 200])}
    )


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def units(spark, tables_dir):
    return get_unit_vectors(
        read_vocabulary(Tables(spark, tables_dir).read("vector_lines"))
    )


def test_line_numbers_are_contiguous_across_input_splits(folder, tmp_path, set_conf):
    lines = [f"w{n % 150} {n} 1" for n in range(200)] + [
        "",
        '" 1 2 \r',
        "odd\rword 1 2",
        "bad 1",
    ]
    (tmp_path / "vectors.txt").write_bytes("\n".join(lines).encode())
    set_conf("spark.sql.files.maxPartitionBytes", "200")
    expected = [(f"w{n}", n + 1, [n, 1]) for n in range(150)] + [
        ('"', 202, [1, 2]),
        ("odd\rword", 203, [1, 2]),
    ]
    assert collect_sorted_tuples(
        jobs.store_vocabulary(folder / "vectors.txt", folder / "out", dimension=2)
    ) == sorted(expected)
    rejected_df = (VersionedOutput(folder / "out").latest() / "rejected").read_table()
    assert collect_sorted_tuples(rejected_df, "line_no", "line_text", "reason") == [
        (201, "", "no_word"),
        (204, "bad 1", "wrong_length"),
    ]


@pytest.mark.parametrize("broadcast_limit", [10_000, 5], ids=["scan", "index"])
def test_exact_search_matches_brute_force(
    crowded, broadcast_limit, monkeypatch, set_conf
):
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_QUERIES", broadcast_limit)
    monkeypatch.setattr(neighbors, "TILE_MEMBERS", 12)
    monkeypatch.setattr(neighbors, "TILE_QUERIES", 50)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    unit_vectors = get_unit_vectors(crowded)
    assert collect_sorted_tuples(find_exact_neighbors(crowded, crowded)) == [
        (word, rank, neighbor, pytest.approx(similarity, abs=1e-12))
        for word in sorted(unit_vectors)
        for rank, (neighbor, similarity) in enumerate(
            true_neighbors(unit_vectors, word), 1
        )
    ]


def test_search_logs_unknown_words_and_returns_fewer_than_k_for_small_vocabulary(
    spark, caplog
):
    vocabulary_df = create_word_vectors_df(
        spark, {"east": [1, 0], "north": [0, 2], "west": [-3, 0], "zero": [0, 0]}
    )
    queries_df = create_dataframe(
        spark, "word string", [{"word": word} for word in ("east", "zero", "south")]
    )
    assert collect_sorted_tuples(jobs.similar_words(vocabulary_df, queries_df)) == [
        ("east", 1, "north", 0),
        ("east", 2, "west", -1),
    ]
    assert "['south']" in caplog.text


def test_all_unknown_words_are_saved_and_counted(spark, folder, caplog):
    queries_df = spark.range(300).selectExpr("string(id) AS word")
    jobs.similar_words(
        create_word_vectors_df(spark, {"7": [1, 0]}), queries_df, unknown_words=folder
    )
    assert folder.read_table().count() == 299 and "299 words" in caplog.text


def test_exact_search_prunes_comparisons_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    original_best_pairs = neighbors._best_pairs
    vectors = normalize_rows(
        rng.normal(size=(20, 25)).repeat(200, axis=0)
        + 0.55 * rng.normal(size=(4000, 25))
    )
    words = pa.table(
        {"word": [str(n) for n in range(4000)], "vector": as_lists(vectors)}
    )
    centroids = normalize_rows(vectors.reshape(20, 200, 25).sum(axis=1))
    similarities = vectors @ centroids.T
    thresholds = np.sort(vectors @ vectors.T)[:, -11]
    assigned_cells = similarities.argmax(axis=1)
    radii = np.array(
        [
            np.arccos(similarities[assigned_cells == cell, cell].min())
            for cell in range(20)
        ]
    )

    def spy_best_pairs(queries, members, *args):
        comparison_counts.append(len(queries) * len(members))
        return original_best_pairs(queries, members, *args)

    monkeypatch.setattr(neighbors, "_best_pairs", spy_best_pairs)
    row_indices, candidate_cells = neighbors._select_candidate_cells(
        centroids, radii, slice(0, 20), similarities, thresholds
    )
    result_batches = []
    for cell, centroid in enumerate(centroids):
        query_indices, members = row_indices[candidate_cells == cell], words.filter(
            assigned_cells == cell
        )
        result_batches += neighbors._search_cell_shells(
            words.take(query_indices), members, centroid, 10, thresholds[query_indices]
        )
    radius_only_comparisons = (
        200 * (np.arccos(similarities) - radii <= np.arccos(thresholds)[:, None]).sum()
    )
    assert sum(map(len, result_batches)) == 4000 * 10
    assert sum(comparison_counts) < 0.5 * radius_only_comparisons


def test_saved_index_has_high_recall(spark, tables_dir, units):
    query_words = {
        row["word"] for row in GroundTruth(tables_dir).table("word_queries")
    } & units.keys()
    assert_high_neighbor_recall(
        vectors.approx_most_similar_words(spark, tables_dir), units, query_words
    )


def test_neighbor_graph_has_high_recall(spark, tables_dir, units):
    assert_high_neighbor_recall(
        vectors.word_neighbor_graph(spark, tables_dir), units, units.keys()
    )


def test_neighbor_graph_is_complete_for_small_vocabulary(spark, folder):
    words_df = create_word_vectors_df(
        spark, {f"w{n}": vector for n, vector in enumerate(np.eye(5) - 0.1)}
    )
    assert_high_neighbor_recall(
        jobs.store_neighbor_graph(words_df, folder),
        get_unit_vectors(words_df),
        get_unit_vectors(words_df).keys(),
    )


def test_query_is_shuffled_at_most_once_per_region(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(900, 6))
    words_df = create_word_vectors_df(
        spark, {f"w{n}": point for n, point in enumerate(points)}
    )
    index = replace(neighbors.WordIndex.build(words_df), probes=30)
    materialized_dfs = []
    original_materialize = neighbors.materialize
    monkeypatch.setattr(neighbors, "task_count", lambda _: 2)
    monkeypatch.setattr(
        neighbors,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    actual = collect_sorted_tuples(index.search(words_df), "word", "rank", "neighbor")
    assert actual == collect_sorted_tuples(
        find_exact_neighbors(words_df, words_df), "word", "rank", "neighbor"
    )
    assert sum(df.count() for df in materialized_dfs) <= 4 * 900


def test_search_pushes_down_filter_on_probed_cells(crowded, folder):
    jobs.store_index(crowded, folder)
    index = jobs.load_index(folder)
    assert index.probes < len(index.centres) / 2 and index.sizes.sum() == 410
    plan = (
        index.search(crowded.filter("word = 'w1'"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PushedFilters: [In(cell" in plan
    with pytest.raises(ValueError, match="at most 10"):
        index.search(crowded, k=11)


def test_clustering_converges(spark, tables_dir, units):
    assert_clusters_converged(
        vectors.cluster_word_vectors(spark, tables_dir), units, 16
    )


def test_skewed_vectors_produce_no_empty_clusters(spark, folder):
    collinear_vectors = {f"same{n}": [n + 1, 0] for n in range(2000)}
    words_df = create_word_vectors_df(
        spark, collinear_vectors | {"up": [0, 1], "down": [0, -1], "near": [1, 0.01]}
    )
    assert_clusters_converged(
        jobs.store_clusters(words_df, folder, count=6), get_unit_vectors(words_df), 4
    )
    assert VersionedOutput(folder).latest().read_table().count() == 4


def test_clusters_depend_on_seed_but_not_partitioning(crowded):
    def get_cluster_assignments(words_df, seed):
        return collect_sorted_tuples(
            assign_clusters(words_df, fit_clusters(words_df, 5, seed)),
            "word",
            "cluster",
        )

    assert (
        get_cluster_assignments(crowded.repartition(7), seed=1)
        == get_cluster_assignments(crowded, seed=1)
        != get_cluster_assignments(crowded, seed=2)
    )


def test_name_classifier_beats_majority_baseline(spark, data_dir):
    ground_truth = GroundTruth(data_dir)
    name_vectors_by_id = collect_by_key(
        vectors.first_name_vectors(spark, data_dir).filter("found"), "id"
    )
    rows = collect_by_key(
        vectors.train_name_classifier(spark, data_dir), "id", "split", "label"
    )
    examples = ground_truth.split(
        ground_truth.profiles[key] for key in name_vectors_by_id
    )
    assert rows.keys() == {(row["id"], row["split"], row["label"]) for row in examples}
    validation_rows = [row for row in rows.values() if row["split"] == "validation"]
    positive_rate = np.mean([row["label"] for row in validation_rows])
    accuracy = np.mean(
        [(row["probability"] > 0.5) == row["label"] for row in validation_rows]
    )
    assert (
        len(validation_rows) >= 150
        and accuracy >= max(positive_rate, 1 - positive_rate) + 0.1
    )


def test_name_classifier_handles_edge_cases_and_is_saved(tables, folder):
    profiles_df = tables.read("stored_profiles")
    vocabulary_df = read_vocabulary(tables.read("vector_lines"))
    assert all(
        0 <= row["probability"] <= 1
        for row in collect_records(train_name_model(profiles_df, vocabulary_df, folder))
    )
    assert len(load_name_model(folder).weights) == 25


@pytest.mark.parametrize(("profiles", "probability"), [(1, 0.5), (3, 1.0)])
def test_name_classifier_handles_empty_or_single_class_training_set(
    spark, folder, profiles, probability
):
    profiles_df = spark.range(profiles).selectExpr(
        "string(id) AS id", "'Bo' AS firstname", "'male' AS gender"
    )
    scored_df = train_name_model(
        profiles_df, create_word_vectors_df(spark, {"bo": [1, 2]}), folder
    )
    assert (
        collect_sorted_tuples(scored_df, "probability") == [(probability,)] * profiles
    )


def test_clustering_iterates_until_convergence(crowded, monkeypatch):
    unconverged_per_iteration = [0] + [1] * 300

    def fake_refine(words_df, partitions, centroids, previous):
        return (
            clustering.Clusters(centroids, centroids),
            unconverged_per_iteration.pop(),
        )

    monkeypatch.setattr(clustering, "_refine", fake_refine)
    fit_clusters(crowded, 5)
    assert not unconverged_per_iteration


def test_limiting_cell_count_preserves_indexed_words(crowded):
    default_index = neighbors.WordIndex.build(crowded)
    coarse_index = neighbors.WordIndex.build(crowded, max_cells=3)
    assert len(coarse_index.centres) <= 3 < len(default_index.centres)
    assert collect_sorted_tuples(coarse_index.members, "word") == collect_sorted_tuples(
        default_index.members, "word"
    )
